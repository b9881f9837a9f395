SELECT CASE WHEN msg_timestamp >= 0 AND msg_timestamp < 4102444800
            THEN make_timestamp(floor(msg_timestamp)::BIGINT // 60 * 60000000) END AS window_start,
       count(*) AS row_count,
       coalesce(sum(strlen(trade_msg)), 0)::BIGINT AS payload_bytes,
       coalesce(max(strlen(trade_msg)), 0)::INTEGER AS max_bytes
FROM trades_stream
GROUP BY ALL
