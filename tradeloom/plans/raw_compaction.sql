WITH records AS (
    SELECT record_metadata, trade_msg, msg_timestamp, min(row_id) AS row_id, count(*) AS copies
    FROM trades_stream
    GROUP BY ALL
)
SELECT CASE WHEN msg_timestamp >= 0 AND msg_timestamp < 4102444800
            THEN make_timestamp(floor(msg_timestamp)::BIGINT * 1000000)::DATE END AS sent_day,
       count(*) AS rows_kept,
       sum(copies - 1)::BIGINT AS rows_dropped,
       min(row_id) AS first_row_id,
       coalesce(sum(strlen(trade_msg)), 0)::BIGINT AS payload_bytes
FROM records
GROUP BY ALL
