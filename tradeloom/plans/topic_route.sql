SELECT CASE topic WHEN 'trades_replay' THEN 'trades_history' ELSE topic END AS target_table,
       partition_id,
       count(*) AS record_count,
       min(record_offset) AS first_offset,
       max(record_offset) AS last_offset,
       coalesce(sum(strlen(trade_msg)), 0)::BIGINT AS payload_bytes
FROM landed
WHERE topic IN ('trades_stream', 'trades_replay')
GROUP BY ALL
