SELECT row_id,
       row_number() OVER (ORDER BY msg_timestamp DESC NULLS LAST, row_id)::INTEGER AS recency,
       record_metadata.partition_id AS partition_id,
       record_metadata.record_offset AS record_offset,
       msg_timestamp, trade_msg
FROM trades_stream
QUALIFY recency <= 100
