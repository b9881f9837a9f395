WITH marked AS (
    SELECT row_id, partition_id, record_offset, floor(msg_timestamp) AS sent,
           max(floor(msg_timestamp)) OVER (
               PARTITION BY topic, partition_id ORDER BY record_offset
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM (SELECT row_id, msg_timestamp, unnest(record_metadata) FROM trades_stream)
    WHERE topic IS NOT NULL AND partition_id IS NOT NULL AND record_offset IS NOT NULL
      AND msg_timestamp >= 0 AND msg_timestamp < 4102444800
)
SELECT row_id, partition_id, record_offset,
       make_timestamp(sent::BIGINT * 1000000) AS sent_time,
       make_timestamp(mark::BIGINT * 1000000) AS high_mark,
       (mark - sent)::BIGINT AS seconds_behind
FROM marked
WHERE mark - sent > 60
