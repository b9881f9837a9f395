WITH positions AS (
    SELECT topic, partition_id, record_offset,
           lag(record_offset) OVER (PARTITION BY topic, partition_id ORDER BY record_offset) AS earlier
    FROM (SELECT unnest(record_metadata) FROM trades_stream)
    WHERE topic IS NOT NULL AND partition_id IS NOT NULL AND record_offset IS NOT NULL
)
SELECT topic, partition_id, earlier + 1 AS gap_start, record_offset - 1 AS gap_end,
       record_offset - earlier - 1 AS missing_count
FROM positions
WHERE record_offset > earlier + 1
