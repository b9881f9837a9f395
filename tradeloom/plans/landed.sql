-- Each topic record that holds a JSON object, once, with its envelope opened.
SELECT topic, partition_id, record_offset, TRY(decode(record_key)) AS record_key, create_time,
       CASE WHEN json_type(envelope, '$.trade_msg') = 'VARCHAR'
            THEN envelope ->> '$.trade_msg' END AS trade_msg,
       CASE WHEN json_type(envelope, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (envelope ->> '$.timestamp')::DOUBLE END AS msg_timestamp
FROM (SELECT DISTINCT *, TRY(decode(record_value)::JSON) AS envelope FROM topic_records)
WHERE json_type(envelope) = 'OBJECT'
