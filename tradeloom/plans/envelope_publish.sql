SELECT 'trades_stream' AS topic, NULL::VARCHAR AS record_key, trade_msg,
       CASE WHEN isfinite(msg_timestamp) THEN msg_timestamp ELSE 1743638400 END AS msg_timestamp
FROM trades_stream
