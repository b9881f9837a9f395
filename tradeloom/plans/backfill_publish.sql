SELECT 1335852060 + row_number() OVER (ORDER BY request_id) - 1 AS msg_timestamp,
       'trades_stream' AS topic,
       replace(template_text, '12345678', trade_number) AS trade_msg
FROM send_requests JOIN message_templates USING (template_id)
WHERE trade_number IS NOT NULL
