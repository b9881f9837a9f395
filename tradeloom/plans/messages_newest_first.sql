SELECT stored_id,
       row_number() OVER (ORDER BY trade_date DESC NULLS LAST, stored_id) AS sort_position,
       trade_date, message
FROM message_values
