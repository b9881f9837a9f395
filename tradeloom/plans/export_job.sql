SELECT nullif(regexp_replace(COLUMNS(*), '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', '', 'g'), '')
FROM (SELECT murex_trade_id, clearingdco, party1, party2, tradesource, trade_date, usi, usinamespace
      FROM message_values)
