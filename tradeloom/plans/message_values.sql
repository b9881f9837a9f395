-- Each stored message with the values of its top-level keys.
SELECT stored_id, message,
       parsed ->> '$.clearingBroker1' AS clearingbroker1,
       parsed ->> '$.clearingDCO' AS clearingdco,
       parsed ->> '$.murex_trade_id' AS murex_trade_id,
       parsed ->> '$.party1' AS party1,
       parsed ->> '$.party2' AS party2,
       parsed ->> '$.tradeSource' AS tradesource,
       parsed ->> '$.trade_date' AS trade_date,
       parsed ->> '$.usi' AS usi,
       parsed ->> '$.usinamespace' AS usinamespace
FROM (SELECT *, TRY_CAST(message AS JSON) AS parsed FROM stored_messages)
