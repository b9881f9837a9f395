WITH pairs AS (
    SELECT party1, party2, count(DISTINCT murex_trade_id) AS trade_count
    FROM message_values
    WHERE murex_trade_id IS NOT NULL AND party1 IS NOT NULL AND party2 IS NOT NULL
    GROUP BY ALL
)
SELECT party1,
       row_number() OVER (PARTITION BY party1 ORDER BY trade_count DESC, party2)::INTEGER AS place,
       party2, trade_count,
       trade_count / sum(trade_count) OVER (PARTITION BY party1) AS trade_share
FROM pairs
QUALIFY place <= 3
