WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
)
SELECT symbol, quantity, (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS trade_count,
       count(*) AS estimated_count
FROM usable GROUP BY symbol, quantity QUALIFY 50 * estimated_count >= trade_count
