WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
),
surrounded AS (
    SELECT *, list({'millis': trade_time, 'price': price}) OVER (
        PARTITION BY symbol ORDER BY trade_time, record_id
        ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW) AS around
    FROM usable
),
near AS (
    SELECT *, list_sort([n.price FOR n IN around IF abs(n.millis - trade_time) <= 60000]) AS prices
    FROM surrounded
)
SELECT record_id, symbol, trade_time, price, prices[(len(prices) + 1) // 2] AS median_price,
       price / median_price - 1 AS deviation
FROM near WHERE len(prices) >= 5 AND 50 * abs(price::DECIMAL(28, 8) - median_price) > median_price
