WITH RECURSIVE usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
      AND arrival_time - trade_time <= 5000
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY arrival_time, record_id) AS n
    FROM usable
),
anchors AS (
    SELECT symbol, n, price, price AS anchor_price FROM numbered WHERE n = 1
    UNION ALL
    SELECT a.symbol, min(t.n), arg_min(t.price, t.n), a.price
    FROM anchors a JOIN numbered t ON t.symbol = a.symbol AND t.n > a.n
    WHERE 200 * abs(t.price::DECIMAL(28, 8) - a.price) >= a.price
    GROUP BY a.symbol, a.price
)
SELECT record_id, symbol, trade_time, price, anchor_price,
       if(price > anchor_price, 'up', 'down') AS direction
FROM anchors JOIN numbered USING (symbol, n, price) WHERE n > 1
