WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
      AND arrival_time - trade_time <= 120000
),
windowed AS (
    SELECT *, floor(trade_time / 60000)::BIGINT * 60000 - 60000 * unnest(range(5)) AS window_start
    FROM usable
)
SELECT symbol, window_start, count(*) AS trade_count, sum(quantity) AS quantity,
       sum(value) / sum(quantity) AS vwap, min(price) AS low, max(price) AS high
FROM windowed GROUP BY ALL
