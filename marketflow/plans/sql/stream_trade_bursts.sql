WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
      AND arrival_time - trade_time <= 120000
),
marked AS (
    SELECT *, if(trade_time - lag(trade_time) OVER w <= 1000, 0, 1) AS opens FROM usable
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_time, record_id)
),
runs AS (
    SELECT *, sum(opens) OVER (PARTITION BY symbol ORDER BY trade_time, record_id) AS run FROM marked
)
SELECT symbol, min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time,
       count(*) AS trade_count, sum(quantity) AS quantity, sum(value) AS traded_value,
       min(price) AS low, max(price) AS high
FROM runs GROUP BY symbol, run HAVING count(*) >= 5
