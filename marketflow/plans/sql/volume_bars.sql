WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
),
counted AS (
    SELECT *, (quantity::DECIMAL(28, 8) * 100000000)::HUGEINT AS units FROM usable
),
sizes AS (
    SELECT symbol, 100 * list(units ORDER BY units)[(count(*) + 1) // 2] AS size
    FROM counted GROUP BY symbol
),
numbered AS (
    SELECT *, ((sum(units) OVER w - units) // size)::BIGINT AS bar_no
    FROM counted JOIN sizes USING (symbol)
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_time, record_id)
)
SELECT symbol, bar_no, min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time,
       first(price ORDER BY trade_time, record_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY trade_time, record_id) AS close,
       sum(quantity) AS volume, count(*) AS num_trades
FROM numbered GROUP BY ALL
