WITH candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
returns AS (
    SELECT c.*, p.close AS previous, ln(c.close / p.close) AS r
    FROM candles c JOIN candles p ON p.symbol = c.symbol AND p.start_time = c.start_time - 60000
),
usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
),
flows AS (
    SELECT symbol, floor(trade_time / 60000) AS minute_no,
           sum(CASE buyer_is_maker WHEN false THEN quantity WHEN true THEN -quantity ELSE 0 END) AS net
    FROM usable GROUP BY ALL
),
points AS (
    SELECT returns.symbol, 10000 * r AS y, coalesce(net, 0)::DOUBLE AS x
    FROM returns LEFT JOIN flows ON flows.symbol = returns.symbol AND minute_no = floor(start_time / 60000)
)
SELECT symbol, count(*) AS point_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points GROUP BY symbol HAVING count(*) >= 10 AND min(x) < max(x)
