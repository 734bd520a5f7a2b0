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
leader AS (
    SELECT start_time, r AS x, unnest(range(-3, 4))::INT AS lag_minutes
    FROM returns WHERE symbol = 'KOVRUQUSX'
)
SELECT symbol, lag_minutes, count(*) AS minute_count,
       if(min(x) < max(x), regr_slope(r, x), NULL) AS beta,
       if(min(x) < max(x) AND min(r) < max(r), corr(r, x), NULL) AS correlation
FROM returns JOIN leader ON returns.start_time = leader.start_time + lag_minutes * 60000
GROUP BY ALL HAVING count(*) >= 10
