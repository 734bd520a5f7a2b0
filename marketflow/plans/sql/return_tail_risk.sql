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
ranked AS (
    SELECT symbol, r, rank() OVER (w ORDER BY r) AS place, count(*) OVER w AS n FROM returns
    WINDOW w AS (PARTITION BY symbol)
)
SELECT symbol, n AS return_count, -10000 * max(r) AS value_at_risk_bps,
       -10000 * avg(r) AS shortfall_bps, -10000 * min(r) AS worst_loss_bps
FROM ranked WHERE place <= ceil(n / 20) GROUP BY ALL
