WITH candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
peaks AS (
    SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY start_time) AS peak FROM candles
),
worst AS (
    SELECT *, ((peak - close)::DECIMAL(28, 8) * 100000000)::BIGINT
              / (peak::DECIMAL(28, 8) * 100000000)::BIGINT AS drawdown
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, start_time) = 1
)
SELECT w.symbol, drawdown, min(c.start_time) FILTER (c.close = peak) AS peak_time,
       peak AS peak_close, w.start_time AS trough_time, w.close AS trough_close,
       min(c.start_time) FILTER (c.start_time > w.start_time AND c.close >= peak) AS recovery_time
FROM worst w JOIN candles c ON c.symbol = w.symbol GROUP BY ALL
