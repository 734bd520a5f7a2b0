WITH candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND close > 0 AND start_time % 60000 = 0
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
spaced AS (
    SELECT *, lead(start_time) OVER (PARTITION BY symbol ORDER BY start_time) AS next_start FROM candles
)
SELECT symbol, start_time, open, high, low, close, volume, false AS filled FROM candles
UNION ALL
SELECT symbol, unnest(range(start_time + 60000, next_start, 60000)),
       close, close, close, close, 0, true
FROM spaced WHERE next_start - start_time <= 360000
