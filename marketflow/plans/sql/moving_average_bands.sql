WITH candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
)
SELECT symbol, start_time, close,
       if(count(*) OVER w = 20, avg(close) OVER w, NULL) AS moving_average,
       moving_average + 2 * stddev_pop(close) OVER w AS upper_band,
       moving_average - 2 * stddev_pop(close) OVER w AS lower_band
FROM candles
WINDOW w AS (PARTITION BY symbol ORDER BY start_time ROWS 19 PRECEDING)
