WITH candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND num_trades IS NOT NULL AND volume >= 0 AND low > 0 AND close BETWEEN low AND high
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
slotted AS (
    SELECT *, epoch_ms(start_time) AS started, avg(volume) OVER (PARTITION BY symbol) AS usual_volume
    FROM candles
)
SELECT symbol, (hour(started) * 60 + minute(started) // 15 * 15)::INT AS slot_minute,
       count(DISTINCT started::DATE) AS day_count, count(*) AS candle_count,
       avg(volume) AS mean_volume, avg(num_trades) AS mean_trades,
       avg((high - low) / close * 10000) AS mean_range_bps,
       avg(volume) / nullif(max(usual_volume), 0) AS relative_volume
FROM slotted GROUP BY 1, 2
