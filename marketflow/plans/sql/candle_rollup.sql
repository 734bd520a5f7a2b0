WITH candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND open > 0 AND high > 0 AND low > 0 AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
copies AS (
    SELECT *, unnest([5, 15, 60, 1440]) AS interval_minutes FROM candles
)
SELECT symbol, interval_minutes,
       floor(start_time / (interval_minutes * 60000))::BIGINT * interval_minutes * 60000 AS bucket_start,
       arg_min(open, start_time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, start_time) AS close, sum(coalesce(volume, 0)) AS volume,
       sum(coalesce(num_trades, 0))::BIGINT AS num_trades,
       count(*) AS candle_count, count(*) = interval_minutes AS complete
FROM copies GROUP BY 1, 2, 3
