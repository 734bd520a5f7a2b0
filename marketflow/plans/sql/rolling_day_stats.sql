WITH candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND open > 0 AND high > 0 AND low > 0 AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
)
SELECT symbol, start_time, first(open) OVER w AS open, max(high) OVER w AS high,
       min(low) OVER w AS low, close, sum(coalesce(volume, 0)) OVER w AS volume,
       (sum(coalesce(num_trades, 0)) OVER w)::BIGINT AS num_trades, count(*) OVER w AS candle_count,
       100 * ((close - first(open) OVER w) / first(open) OVER w) AS price_change_percent
FROM candles
WINDOW w AS (PARTITION BY symbol ORDER BY start_time RANGE 86399999 PRECEDING)
