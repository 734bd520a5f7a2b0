WITH candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND close > 0 AND symbol IN (SELECT symbol FROM trading_pairs WHERE quote_asset = 'QUSX')
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
returns AS (
    SELECT c.*, p.close AS previous, ln(c.close / p.close) AS r
    FROM candles c JOIN candles p ON p.symbol = c.symbol AND p.start_time = c.start_time - 60000
)
SELECT start_time, count(*) FILTER (close > previous) AS rising,
       count(*) FILTER (close < previous) AS falling, count(*) FILTER (close = previous) AS unchanged,
       100 * exp(sum(avg(r)) OVER (ORDER BY start_time)) AS index_level
FROM returns GROUP BY start_time
