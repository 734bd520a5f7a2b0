WITH candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND low > 0 AND close BETWEEN low AND high
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
returns AS (
    SELECT c.*, p.close AS previous, ln(c.close / p.close) AS r
    FROM candles c LEFT JOIN candles p ON p.symbol = c.symbol AND p.start_time = c.start_time - 60000
)
SELECT symbol, epoch_ms(start_time)::DATE AS trade_date, count(*) AS candle_count,
       count(r) AS return_count, sqrt(sum(r * r)) AS realized_vol,
       sqrt(sum(ln(high / low) ** 2) / (4 * ln(2))) AS range_vol
FROM returns GROUP BY ALL
