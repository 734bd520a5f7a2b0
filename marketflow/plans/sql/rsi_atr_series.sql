WITH RECURSIVE candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND high > 0 AND low > 0 AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
moves AS (
    SELECT symbol, start_time, row_number() OVER w AS n, lag(close) OVER w AS previous,
           greatest(close - previous, 0)::DOUBLE AS gain, greatest(previous - close, 0)::DOUBLE AS loss,
           greatest(high - low, abs(high - previous), abs(low - previous))::DOUBLE AS span
    FROM candles
    WINDOW w AS (PARTITION BY symbol ORDER BY start_time)
),
steps AS (
    SELECT symbol, max(start_time) AS start_time, max(n) AS n,
           avg(gain) AS gain, avg(loss) AS loss, avg(span) AS atr
    FROM moves WHERE n BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT m.symbol, m.start_time, m.n,
           (13 * s.gain + m.gain) / 14, (13 * s.loss + m.loss) / 14, (13 * atr + span) / 14
    FROM steps s JOIN moves m ON m.symbol = s.symbol AND m.n = s.n + 1
)
SELECT symbol, start_time, 100 * gain / nullif(gain + loss, 0) AS rsi, atr FROM steps
