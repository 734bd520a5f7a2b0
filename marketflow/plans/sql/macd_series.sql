WITH RECURSIVE candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
numbered AS (
    SELECT symbol, start_time, close::DOUBLE AS x,
           row_number() OVER (PARTITION BY symbol ORDER BY start_time) AS n
    FROM candles
),
steps AS (
    SELECT symbol, start_time, n, x AS fast, x AS slow, 0::DOUBLE AS signal FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.start_time, c.n, fast + 2 / 13 * (x - fast) AS new_fast,
           slow + 2 / 27 * (x - slow) AS new_slow, signal + 2 / 10 * (new_fast - new_slow - signal)
    FROM steps s JOIN numbered c ON c.symbol = s.symbol AND c.n = s.n + 1
)
SELECT symbol, start_time, fast AS ema_fast, slow AS ema_slow, fast - slow AS macd, signal FROM steps
