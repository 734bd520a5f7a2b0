WITH candles AS (
    SELECT symbol, start_time, close FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
signals AS (
    SELECT *, row_number() OVER w >= slow_span
              AND sum(close) OVER (w ROWS fast_span - 1 PRECEDING) * slow_span
                > sum(close) OVER (w ROWS slow_span - 1 PRECEDING) * fast_span AS signals
    FROM candles, (VALUES (3), (5), (10)) AS fast(fast_span), (VALUES (20), (50), (100)) AS slow(slow_span)
    WINDOW w AS (PARTITION BY symbol, fast_span, slow_span ORDER BY start_time)
),
positions AS (
    SELECT *, lag(signals, 1, false) OVER w AS holds, lag(signals, 2, false) OVER w AS held,
           close::DOUBLE / lag(close) OVER w AS move
    FROM signals
    WINDOW w AS (PARTITION BY symbol, fast_span, slow_span ORDER BY start_time)
),
equities AS (
    SELECT *, product(if(held, move, 1) * if(holds <> held, 0.999, 1)) OVER w AS equity FROM positions
    WINDOW w AS (PARTITION BY symbol, fast_span, slow_span ORDER BY start_time)
),
peaks AS (
    SELECT *, max(equity) OVER (PARTITION BY symbol, fast_span, slow_span ORDER BY start_time) AS peak
    FROM equities
)
SELECT symbol, fast_span, slow_span, count(*) FILTER (holds <> held) AS order_count,
       arg_max(equity, start_time) AS final_equity, min(equity / peak) AS worst_to_peak,
       arg_max(close, start_time)::DOUBLE / arg_min(close, start_time) AS hold_equity
FROM peaks GROUP BY ALL
