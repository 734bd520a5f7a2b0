SELECT symbol, start_time, event_time, open, high, low, close, volume, num_trades, is_closed,
       (close - open) / nullif(open, 0) AS price_change_percent, high - low AS volatility
FROM candle_updates
WHERE symbol IS NOT NULL AND start_time IS NOT NULL
WINDOW w AS (PARTITION BY symbol, start_time)
QUALIFY row_number() OVER (w ORDER BY is_closed DESC NULLS LAST, event_time DESC NULLS LAST,
                                      num_trades DESC NULLS LAST, record_id DESC) = 1
