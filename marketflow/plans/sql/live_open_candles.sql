SELECT symbol, start_time, event_time, open, high, low, close, volume, num_trades, is_closed
FROM candle_updates
WHERE symbol IS NOT NULL AND start_time IS NOT NULL AND arrival_time - start_time <= 180000
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY start_time DESC, is_closed DESC NULLS LAST, event_time DESC NULLS LAST,
             num_trades DESC NULLS LAST, record_id DESC) = 1
