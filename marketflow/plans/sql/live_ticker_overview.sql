SELECT symbol, event_time, open, close, high, low, price_change_percent, volume, quote_volume,
       best_bid_price, best_ask_price, num_trades, best_ask_price - best_bid_price AS spread,
       count(*) OVER (PARTITION BY symbol) AS snapshot_count
FROM ticker_snapshots
WHERE symbol IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY event_time DESC, num_trades DESC NULLS LAST, record_id DESC) = 1
