SELECT symbol, update_id, record_id, arrival_time,
       best_bid_price, best_bid_qty, best_ask_price, best_ask_qty
FROM best_quotes
WHERE symbol IS NOT NULL AND update_id IS NOT NULL
QUALIFY coalesce(update_id > max(update_id) OVER (
    PARTITION BY symbol ORDER BY arrival_time, record_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
