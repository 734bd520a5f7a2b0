WITH usable AS (
    SELECT *, floor(event_time / 300000)::BIGINT * 300000 AS bucket_start FROM depth_updates
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL
)
SELECT symbol, bucket_start, count(*) OVER w AS update_count,
       avg(best_bid_qty) OVER w AS mean_bid_qty, avg(best_ask_qty) OVER w AS mean_ask_qty,
       last_update_id, best_bid_price, best_bid_qty, best_ask_price, best_ask_qty
FROM usable
WINDOW w AS (PARTITION BY symbol, bucket_start)
QUALIFY row_number() OVER (w ORDER BY last_update_id DESC NULLS LAST, record_id DESC) = 1
