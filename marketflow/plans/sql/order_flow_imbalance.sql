WITH quotes AS (
    SELECT *, best_bid_price::DECIMAL(19, 8) AS bid, best_ask_price::DECIMAL(19, 8) AS ask
    FROM best_quotes
    WHERE symbol IS NOT NULL AND best_bid_price > 0 AND best_bid_price <= best_ask_price
      AND update_id IS NOT NULL AND best_bid_qty IS NOT NULL AND best_ask_qty IS NOT NULL
),
once AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, update_id ORDER BY arrival_time, record_id) = 1
),
changes AS (
    SELECT symbol, arrival_time, lag(bid) OVER w AS old_bid, lag(ask) OVER w AS old_ask,
           if(bid >= old_bid, best_bid_qty, 0) - if(bid <= old_bid, lag(best_bid_qty) OVER w, 0) AS b,
           if(ask <= old_ask, best_ask_qty, 0) - if(ask >= old_ask, lag(best_ask_qty) OVER w, 0) AS a
    FROM once
    WINDOW w AS (PARTITION BY symbol ORDER BY update_id)
)
SELECT symbol, floor(arrival_time / 60000)::BIGINT * 60000 AS bucket_start, count(*) AS change_count,
       sum(b) AS bid_flow, sum(a) AS ask_flow, sum(b) - sum(a) AS imbalance
FROM changes WHERE old_bid IS NOT NULL GROUP BY ALL
