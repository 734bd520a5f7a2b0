WITH quotes AS (
    SELECT *, best_bid_price::DECIMAL(19, 8) AS bid, best_ask_price::DECIMAL(19, 8) AS ask
    FROM best_quotes
    WHERE symbol IS NOT NULL AND best_bid_price > 0 AND best_bid_price <= best_ask_price
      AND update_id IS NOT NULL
),
latest AS (
    SELECT symbol, update_id, bid, ask FROM quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, update_id ORDER BY record_id DESC) = 1
)
SELECT d.symbol, count(*) AS update_count, count(q.update_id) AS matched_count,
       count(*) FILTER (best_bid_price = bid) AS bid_equal,
       count(*) FILTER (best_ask_price = ask) AS ask_equal,
       count(*) FILTER (best_bid_price = bid AND best_ask_price = ask) AS both_equal,
       count(*) FILTER (0 IN (best_bid_qty, best_ask_qty)) AS removed_first
FROM depth_updates d ASOF LEFT JOIN latest q ON d.symbol = q.symbol AND last_update_id >= update_id
WHERE d.symbol IS NOT NULL AND last_update_id IS NOT NULL
  AND best_bid_price IS NOT NULL AND best_ask_price IS NOT NULL
GROUP BY ALL
