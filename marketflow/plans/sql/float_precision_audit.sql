WITH quotes AS (
    SELECT *, best_bid_price::DECIMAL(19, 8) AS bid, best_ask_price::DECIMAL(19, 8) AS ask
    FROM best_quotes
    WHERE symbol IS NOT NULL AND best_bid_price > 0 AND best_bid_price <= best_ask_price
      AND best_bid_price < best_ask_price
),
errors AS (
    SELECT symbol, (ask - bid)::DOUBLE AS spread,
           abs((ask::VARCHAR::FLOAT - bid::VARCHAR::FLOAT)::DOUBLE - spread) AS error
    FROM quotes
)
SELECT symbol, count(*) AS quote_count, avg(error) AS mean_error, max(error) AS max_error,
       max(error / spread) AS max_relative_error
FROM errors GROUP BY ALL
