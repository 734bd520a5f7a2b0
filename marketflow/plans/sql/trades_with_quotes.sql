WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
),
quotes AS (
    SELECT *, best_bid_price::DECIMAL(19, 8) AS bid, best_ask_price::DECIMAL(19, 8) AS ask
    FROM best_quotes
    WHERE symbol IS NOT NULL AND best_bid_price > 0 AND best_bid_price <= best_ask_price
),
latest AS (
    SELECT symbol, arrival_time AS since, bid, ask FROM quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, arrival_time ORDER BY record_id DESC) = 1
),
matched AS (
    SELECT t.*, bid, ask, trade_time - since AS age, coalesce(age <= 60000, false) AS fresh
    FROM usable t ASOF LEFT JOIN latest q ON t.symbol = q.symbol AND trade_time >= since
)
SELECT record_id, symbol, trade_time, price, if(fresh, bid, NULL) AS best_bid_price,
       if(fresh, ask, NULL) AS best_ask_price, if(fresh, age, NULL) AS quote_age_ms,
       CASE WHEN NOT fresh THEN 'no_quote'
            WHEN price NOT BETWEEN bid AND ask THEN 'outside'
            WHEN price = ask THEN 'at_ask'
            WHEN price = bid THEN 'at_bid'
            ELSE 'inside' END AS placement
FROM matched
