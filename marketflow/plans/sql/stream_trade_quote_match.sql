WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
      AND arrival_time - trade_time <= 120000
),
quotes AS (
    SELECT *, best_bid_price::DECIMAL(19, 8) AS bid, best_ask_price::DECIMAL(19, 8) AS ask
    FROM best_quotes
    WHERE symbol IS NOT NULL AND best_bid_price > 0 AND best_bid_price <= best_ask_price
)
SELECT t.record_id AS trade_record_id, q.record_id AS quote_record_id, t.symbol, price,
       best_bid_price, best_ask_price, q.arrival_time - trade_time AS delay_ms
FROM usable t LEFT JOIN quotes q
  ON t.symbol = q.symbol AND q.arrival_time BETWEEN trade_time AND trade_time + 1000
