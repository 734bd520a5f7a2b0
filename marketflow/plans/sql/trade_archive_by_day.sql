SELECT epoch_ms(trade_time)::DATE AS trade_date, symbol, count(*) AS trade_count,
       count(*) FILTER (arrival_time - trade_time > 60000) AS late_count,
       min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time,
       sum(price::DECIMAL(20, 8) * quantity) AS traded_value
FROM trades WHERE symbol IS NOT NULL AND trade_time IS NOT NULL GROUP BY ALL
