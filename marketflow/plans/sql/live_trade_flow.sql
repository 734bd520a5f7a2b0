WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
      AND arrival_time - trade_time <= 120000
)
SELECT symbol, floor(trade_time / 60000)::BIGINT * 60000 AS bucket_start,
       count(*) AS trade_count,
       sum(quantity) AS quantity,
       sum(if(NOT buyer_is_maker, quantity, 0)) AS buy_qty,
       sum(if(buyer_is_maker, quantity, 0)) AS sell_qty,
       buy_qty - sell_qty AS net_qty,
       sum(value) AS traded_value,
       sum(value) / sum(quantity) AS vwap
FROM usable GROUP BY 1, 2
