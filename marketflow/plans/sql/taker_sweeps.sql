WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
      AND buyer_is_maker IS NOT NULL
)
SELECT symbol, trade_time, if(buyer_is_maker, 'sell', 'buy') AS side, count(*) AS fill_count,
       count(DISTINCT price) AS level_count, sum(quantity) AS quantity,
       if(buyer_is_maker, max(price), min(price)) AS first_price,
       if(buyer_is_maker, min(price), max(price)) AS last_price,
       sum(value) / sum(quantity) AS vwap, 10000 * abs(vwap - first_price) / first_price AS slippage_bps
FROM usable GROUP BY symbol, trade_time, buyer_is_maker HAVING level_count > 1
