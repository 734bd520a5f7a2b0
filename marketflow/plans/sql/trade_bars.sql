WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
)
SELECT symbol, floor(trade_time / 10000)::BIGINT * 10000 AS bar_start,
       first(price ORDER BY trade_time, record_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY trade_time, record_id) AS close,
       sum(quantity) AS volume, count(*) AS num_trades,
       sum(if(NOT buyer_is_maker, value, 0)) AS taker_buy_quote_volume
FROM usable GROUP BY ALL
