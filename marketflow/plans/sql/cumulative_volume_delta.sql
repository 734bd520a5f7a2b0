WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
),
sided AS (
    SELECT *, CASE buyer_is_maker WHEN false THEN quantity WHEN true THEN -quantity ELSE 0 END AS delta
    FROM usable
)
SELECT record_id, symbol, trade_time, sum(delta) OVER ever AS cumulative_delta,
       sum(delta) OVER today AS day_delta, sum(value) OVER today / sum(quantity) OVER today AS day_vwap
FROM sided
WINDOW ever AS (PARTITION BY symbol ORDER BY trade_time, record_id),
       today AS (PARTITION BY symbol, epoch_ms(trade_time)::DATE ORDER BY trade_time, record_id)
