WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
),
placed AS (
    SELECT *, (1000 * (trade_time - min(trade_time) OVER ())
               // (max(trade_time) OVER () - min(trade_time) OVER () + 1))::INT AS pixel
    FROM usable
)
SELECT record_id, symbol, pixel, trade_time, price,
       row_number() OVER (w ORDER BY trade_time, record_id) = 1 AS is_first,
       row_number() OVER (w ORDER BY trade_time DESC, record_id DESC) = 1 AS is_last,
       row_number() OVER (w ORDER BY price, trade_time, record_id) = 1 AS is_low,
       row_number() OVER (w ORDER BY price DESC, trade_time, record_id) = 1 AS is_high
FROM placed
WINDOW w AS (PARTITION BY symbol, pixel)
QUALIFY is_first OR is_last OR is_low OR is_high
