WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
      AND buyer_is_maker IS NOT NULL
),
counted AS (
    SELECT *, (quantity::DECIMAL(28, 8) * 100000000)::HUGEINT AS units FROM usable
),
poured AS (
    SELECT *, sum(units) OVER (w ORDER BY trade_time, record_id) AS reached,
           (50 * sum(units) OVER w + count(*) OVER w - 1) // count(*) OVER w AS size
    FROM counted
    WINDOW w AS (PARTITION BY symbol)
),
spread AS (
    SELECT *, unnest(generate_series(((reached - units) // size)::BIGINT,
                                     ((reached - 1) // size)::BIGINT)) AS bucket_no
    FROM poured
),
pieces AS (
    SELECT *, least(reached, (bucket_no + 1) * size) - greatest(reached - units, bucket_no * size) AS part
    FROM spread
),
buckets AS (
    SELECT symbol, bucket_no, size, max(trade_time) AS end_time,
           sum(if(buyer_is_maker, 0, part)) AS bought, sum(if(buyer_is_maker, part, 0)) AS sold
    FROM pieces GROUP BY 1, 2, 3 HAVING sum(part) = size
)
SELECT symbol, bucket_no, end_time, bought::DECIMAL(28, 0) * 0.00000001 AS buy_qty,
       sold::DECIMAL(28, 0) * 0.00000001 AS sell_qty, avg(abs(bought - sold) / size) OVER w AS toxicity
FROM buckets
WINDOW w AS (PARTITION BY symbol ORDER BY bucket_no ROWS 49 PRECEDING)
