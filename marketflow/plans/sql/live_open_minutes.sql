WITH records AS (
    SELECT *, start_time AS time, 'candle' AS kind FROM candle_updates
    UNION ALL BY NAME
    SELECT symbol, arrival_time, trade_time AS time, 'trade' AS kind,
           CASE buyer_is_maker WHEN false THEN quantity WHEN true THEN -quantity END AS signed_qty
    FROM trades WHERE price > 0 AND quantity > 0
    UNION ALL BY NAME
    SELECT symbol, arrival_time, event_time AS time, 'depth' AS kind FROM depth_updates
),
seen AS (
    SELECT *, floor(time / 60000)::BIGINT * 60000 AS bucket_start
    FROM records, (VALUES (1), (2)) AS readings(reading_no)
    WHERE symbol IS NOT NULL AND time IS NOT NULL
      AND (reading_no = 2
           OR arrival_time <= (SELECT max(start_time) + 30000 FROM candle_updates WHERE symbol IS NOT NULL))
)
SELECT reading_no, symbol, bucket_start, open, high, low, close, volume, is_closed,
       count(*) FILTER (kind = 'trade') OVER w AS trade_count,
       coalesce(sum(signed_qty) OVER w, 0)::DECIMAL(28, 8) AS net_qty,
       count(*) FILTER (kind = 'depth') OVER w AS depth_count
FROM seen
WINDOW w AS (PARTITION BY reading_no, symbol, bucket_start)
QUALIFY row_number() OVER (w ORDER BY is_closed DESC NULLS LAST, event_time DESC NULLS LAST,
                                      num_trades DESC NULLS LAST, record_id DESC NULLS LAST) = 1
