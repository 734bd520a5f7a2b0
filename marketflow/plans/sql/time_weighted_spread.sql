WITH quotes AS (
    SELECT *, best_bid_price::DECIMAL(19, 8) AS bid, best_ask_price::DECIMAL(19, 8) AS ask
    FROM best_quotes
    WHERE symbol IS NOT NULL AND best_bid_price > 0 AND best_bid_price <= best_ask_price
),
standing AS (
    SELECT *, least(lead(arrival_time) OVER w, arrival_time + 60000) AS ends FROM quotes
    WINDOW w AS (PARTITION BY symbol ORDER BY arrival_time, record_id)
),
buckets AS (
    SELECT *, floor(arrival_time / 300000)::BIGINT * 300000 + unnest([0, 300000]) AS bucket_start
    FROM standing
),
pieces AS (
    SELECT *, least(ends, bucket_start + 300000) - greatest(arrival_time, bucket_start) AS stood
    FROM buckets
)
SELECT symbol, bucket_start, sum(stood)::BIGINT AS covered_ms,
       sum((ask - bid)::DOUBLE * stood) / sum(stood) AS mean_spread,
       sum((ask - bid) / (ask + bid) * 20000 * stood) / sum(stood) AS mean_spread_bps
FROM pieces WHERE stood > 0 GROUP BY ALL
