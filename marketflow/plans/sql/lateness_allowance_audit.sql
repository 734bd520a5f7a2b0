WITH lags AS (
    SELECT max(trade_time) OVER (ORDER BY arrival_time, record_id) - trade_time AS lag_ms
    FROM trades WHERE trade_time IS NOT NULL
),
allowances AS (
    SELECT unnest([0, 1000, 10000, 60000, 120000, 600000, 3600000])::BIGINT AS allowance_ms
),
counted AS (
    SELECT allowance_ms, (SELECT count(*) FROM lags) AS trade_count,
           (SELECT count(*) FROM lags WHERE lag_ms > allowance_ms) AS lost_count
    FROM allowances
)
SELECT *, lost_count / nullif(trade_count, 0) AS lost_share FROM counted
