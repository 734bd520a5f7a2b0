WITH timed AS (
    SELECT 'trades' AS table_name, trade_time AS sent, arrival_time FROM trades
    UNION ALL SELECT 'depth_updates' AS table_name, event_time AS sent, arrival_time FROM depth_updates
    UNION ALL SELECT 'candle_updates' AS table_name, event_time AS sent, arrival_time FROM candle_updates
    UNION ALL SELECT 'ticker_snapshots' AS table_name, event_time AS sent, arrival_time FROM ticker_snapshots
),
ranked AS (
    SELECT table_name, epoch_ms(sent)::DATE AS event_date, arrival_time - sent AS delay,
           row_number() OVER (PARTITION BY table_name, event_date ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY table_name, event_date) AS n
    FROM timed WHERE sent IS NOT NULL
)
SELECT table_name, event_date, count(*) AS row_count, count(*) FILTER (delay < 0) AS negative_count,
       min(delay) AS min_ms,
       min(delay) FILTER (100 * place >= 50 * n) AS p50_ms,
       min(delay) FILTER (100 * place >= 95 * n) AS p95_ms,
       min(delay) FILTER (100 * place >= 99 * n) AS p99_ms,
       max(delay) AS max_ms
FROM ranked GROUP BY ALL
