WITH arrivals AS (
    SELECT DISTINCT symbol, arrival_time FROM best_quotes WHERE symbol IS NOT NULL
)
SELECT symbol, arrival_time AS silent_from,
       lead(arrival_time) OVER (PARTITION BY symbol ORDER BY arrival_time) AS resumed_at,
       coalesce(resumed_at, max(arrival_time) OVER ()) - arrival_time AS silence_ms
FROM arrivals QUALIFY silence_ms > 60000
