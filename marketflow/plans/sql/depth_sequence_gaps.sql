WITH spans AS (
    SELECT *, max(last_update_id) OVER (
        PARTITION BY symbol ORDER BY first_update_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM depth_updates WHERE symbol IS NOT NULL AND first_update_id <= last_update_id
)
SELECT symbol, covered + 1 AS first_missing, first_update_id - 1 AS last_missing,
       first_update_id - covered - 1 AS missing_count, min(event_time) AS resumed_time
FROM spans WHERE first_update_id > covered + 1 GROUP BY ALL
