WITH quoted AS (
    SELECT floor(arrival_time / 1000) AS second, min(arrival_time) AS first, max(arrival_time) AS last
    FROM best_quotes WHERE symbol IS NOT NULL AND update_id IS NOT NULL GROUP BY symbol, second
    QUALIFY coalesce(max(update_id) > max(max(update_id)) OVER (
        PARTITION BY symbol ORDER BY second ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
), timed AS (
    SELECT 'trades' AS table_name, trade_time AS sent FROM trades
    UNION ALL SELECT 'depth_updates', event_time FROM depth_updates
    UNION ALL SELECT 'candle_updates', event_time FROM candle_updates
    UNION ALL SELECT 'ticker_snapshots', event_time FROM ticker_snapshots
    UNION ALL SELECT 'best_quotes', unnest([first, last]) FROM quoted
), ticks AS (
    SELECT *, dense_rank() OVER (ORDER BY floor(sent / 1000)) AS tick FROM timed WHERE sent IS NOT NULL
), feeds AS (
    SELECT table_name, (SELECT max(tick) + 1 FROM ticks) AS last_tick,
           greatest(10, ceil(ln(1e-9) / ln(1 - count(DISTINCT tick) / (SELECT max(tick) + 1 FROM ticks))))
               AS own_limit
    FROM ticks GROUP BY table_name
), holes AS (
    SELECT table_name, lag(sent) OVER feed AS stopped_at, sent AS resumed_at,
           resumed_at - stopped_at AS silence_ms, tick - lag(tick, 1, 0) OVER feed - 1 AS missed_seconds
    FROM (FROM ticks UNION ALL SELECT table_name, NULL, last_tick FROM feeds)
    WINDOW feed AS (PARTITION BY table_name ORDER BY tick, sent)
)
SELECT holes.*, if(missed_seconds >= own_limit, 'outage', 'pause') AS kind
FROM holes JOIN feeds USING (table_name)
WHERE missed_seconds >= own_limit OR silence_ms >= (missed_seconds + own_limit) * 1000
