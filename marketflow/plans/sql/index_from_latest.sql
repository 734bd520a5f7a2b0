WITH messages AS (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS j, epoch_us(broker_time) AS us FROM topic_messages
    WHERE topic IN ('trade_automation', 'ticker_automation', 'depth_automation',
                    'bookTicker_automation', 'kline1m_automation')
),
halves AS (
    SELECT *, 2 * us <= min(us) OVER w + max(us) OVER w AS is_early FROM messages
    WINDOW w AS (PARTITION BY topic)
),
marked AS (
    SELECT *, max(offset_no) FILTER (is_early) OVER (PARTITION BY topic, partition_no) AS backlog_end,
           coalesce(offset_no > backlog_end, true) AS is_new
    FROM halves
)
SELECT topic, partition_no, backlog_end,
       count(*) FILTER (NOT is_new) AS skipped_count, count(*) FILTER (is_new) AS indexed_count,
       min(offset_no) FILTER (is_new) AS first_offset, max(offset_no) FILTER (is_new) AS last_offset,
       coalesce(last_offset - coalesce(backlog_end, first_offset - 1) - indexed_count, 0) AS lost_count,
       count(DISTINCT j ->> '$.symbol') FILTER (is_new AND json_type(j, '$.symbol') = 'VARCHAR')
           AS symbol_count
FROM marked GROUP BY 1, 2, 3
