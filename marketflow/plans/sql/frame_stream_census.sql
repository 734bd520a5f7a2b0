WITH parsed AS (
    SELECT *, TRY_CAST(payload AS JSON) AS j FROM raw_frames
),
named AS (
    SELECT *, if(json_type(j, '$.stream') = 'VARCHAR', j ->> '$.stream', NULL) AS stream_name
    FROM parsed
),
frames AS (
    SELECT *, if(stream_name LIKE '%@%', stream_name[strpos(stream_name, '@') + 1:], NULL) AS channel,
           j -> '$.data' AS d
    FROM named
),
streams AS (
    SELECT lower(symbol) || '@' || unnest(['trade', 'ticker', 'depth', 'bookTicker', 'kline_1m']) AS name
    FROM trading_pairs WHERE subscribed
)
SELECT coalesce(stream_name, '') AS stream_name, channel,
       coalesce(stream_name IN (FROM streams), false) AS selected,
       count(*) AS row_count, count(DISTINCT frame_id) AS frame_count,
       sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM frames GROUP BY 1, 2, 3
