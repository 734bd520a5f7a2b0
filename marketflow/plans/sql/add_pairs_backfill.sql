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
loads AS (
    SELECT lower(symbol) || '@trade' AS stream_name, min(if(subscribed, 1, 2)) AS load_no
    FROM trading_pairs GROUP BY ALL
),
accepted AS (
    SELECT DISTINCT frame_id, stream_name,
           TRY_CAST(if(json_type(d, '$.T') LIKE '%INT', d ->> '$.T', NULL) AS BIGINT) AS trade_time
    FROM frames
    WHERE json_exists(d, '$.s')
      AND isfinite(TRY_CAST(d ->> '$.p' AS DOUBLE))
      AND isfinite(TRY_CAST(d ->> '$.q' AS DOUBLE))
      AND json_exists(d, '$.T')
      AND json_exists(d, '$.m')
)
SELECT stream_name, load_no, count(*) AS trade_count,
       min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time
FROM accepted JOIN loads USING (stream_name) GROUP BY ALL
