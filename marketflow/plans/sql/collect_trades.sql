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
)
SELECT if(json_type(d, '$.s') = 'VARCHAR', d ->> '$.s', NULL) AS symbol,
       (d ->> '$.p')::DOUBLE AS price,
       (d ->> '$.q')::DOUBLE AS quantity,
       TRY_CAST(if(json_type(d, '$.T') LIKE '%INT', d ->> '$.T', NULL) AS BIGINT) AS trade_time,
       if(json_type(d, '$.m') = 'BOOLEAN', d ->> '$.m', NULL)::BOOLEAN AS buyer_is_maker
FROM frames
WHERE stream_name IN (SELECT lower(symbol) || '@trade' FROM trading_pairs WHERE subscribed)
  AND json_exists(d, '$.s')
  AND isfinite(TRY_CAST(d ->> '$.p' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.q' AS DOUBLE))
  AND json_exists(d, '$.T')
  AND json_exists(d, '$.m')
