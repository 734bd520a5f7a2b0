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
       TRY_CAST(if(json_type(d, '$.E') LIKE '%INT', d ->> '$.E', NULL) AS BIGINT) AS event_time,
       TRY_CAST(if(json_type(d, '$.U') LIKE '%INT', d ->> '$.U', NULL) AS BIGINT) AS first_update_id,
       TRY_CAST(if(json_type(d, '$.u') LIKE '%INT', d ->> '$.u', NULL) AS BIGINT) AS last_update_id,
       (d ->> '$.b[0][0]')::DOUBLE AS best_bid_price,
       (d ->> '$.b[0][1]')::DOUBLE AS best_bid_qty,
       (d ->> '$.a[0][0]')::DOUBLE AS best_ask_price,
       (d ->> '$.a[0][1]')::DOUBLE AS best_ask_qty
FROM frames
WHERE stream_name IN (SELECT lower(symbol) || '@depth' FROM trading_pairs WHERE subscribed)
  AND json_exists(d, '$.s')
  AND json_exists(d, '$.E')
  AND json_exists(d, '$.U')
  AND json_exists(d, '$.u')
  AND isfinite(TRY_CAST(d ->> '$.b[0][0]' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.b[0][1]' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.a[0][0]' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.a[0][1]' AS DOUBLE))
