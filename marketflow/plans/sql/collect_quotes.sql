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
SELECT TRY_CAST(if(json_type(d, '$.u') LIKE '%INT', d ->> '$.u', NULL) AS BIGINT) AS update_id,
       if(json_type(d, '$.s') = 'VARCHAR', d ->> '$.s', NULL) AS symbol,
       (d ->> '$.b')::DOUBLE AS best_bid_price,
       (d ->> '$.B')::DOUBLE AS best_bid_qty,
       (d ->> '$.a')::DOUBLE AS best_ask_price,
       (d ->> '$.A')::DOUBLE AS best_ask_qty
FROM frames
WHERE stream_name IN (SELECT lower(symbol) || '@bookTicker' FROM trading_pairs WHERE subscribed)
  AND json_exists(d, '$.u')
  AND json_exists(d, '$.s')
  AND isfinite(TRY_CAST(d ->> '$.b' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.B' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.a' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.A' AS DOUBLE))
