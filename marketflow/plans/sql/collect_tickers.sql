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
       (d ->> '$.o')::DOUBLE AS open,
       (d ->> '$.c')::DOUBLE AS close,
       (d ->> '$.h')::DOUBLE AS high,
       (d ->> '$.l')::DOUBLE AS low,
       (d ->> '$.P')::DOUBLE AS price_change_percent,
       (d ->> '$.v')::DOUBLE AS volume,
       (d ->> '$.q')::DOUBLE AS quote_volume,
       (d ->> '$.b')::DOUBLE AS best_bid_price,
       (d ->> '$.a')::DOUBLE AS best_ask_price,
       TRY_CAST(if(json_type(d, '$.n') LIKE '%INT', d ->> '$.n', NULL) AS INT) AS num_trades,
       TRY_CAST(if(json_type(d, '$.E') LIKE '%INT', d ->> '$.E', NULL) AS BIGINT) AS event_time
FROM frames
WHERE stream_name IN (SELECT lower(symbol) || '@ticker' FROM trading_pairs WHERE subscribed)
  AND json_exists(d, '$.s')
  AND isfinite(TRY_CAST(d ->> '$.o' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.c' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.h' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.l' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.P' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.v' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.q' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.b' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.a' AS DOUBLE))
  AND json_exists(d, '$.n')
  AND json_exists(d, '$.E')
