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
       TRY_CAST(if(json_type(d, '$.k.t') LIKE '%INT', d ->> '$.k.t', NULL) AS BIGINT) AS start_time,
       TRY_CAST(if(json_type(d, '$.k.T') LIKE '%INT', d ->> '$.k.T', NULL) AS BIGINT) AS close_time,
       (d ->> '$.k.o')::DOUBLE AS open,
       (d ->> '$.k.c')::DOUBLE AS close,
       (d ->> '$.k.h')::DOUBLE AS high,
       (d ->> '$.k.l')::DOUBLE AS low,
       (d ->> '$.k.v')::DOUBLE AS volume,
       TRY_CAST(if(json_type(d, '$.k.n') LIKE '%INT', d ->> '$.k.n', NULL) AS INT) AS num_trades,
       (d ->> '$.k.Q')::DOUBLE AS taker_buy_quote_volume,
       if(json_type(d, '$.k.x') = 'BOOLEAN', d ->> '$.k.x', NULL)::BOOLEAN AS is_closed
FROM frames
WHERE stream_name IN (SELECT lower(symbol) || '@kline_1m' FROM trading_pairs WHERE subscribed)
  AND json_exists(d, '$.s')
  AND json_exists(d, '$.E')
  AND json_exists(d, '$.k.t')
  AND json_exists(d, '$.k.T')
  AND isfinite(TRY_CAST(d ->> '$.k.o' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.k.c' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.k.h' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.k.l' AS DOUBLE))
  AND isfinite(TRY_CAST(d ->> '$.k.v' AS DOUBLE))
  AND json_exists(d, '$.k.n')
  AND isfinite(TRY_CAST(d ->> '$.k.Q' AS DOUBLE))
  AND json_exists(d, '$.k.x')
