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
flat AS (
    SELECT if(json_type(d, '$.s') = 'VARCHAR', d ->> '$.s', NULL) AS symbol,
           TRY_CAST(if(json_type(d, '$.t') LIKE '%INT', d ->> '$.t', NULL) AS BIGINT) AS trade_id,
           try((d ->> '$.p')::DECIMAL(38, 8)::DECIMAL(18, 8)) AS price,
           try((d ->> '$.q')::DECIMAL(38, 8)::DECIMAL(18, 8)) AS quantity,
           TRY_CAST(if(json_type(d, '$.T') LIKE '%INT', d ->> '$.T', NULL) AS BIGINT) AS trade_time,
           if(json_type(d, '$.m') = 'BOOLEAN', d ->> '$.m', NULL)::BOOLEAN AS buyer_is_maker,
           received_at, frame_id
    FROM frames WHERE stream_name LIKE '%@trade'
)
SELECT * EXCLUDE (frame_id) FROM flat
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY received_at, frame_id) = 1
