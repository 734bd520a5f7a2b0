WITH parsed AS (
    SELECT *, TRY_CAST(payload AS JSON) AS j FROM (SELECT DISTINCT * FROM raw_frames)
),
frames AS (
    SELECT *, j -> '$.data' AS d FROM parsed
    WHERE (j ->> '$.stream') IN (SELECT lower(symbol) || '@depth' FROM trading_pairs WHERE subscribed)
),
updates AS (
    SELECT frame_id AS record_id,
           if(json_type(d, '$.s') = 'VARCHAR', d ->> '$.s', NULL) AS symbol,
           TRY_CAST(if(json_type(d, '$.E') LIKE '%INT', d ->> '$.E', NULL) AS BIGINT) AS event_time,
           TRY_CAST(if(json_type(d, '$.U') LIKE '%INT', d ->> '$.U', NULL) AS BIGINT) AS first_update_id,
           TRY_CAST(if(json_type(d, '$.u') LIKE '%INT', d ->> '$.u', NULL) AS BIGINT) AS last_update_id,
           epoch_us(received_at) // 1000 AS arrival_time,
           flatten([[{'side': side, 'level_no': place::INT,
                      'price': try((e ->> '$[0]')::DECIMAL(38, 8)::DECIMAL(18, 8)),
                      'qty': try((e ->> '$[1]')::DECIMAL(38, 8)::DECIMAL(18, 8))}
                     FOR e, place IN if(side = 'bid', json_extract(d, '$.b[*]'), json_extract(d, '$.a[*]'))]
                    FOR side IN ['bid', 'ask']]) AS levels
    FROM frames
    WHERE false NOT IN [json_exists(d, '$.' || k) FOR k IN ['s', 'E', 'U', 'u']]
      AND json_type(d, '$.b') = 'ARRAY' AND json_type(d, '$.a') = 'ARRAY'
)
SELECT * EXCLUDE (levels), unnest(if(len(levels) > 0, levels, [NULL]), recursive := true)
FROM updates
WHERE true NOT IN [level.price IS NULL OR level.qty IS NULL FOR level IN levels]
