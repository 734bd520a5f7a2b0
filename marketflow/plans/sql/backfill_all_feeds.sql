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
),
wire(channel, keys, amounts, volumes) AS (
    VALUES ('trade', ['s', 'p', 'q', 'T', 'm'],
            ['p', 'q'], []),
           ('ticker', ['s', 'o', 'c', 'h', 'l', 'P', 'v', 'q', 'b', 'a', 'n', 'E'],
            ['o', 'c', 'h', 'l', 'P', 'b', 'a'], ['v', 'q']),
           ('depth', ['s', 'E', 'U', 'u', 'b', 'a'],
            ['b[0][0]', 'b[0][1]', 'a[0][0]', 'a[0][1]'], []),
           ('bookTicker', ['u', 's', 'b', 'B', 'a', 'A'],
            ['b', 'B', 'a', 'A'], []),
           ('kline_1m', ['s', 'E', 'k.t', 'k.T', 'k.o', 'k.c', 'k.h', 'k.l', 'k.v', 'k.n', 'k.Q', 'k.x'],
            ['k.o', 'k.c', 'k.h', 'k.l'], ['k.v', 'k.Q'])
),
judged AS (
    SELECT *, CASE
        WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN channel IS NULL THEN 'missing_key'
        WHEN true IN [json_exists(d, '$.' || k) IS NOT true FOR k IN keys] THEN 'missing_key'
        WHEN channel = 'depth' AND 0 IN (json_array_length(d, '$.b'), json_array_length(d, '$.a'))
            THEN 'empty_side'
        WHEN true IN [isfinite(TRY_CAST(d ->> ('$.' || k) AS DOUBLE)) IS NOT true
                      FOR k IN amounts || volumes] THEN 'bad_number'
    END AS reason
    FROM frames LEFT JOIN wire USING (channel)
),
accepted AS (
    SELECT DISTINCT frame_id, channel, d FROM judged
    WHERE stream_name IN (FROM streams) AND reason IS NULL
      AND true NOT IN [try((d ->> ('$.' || k))::DECIMAL(38, 8)::DECIMAL(18, 8)) IS NULL
                       FOR k IN amounts]
      AND true NOT IN [try((d ->> ('$.' || k))::DECIMAL(38, 8)::DECIMAL(28, 8)) IS NULL
                       FOR k IN volumes]
)
SELECT channel, if(json_type(d, '$.s') = 'VARCHAR', d ->> '$.s', NULL) AS symbol,
       count(*) AS row_count,
       sum(CASE
           WHEN channel = 'trade'
           THEN try((d ->> '$.p')::DECIMAL(38, 8)::DECIMAL(20, 8))
              * try((d ->> '$.q')::DECIMAL(38, 8)::DECIMAL(18, 8))
           WHEN channel IN ('ticker', 'bookTicker')
           THEN try((d ->> '$.a')::DECIMAL(38, 8)::DECIMAL(20, 8))
              - try((d ->> '$.b')::DECIMAL(38, 8)::DECIMAL(18, 8))
           WHEN channel = 'kline_1m'
           THEN try((d ->> '$.k.h')::DECIMAL(38, 8)::DECIMAL(20, 8))
              - try((d ->> '$.k.l')::DECIMAL(38, 8)::DECIMAL(18, 8))
       END) AS derived_total
FROM accepted GROUP BY ALL
