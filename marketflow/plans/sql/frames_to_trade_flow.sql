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
           try((d ->> '$.p')::DECIMAL(38, 8)::DECIMAL(18, 8)) AS price,
           try((d ->> '$.q')::DECIMAL(38, 8)::DECIMAL(18, 8)) AS quantity,
           TRY_CAST(if(json_type(d, '$.T') LIKE '%INT', d ->> '$.T', NULL) AS BIGINT) AS trade_time,
           if(json_type(d, '$.m') = 'BOOLEAN', d ->> '$.m', NULL)::BOOLEAN AS buyer_is_maker
    FROM frames
    WHERE stream_name IN (SELECT lower(symbol) || '@trade' FROM trading_pairs WHERE subscribed)
      AND json_exists(d, '$.m')
),
usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM flat
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
)
SELECT symbol, floor(trade_time / 3600000)::BIGINT * 3600000 AS bucket_start,
       count(*) AS trade_count,
       sum(quantity) AS quantity,
       sum(if(NOT buyer_is_maker, quantity, 0)) AS buy_qty,
       sum(if(buyer_is_maker, quantity, 0)) AS sell_qty,
       buy_qty - sell_qty AS net_qty,
       sum(value) AS traded_value,
       sum(value) / sum(quantity) AS vwap
FROM usable GROUP BY 1, 2
