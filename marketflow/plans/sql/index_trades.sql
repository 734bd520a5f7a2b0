WITH messages AS (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS j FROM topic_messages
    WHERE topic = 'trade_automation'
),
decoded AS (
    SELECT if(json_type(j, '$.symbol') = 'VARCHAR', j ->> '$.symbol', NULL) AS symbol,
           TRY_CAST((j -> '$.price')::VARCHAR AS FLOAT) AS price,
           TRY_CAST((j -> '$.quantity')::VARCHAR AS FLOAT) AS quantity,
           TRY_CAST(if(json_type(j, '$.trade_time') LIKE '%INT',
                       j ->> '$.trade_time', NULL) AS BIGINT) AS trade_time,
           if(json_type(j, '$.buyer_is_maker') = 'BOOLEAN',
              j ->> '$.buyer_is_maker', NULL)::BOOLEAN AS buyer_is_maker
    FROM messages
)
SELECT *,
       strftime(epoch_ms(trade_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS trade_time_ts,
       price * quantity AS trade_value
FROM decoded
