WITH messages AS (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS j FROM topic_messages
    WHERE topic = 'trade_automation'
),
halves AS (
    SELECT *, epoch_us(broker_time) AS us,
           if(2 * us <= min(us) OVER () + max(us) OVER (), 1, 2) AS half
    FROM messages
)
SELECT partition_no, offset_no, half AS run_no,
       if(json_type(j, '$.symbol') = 'VARCHAR', j ->> '$.symbol', NULL) AS symbol,
       TRY_CAST(if(json_type(j, '$.trade_time') LIKE '%INT',
                   j ->> '$.trade_time', NULL) AS BIGINT) AS trade_time
FROM halves
