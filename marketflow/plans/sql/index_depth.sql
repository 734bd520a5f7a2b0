WITH messages AS (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS j FROM topic_messages
    WHERE topic = 'depth_automation'
),
decoded AS (
    SELECT if(json_type(j, '$.symbol') = 'VARCHAR', j ->> '$.symbol', NULL) AS symbol,
           TRY_CAST(if(json_type(j, '$.event_time') LIKE '%INT',
                       j ->> '$.event_time', NULL) AS BIGINT) AS event_time,
           TRY_CAST(if(json_type(j, '$.first_update_id') LIKE '%INT',
                       j ->> '$.first_update_id', NULL) AS BIGINT) AS first_update_id,
           TRY_CAST(if(json_type(j, '$.last_update_id') LIKE '%INT',
                       j ->> '$.last_update_id', NULL) AS BIGINT) AS last_update_id,
           TRY_CAST((j -> '$.best_bid_price')::VARCHAR AS FLOAT) AS best_bid_price,
           TRY_CAST((j -> '$.best_bid_qty')::VARCHAR AS FLOAT) AS best_bid_qty,
           TRY_CAST((j -> '$.best_ask_price')::VARCHAR AS FLOAT) AS best_ask_price,
           TRY_CAST((j -> '$.best_ask_qty')::VARCHAR AS FLOAT) AS best_ask_qty
    FROM messages
)
SELECT *,
       strftime(epoch_ms(event_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time_ts
FROM decoded
