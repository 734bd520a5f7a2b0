WITH messages AS (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS j FROM topic_messages
    WHERE topic = 'bookTicker_automation'
),
decoded AS (
    SELECT TRY_CAST(if(json_type(j, '$.update_id') LIKE '%INT',
                       j ->> '$.update_id', NULL) AS BIGINT) AS update_id,
           if(json_type(j, '$.symbol') = 'VARCHAR', j ->> '$.symbol', NULL) AS symbol,
           TRY_CAST((j -> '$.best_bid_price')::VARCHAR AS FLOAT) AS best_bid_price,
           TRY_CAST((j -> '$.best_bid_qty')::VARCHAR AS FLOAT) AS best_bid_qty,
           TRY_CAST((j -> '$.best_ask_price')::VARCHAR AS FLOAT) AS best_ask_price,
           TRY_CAST((j -> '$.best_ask_qty')::VARCHAR AS FLOAT) AS best_ask_qty
    FROM messages
)
SELECT *,
       best_ask_price - best_bid_price AS spread
FROM decoded
