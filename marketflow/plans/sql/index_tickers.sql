WITH messages AS (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS j FROM topic_messages
    WHERE topic = 'ticker_automation'
),
decoded AS (
    SELECT if(json_type(j, '$.symbol') = 'VARCHAR', j ->> '$.symbol', NULL) AS symbol,
           TRY_CAST((j -> '$.open')::VARCHAR AS FLOAT) AS open,
           TRY_CAST((j -> '$.close')::VARCHAR AS FLOAT) AS close,
           TRY_CAST((j -> '$.high')::VARCHAR AS FLOAT) AS high,
           TRY_CAST((j -> '$.low')::VARCHAR AS FLOAT) AS low,
           TRY_CAST((j -> '$.price_change_percent')::VARCHAR AS FLOAT) AS price_change_percent,
           TRY_CAST((j -> '$.volume')::VARCHAR AS FLOAT) AS volume,
           TRY_CAST((j -> '$.quote_volume')::VARCHAR AS FLOAT) AS quote_volume,
           TRY_CAST((j -> '$.best_bid_price')::VARCHAR AS FLOAT) AS best_bid_price,
           TRY_CAST((j -> '$.best_ask_price')::VARCHAR AS FLOAT) AS best_ask_price,
           TRY_CAST(if(json_type(j, '$.num_trades') LIKE '%INT',
                       j ->> '$.num_trades', NULL) AS INT) AS num_trades,
           TRY_CAST(if(json_type(j, '$.event_time') LIKE '%INT',
                       j ->> '$.event_time', NULL) AS BIGINT) AS event_time
    FROM messages
)
SELECT *,
       strftime(epoch_ms(event_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time_ts,
       best_ask_price - best_bid_price AS spread
FROM decoded
