WITH messages AS (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS j FROM topic_messages
    WHERE topic = 'kline1m_automation'
),
decoded AS (
    SELECT if(json_type(j, '$.symbol') = 'VARCHAR', j ->> '$.symbol', NULL) AS symbol,
           TRY_CAST(if(json_type(j, '$.event_time') LIKE '%INT',
                       j ->> '$.event_time', NULL) AS BIGINT) AS event_time,
           TRY_CAST(if(json_type(j, '$.start_time') LIKE '%INT',
                       j ->> '$.start_time', NULL) AS BIGINT) AS start_time,
           TRY_CAST(if(json_type(j, '$.close_time') LIKE '%INT',
                       j ->> '$.close_time', NULL) AS BIGINT) AS close_time,
           TRY_CAST((j -> '$.open')::VARCHAR AS FLOAT) AS open,
           TRY_CAST((j -> '$.close')::VARCHAR AS FLOAT) AS close,
           TRY_CAST((j -> '$.high')::VARCHAR AS FLOAT) AS high,
           TRY_CAST((j -> '$.low')::VARCHAR AS FLOAT) AS low,
           TRY_CAST((j -> '$.volume')::VARCHAR AS FLOAT) AS volume,
           TRY_CAST(if(json_type(j, '$.num_trades') LIKE '%INT',
                       j ->> '$.num_trades', NULL) AS INT) AS num_trades,
           TRY_CAST((j -> '$.taker_buy_quote_volume')::VARCHAR AS FLOAT) AS taker_buy_quote_volume,
           if(json_type(j, '$.is_closed') = 'BOOLEAN', j ->> '$.is_closed', NULL)::BOOLEAN AS is_closed
    FROM messages
)
SELECT *,
       (close - open)::DOUBLE / nullif(open, 0)::DOUBLE AS price_change_percent,
       high - low AS volatility,
       strftime(epoch_ms(event_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time_ts,
       strftime(epoch_ms(start_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS start_time_ts,
       strftime(epoch_ms(close_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS close_time_ts
FROM decoded
