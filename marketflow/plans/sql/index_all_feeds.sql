WITH messages AS (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS j FROM topic_messages
),
routes(topic, index_name, time_path) AS (
    VALUES ('trade_automation', 'trade_index', '$.trade_time'),
           ('ticker_automation', 'ticker_index', '$.event_time'),
           ('depth_automation', 'depth_index', '$.event_time'),
           ('bookTicker_automation', 'bookticker_index', NULL),
           ('kline1m_automation', 'kline1m_index', '$.event_time')
),
decoded AS (
    SELECT index_name,
           if(json_type(j, '$.symbol') = 'VARCHAR', j ->> '$.symbol', NULL) AS symbol,
           TRY_CAST(if(json_type(j, time_path) LIKE '%INT', j ->> time_path, NULL) AS BIGINT) AS millis
    FROM messages JOIN routes USING (topic)
)
SELECT index_name, symbol, count(*) AS row_count,
       strftime(epoch_ms(min(millis)), '%Y-%m-%dT%H:%M:%S.%gZ') AS first_ts,
       strftime(epoch_ms(max(millis)), '%Y-%m-%dT%H:%M:%S.%gZ') AS last_ts
FROM decoded GROUP BY ALL
