WITH messages AS (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS j FROM topic_messages
),
kinds(topic, kind, names) AS (
    VALUES ('trade_automation', 'text', ['symbol']),
           ('trade_automation', 'number', ['price', 'quantity']),
           ('trade_automation', 'long', ['trade_time']),
           ('trade_automation', 'flag', ['buyer_is_maker']),
           ('ticker_automation', 'text', ['symbol']),
           ('ticker_automation', 'number', ['open', 'close', 'high', 'low',
            'price_change_percent', 'volume', 'quote_volume', 'best_bid_price',
            'best_ask_price']),
           ('ticker_automation', 'int', ['num_trades']),
           ('ticker_automation', 'long', ['event_time']),
           ('depth_automation', 'text', ['symbol']),
           ('depth_automation', 'long', ['event_time', 'first_update_id',
            'last_update_id']),
           ('depth_automation', 'number', ['best_bid_price', 'best_bid_qty',
            'best_ask_price', 'best_ask_qty']),
           ('bookTicker_automation', 'long', ['update_id']),
           ('bookTicker_automation', 'text', ['symbol']),
           ('bookTicker_automation', 'number', ['best_bid_price', 'best_bid_qty',
            'best_ask_price', 'best_ask_qty']),
           ('kline1m_automation', 'text', ['symbol']),
           ('kline1m_automation', 'long', ['event_time', 'start_time', 'close_time']),
           ('kline1m_automation', 'number', ['open', 'close', 'high', 'low', 'volume',
            'taker_buy_quote_volume']),
           ('kline1m_automation', 'int', ['num_trades']),
           ('kline1m_automation', 'flag', ['is_closed'])
),
fields AS (
    SELECT topic, kind, unnest(names) AS name FROM kinds
),
checked AS (
    SELECT *, json_type(j, '$.' || name) AS found, CASE kind
        WHEN 'text' THEN found = 'VARCHAR'
        WHEN 'flag' THEN found = 'BOOLEAN'
        WHEN 'number' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'long' THEN found LIKE '%INT' AND TRY_CAST(j ->> name AS BIGINT) IS NOT NULL
        WHEN 'int' THEN found LIKE '%INT' AND TRY_CAST(j ->> name AS INT) IS NOT NULL
    END AS sound
    FROM messages JOIN fields USING (topic)
),
retried AS (
    SELECT *, j ->> upper(name) AS shouted, json_type(j, '$.' || upper(name)) AS shouted_type, CASE kind
        WHEN 'text' THEN shouted_type = 'VARCHAR'
        WHEN 'flag' THEN shouted_type = 'BOOLEAN'
        WHEN 'number' THEN isfinite(TRY_CAST(j ->> name AS DOUBLE)) OR isfinite(TRY_CAST(shouted AS DOUBLE))
        WHEN 'long' THEN shouted_type LIKE '%INT' AND TRY_CAST(shouted AS BIGINT) IS NOT NULL
        WHEN 'int' THEN shouted_type LIKE '%INT' AND TRY_CAST(shouted AS INT) IS NOT NULL
    END AS mendable
    FROM checked WHERE sound IS NOT true
)
SELECT topic, partition_no, offset_no,
       any_value(j ->> if(json_type(j, '$.symbol') = 'VARCHAR', 'symbol', 'SYMBOL')) AS symbol,
       list(name ORDER BY name) AS mended_fields
FROM retried GROUP BY 1, 2, 3 HAVING bool_and(mendable IS true)
