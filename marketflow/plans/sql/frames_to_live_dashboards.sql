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
    SELECT DISTINCT frame_id, received_at, channel, d FROM judged
    WHERE stream_name IN (FROM streams) AND reason IS NULL
      AND true NOT IN [try((d ->> ('$.' || k))::DECIMAL(38, 8)::DECIMAL(18, 8)) IS NULL
                       FOR k IN amounts]
      AND true NOT IN [try((d ->> ('$.' || k))::DECIMAL(38, 8)::DECIMAL(28, 8)) IS NULL
                       FOR k IN volumes]
),
records AS (
    SELECT channel, d, frame_id AS record_id, epoch_us(received_at) // 1000 AS arrival_time,
           if(json_type(d, '$.s') = 'VARCHAR', d ->> '$.s', NULL) AS symbol,
           TRY_CAST(if(json_type(d, '$.E') LIKE '%INT', d ->> '$.E', NULL) AS BIGINT) AS event_time
    FROM accepted
),
ticker_snapshots AS (
    SELECT *, try((d ->> '$.c')::DECIMAL(38, 8)::DECIMAL(18, 8)) AS close,
           try((d ->> '$.v')::DECIMAL(38, 8)::DECIMAL(28, 8)) AS volume,
           TRY_CAST(if(json_type(d, '$.n') LIKE '%INT', d ->> '$.n', NULL) AS INT) AS num_trades
    FROM records WHERE channel = 'ticker'
),
depth_updates AS (
    SELECT *, try((d ->> '$.b[0][0]')::DECIMAL(38, 8)::DECIMAL(18, 8)) AS best_bid_price,
           try((d ->> '$.b[0][1]')::DECIMAL(38, 8)::DECIMAL(18, 8)) AS best_bid_qty,
           TRY_CAST(if(json_type(d, '$.u') LIKE '%INT', d ->> '$.u', NULL) AS BIGINT) AS last_update_id
    FROM records WHERE channel = 'depth'
),
candle_updates AS (
    SELECT *, try((d ->> '$.k.c')::DECIMAL(38, 8)::DECIMAL(18, 8)) AS close,
           try((d ->> '$.k.v')::DECIMAL(38, 8)::DECIMAL(28, 8)) AS volume,
           TRY_CAST(if(json_type(d, '$.k.t') LIKE '%INT', d ->> '$.k.t', NULL) AS BIGINT) AS start_time,
           TRY_CAST(if(json_type(d, '$.k.n') LIKE '%INT', d ->> '$.k.n', NULL) AS INT) AS num_trades,
           if(json_type(d, '$.k.x') = 'BOOLEAN', d ->> '$.k.x', NULL)::BOOLEAN AS is_closed
    FROM records WHERE channel = 'kline_1m'
),
trades AS (
    SELECT *, try((d ->> '$.p')::DECIMAL(38, 8)::DECIMAL(18, 8)) AS price,
           try((d ->> '$.q')::DECIMAL(38, 8)::DECIMAL(18, 8)) AS quantity,
           TRY_CAST(if(json_type(d, '$.T') LIKE '%INT', d ->> '$.T', NULL) AS BIGINT) AS trade_time,
           if(json_type(d, '$.m') = 'BOOLEAN', d ->> '$.m', NULL)::BOOLEAN AS buyer_is_maker
    FROM records WHERE channel = 'trade'
),
overview AS (
    SELECT symbol, event_time, close, volume, count(*) OVER w AS snapshot_count FROM ticker_snapshots
    WHERE event_time IS NOT NULL
    WINDOW w AS (PARTITION BY symbol)
    QUALIFY row_number() OVER (w ORDER BY event_time DESC, num_trades DESC NULLS LAST, record_id DESC) = 1
),
depth AS (
    SELECT symbol, event_time // 60000 * 60000 AS bucket_start, best_bid_price, best_bid_qty,
           count(*) OVER w AS update_count
    FROM depth_updates WHERE arrival_time - event_time <= 120000
    WINDOW w AS (PARTITION BY symbol, event_time // 60000)
    QUALIFY row_number() OVER (w ORDER BY last_update_id DESC NULLS LAST, record_id DESC) = 1
),
candles AS (
    SELECT symbol, start_time, close, volume, num_trades FROM candle_updates
    WHERE arrival_time - start_time <= 180000
    WINDOW w AS (PARTITION BY symbol, start_time)
    QUALIFY row_number() OVER (w ORDER BY is_closed DESC NULLS LAST, event_time DESC NULLS LAST,
                                          num_trades DESC NULLS LAST, record_id DESC) = 1
),
flow AS (
    SELECT symbol, trade_time // 60000 * 60000 AS bucket_start,
           sum(price::DECIMAL(20, 8) * quantity) / sum(quantity) AS vwap,
           sum(CASE buyer_is_maker WHEN false THEN quantity WHEN true THEN -quantity ELSE 0 END) AS net_qty,
           count(*) AS trade_count
    FROM trades WHERE price > 0 AND quantity > 0 AND arrival_time - trade_time <= 120000
    GROUP BY 1, 2
),
headlines(view_name, symbol, view_time, price, quantity, item_count) AS (
    SELECT 'live_ticker_overview', * FROM overview
    UNION ALL SELECT 'live_depth_profile', * FROM depth
    UNION ALL SELECT 'live_candle_series', * FROM candles
    UNION ALL SELECT 'live_trade_flow', * FROM flow
)
SELECT view_name, symbol, view_time, price, quantity::DECIMAL(28, 8) AS quantity, item_count
FROM headlines WHERE symbol IS NOT NULL
