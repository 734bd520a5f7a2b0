WITH overview AS (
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
SELECT view_name,
       CASE view_name
           WHEN 'live_ticker_overview' THEN json_object('symbol', symbol)
           WHEN 'live_candle_series' THEN json_object('symbol', symbol, 'start_time', view_time)
           ELSE json_object('symbol', symbol, 'bucket_start', view_time)
       END::VARCHAR AS doc_id,
       symbol, view_time, price, quantity::DECIMAL(28, 8) AS quantity, item_count
FROM headlines WHERE symbol IS NOT NULL
