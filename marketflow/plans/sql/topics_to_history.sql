WITH messages AS (
    SELECT *, TRY_CAST(try(decode(payload)) AS JSON) AS j FROM topic_messages
),
trades AS (
    SELECT if(json_type(j, '$.symbol') = 'VARCHAR', j ->> '$.symbol', NULL) AS symbol,
           try((j -> '$.price')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS price,
           try((j -> '$.quantity')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS quantity,
           TRY_CAST(if(json_type(j, '$.trade_time') LIKE '%INT',
                       j ->> '$.trade_time', NULL) AS BIGINT) AS trade_time,
           if(json_type(j, '$.buyer_is_maker') = 'BOOLEAN',
              j ->> '$.buyer_is_maker', NULL)::BOOLEAN AS buyer_is_maker
    FROM messages WHERE topic = 'trade_automation'
),
best_quotes AS (
    SELECT TRY_CAST(if(json_type(j, '$.update_id') LIKE '%INT',
                       j ->> '$.update_id', NULL) AS BIGINT) AS update_id,
           if(json_type(j, '$.symbol') = 'VARCHAR', j ->> '$.symbol', NULL) AS symbol,
           try((j -> '$.best_bid_price')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS best_bid_price,
           try((j -> '$.best_bid_qty')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS best_bid_qty,
           try((j -> '$.best_ask_price')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS best_ask_price,
           try((j -> '$.best_ask_qty')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS best_ask_qty
    FROM messages WHERE topic = 'bookTicker_automation'
),
depth_updates AS (
    SELECT if(json_type(j, '$.symbol') = 'VARCHAR', j ->> '$.symbol', NULL) AS symbol,
           TRY_CAST(if(json_type(j, '$.event_time') LIKE '%INT',
                       j ->> '$.event_time', NULL) AS BIGINT) AS event_time,
           TRY_CAST(if(json_type(j, '$.first_update_id') LIKE '%INT',
                       j ->> '$.first_update_id', NULL) AS BIGINT) AS first_update_id,
           TRY_CAST(if(json_type(j, '$.last_update_id') LIKE '%INT',
                       j ->> '$.last_update_id', NULL) AS BIGINT) AS last_update_id,
           try((j -> '$.best_bid_price')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS best_bid_price,
           try((j -> '$.best_bid_qty')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS best_bid_qty,
           try((j -> '$.best_ask_price')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS best_ask_price,
           try((j -> '$.best_ask_qty')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS best_ask_qty
    FROM messages WHERE topic = 'depth_automation'
),
candle_updates AS (
    SELECT if(json_type(j, '$.symbol') = 'VARCHAR', j ->> '$.symbol', NULL) AS symbol,
           TRY_CAST(if(json_type(j, '$.event_time') LIKE '%INT',
                       j ->> '$.event_time', NULL) AS BIGINT) AS event_time,
           TRY_CAST(if(json_type(j, '$.start_time') LIKE '%INT',
                       j ->> '$.start_time', NULL) AS BIGINT) AS start_time,
           TRY_CAST(if(json_type(j, '$.close_time') LIKE '%INT',
                       j ->> '$.close_time', NULL) AS BIGINT) AS close_time,
           try((j -> '$.open')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS open,
           try((j -> '$.close')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS close,
           try((j -> '$.high')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS high,
           try((j -> '$.low')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS low,
           try((j -> '$.volume')::VARCHAR::DECIMAL(38, 8)::DECIMAL(28, 8)) AS volume,
           TRY_CAST(if(json_type(j, '$.num_trades') LIKE '%INT',
                       j ->> '$.num_trades', NULL) AS INT) AS num_trades,
           try((j -> '$.taker_buy_quote_volume')::VARCHAR::DECIMAL(38, 8)::DECIMAL(28, 8)) AS taker_buy_quote_volume,
           if(json_type(j, '$.is_closed') = 'BOOLEAN', j ->> '$.is_closed', NULL)::BOOLEAN AS is_closed
    FROM messages WHERE topic = 'kline1m_automation'
),
ticker_snapshots AS (
    SELECT if(json_type(j, '$.symbol') = 'VARCHAR', j ->> '$.symbol', NULL) AS symbol,
           try((j -> '$.open')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS open,
           try((j -> '$.close')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS close,
           try((j -> '$.high')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS high,
           try((j -> '$.low')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS low,
           try((j -> '$.price_change_percent')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS price_change_percent,
           try((j -> '$.volume')::VARCHAR::DECIMAL(38, 8)::DECIMAL(28, 8)) AS volume,
           try((j -> '$.quote_volume')::VARCHAR::DECIMAL(38, 8)::DECIMAL(28, 8)) AS quote_volume,
           try((j -> '$.best_bid_price')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS best_bid_price,
           try((j -> '$.best_ask_price')::VARCHAR::DECIMAL(38, 8)::DECIMAL(18, 8)) AS best_ask_price,
           TRY_CAST(if(json_type(j, '$.num_trades') LIKE '%INT',
                       j ->> '$.num_trades', NULL) AS INT) AS num_trades,
           TRY_CAST(if(json_type(j, '$.event_time') LIKE '%INT',
                       j ->> '$.event_time', NULL) AS BIGINT) AS event_time
    FROM messages WHERE topic = 'ticker_automation'
),
counted AS (
    SELECT 'trades' AS table_name, count(*) AS row_count, MAP {
        'null_field': count(*) FILTER (list_count(cells) < len(cells)),
        'unlisted_symbol': count(*) FILTER (symbol NOT IN (SELECT symbol FROM trading_pairs)),
        'not_positive': count(*) FILTER (price <= 0 OR quantity <= 0)
    } AS failures
    FROM (SELECT *, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM trades)
    UNION ALL
    SELECT 'best_quotes' AS table_name, count(*) AS row_count, MAP {
        'null_field': count(*) FILTER (list_count(cells) < len(cells)),
        'unlisted_symbol': count(*) FILTER (symbol NOT IN (SELECT symbol FROM trading_pairs)),
        'crossed': count(*) FILTER (best_ask_price < best_bid_price)
    } AS failures
    FROM (SELECT *, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM best_quotes)
    UNION ALL
    SELECT 'depth_updates' AS table_name, count(*) AS row_count, MAP {
        'null_field': count(*) FILTER (list_count(cells) < len(cells)),
        'unlisted_symbol': count(*) FILTER (symbol NOT IN (SELECT symbol FROM trading_pairs)),
        'removed_level': count(*) FILTER (0 IN (best_bid_qty, best_ask_qty))
    } AS failures
    FROM (SELECT *, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM depth_updates)
    UNION ALL
    SELECT 'candle_updates' AS table_name, count(*) AS row_count, MAP {
        'null_field': count(*) FILTER (list_count(cells) < len(cells)),
        'unlisted_symbol': count(*) FILTER (symbol NOT IN (SELECT symbol FROM trading_pairs)),
        'outside_range': count(*) FILTER (greatest(open, close) > high OR least(open, close) < low),
        'bad_span': count(*) FILTER (close_time - start_time <> 59999)
    } AS failures
    FROM (SELECT *, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM candle_updates)
    UNION ALL
    SELECT 'ticker_snapshots' AS table_name, count(*) AS row_count, MAP {
        'null_field': count(*) FILTER (list_count(cells) < len(cells)),
        'unlisted_symbol': count(*) FILTER (symbol NOT IN (SELECT symbol FROM trading_pairs)),
        'crossed': count(*) FILTER (best_ask_price < best_bid_price),
        'outside_range': count(*) FILTER (greatest(open, close) > high OR least(open, close) < low)
    } AS failures
    FROM (SELECT *, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM ticker_snapshots)
)
SELECT table_name, unnest(map_keys(failures)) AS rule, row_count,
       unnest(map_values(failures)) AS failed_count
FROM counted
