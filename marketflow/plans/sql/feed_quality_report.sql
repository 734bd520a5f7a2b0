WITH counted AS (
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
