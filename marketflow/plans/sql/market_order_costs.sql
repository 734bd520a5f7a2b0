WITH once AS (
    SELECT * FROM book_diffs
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL
      AND first_update_id IS NOT NULL AND last_update_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, last_update_id ORDER BY record_id) = 1
),
marked AS (
    SELECT *, if(first_update_id = lag(last_update_id) OVER w + 1, 0, 1) AS empties FROM once
    WINDOW w AS (PARTITION BY symbol ORDER BY last_update_id)
),
updates AS (
    SELECT *, sum(empties) OVER (PARTITION BY symbol ORDER BY last_update_id) AS book FROM marked
),
listed AS (
    SELECT symbol, book, last_update_id, event_time, 'bid' AS side,
           unnest(bids) AS entry, generate_subscripts(bids, 1) AS place
    FROM updates
    UNION ALL
    SELECT symbol, book, last_update_id, event_time, 'ask', unnest(asks), generate_subscripts(asks, 1)
    FROM updates
),
entries AS (
    SELECT *, entry.price AS price, entry.qty AS qty FROM listed WHERE price > 0 AND qty >= 0
    QUALIFY row_number() OVER (PARTITION BY symbol, last_update_id, side, price ORDER BY place DESC) = 1
),
final AS (
    SELECT * FROM entries WHERE (symbol, book) IN (SELECT (symbol, max(book)) FROM updates GROUP BY symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol, side, price ORDER BY last_update_id DESC) = 1
),
ladder AS (
    SELECT symbol, side, (row_number() OVER w)::INT AS level_no, price, qty,
           sum(qty) OVER w AS cumulative_qty
    FROM final WHERE qty > 0
    WINDOW w AS (PARTITION BY symbol, side ORDER BY if(side = 'bid', -price, price))
),
usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
),
sizes AS (
    SELECT symbol, list(quantity ORDER BY quantity)[(count(*) + 1) // 2]::DECIMAL(28, 8) AS typical,
           unnest([1, 10, 100]) AS multiple
    FROM usable GROUP BY symbol
),
fills AS (
    SELECT *, typical * multiple AS order_qty, least(cumulative_qty, order_qty) - cumulative_qty + qty AS taken
    FROM ladder JOIN sizes USING (symbol)
)
SELECT symbol, if(side = 'ask', 'buy', 'sell') AS action, multiple, order_qty,
       sum(taken) AS filled_qty, count(*) AS level_count, arg_min(price, level_no) AS best_price,
       sum(price::DOUBLE * taken) / sum(taken) AS fill_price,
       10000 * abs(fill_price - best_price) / best_price AS slippage_bps
FROM fills WHERE taken > 0 GROUP BY 1, 2, 3, 4
