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
lives AS (
    SELECT *, lead(last_update_id, 1, 9223372036854775807) OVER w AS replaced_at FROM entries
    WINDOW w AS (PARTITION BY symbol, book, side, price ORDER BY last_update_id)
),
best AS (
    SELECT u.symbol, u.last_update_id, side, price, qty
    FROM updates u JOIN lives l ON u.symbol = l.symbol AND u.book = l.book
     AND u.last_update_id >= l.last_update_id AND u.last_update_id < replaced_at
    WHERE qty > 0
    QUALIFY row_number() OVER (
        PARTITION BY u.symbol, u.last_update_id, side ORDER BY if(side = 'bid', -price, price)) <= 5
)
SELECT symbol, last_update_id, event_time,
       max(price) FILTER (side = 'bid') AS best_bid, min(price) FILTER (side = 'ask') AS best_ask,
       sum(if(side = 'bid', qty, 0)) AS bid_depth, sum(if(side = 'ask', qty, 0)) AS ask_depth,
       (bid_depth - ask_depth) / nullif(bid_depth + ask_depth, 0) AS imbalance
FROM updates LEFT JOIN best USING (symbol, last_update_id) GROUP BY 1, 2, 3
