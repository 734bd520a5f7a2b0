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
turns AS (
    SELECT * FROM entries
    QUALIFY (qty > 0) <> lag(qty > 0, 1, false) OVER (
        PARTITION BY symbol, book, side, price ORDER BY last_update_id)
),
lives AS (
    SELECT *, lead(event_time) OVER w - event_time AS life_ms FROM turns
    WINDOW w AS (PARTITION BY symbol, book, side, price ORDER BY last_update_id)
)
SELECT symbol, side, count(*) AS started, count(life_ms) AS ended,
       avg(life_ms) AS mean_life_ms, max(life_ms) AS max_life_ms
FROM lives WHERE qty > 0 GROUP BY ALL
