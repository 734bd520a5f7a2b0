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
book_diffs AS (
    SELECT frame_id AS record_id,
           if(json_type(d, '$.s') = 'VARCHAR', d ->> '$.s', NULL) AS symbol,
           TRY_CAST(if(json_type(d, '$.E') LIKE '%INT', d ->> '$.E', NULL) AS BIGINT) AS event_time,
           TRY_CAST(if(json_type(d, '$.U') LIKE '%INT', d ->> '$.U', NULL) AS BIGINT) AS first_update_id,
           TRY_CAST(if(json_type(d, '$.u') LIKE '%INT', d ->> '$.u', NULL) AS BIGINT) AS last_update_id,
           if(json_type(d, '$.b') = 'ARRAY',
              [{'price': try((e ->> '$[0]')::DECIMAL(38, 8)::DECIMAL(18, 8)),
                'qty': try((e ->> '$[1]')::DECIMAL(38, 8)::DECIMAL(18, 8))}
               FOR e IN json_extract(d, '$.b[*]')], NULL) AS bids,
           if(json_type(d, '$.a') = 'ARRAY',
              [{'price': try((e ->> '$[0]')::DECIMAL(38, 8)::DECIMAL(18, 8)),
                'qty': try((e ->> '$[1]')::DECIMAL(38, 8)::DECIMAL(18, 8))}
               FOR e IN json_extract(d, '$.a[*]')], NULL) AS asks
    FROM frames
    WHERE stream_name IN (SELECT lower(symbol) || '@depth' FROM trading_pairs WHERE subscribed)
),
once AS (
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
)
SELECT symbol, side, (row_number() OVER w)::INT AS level_no, price, qty,
       sum(qty) OVER w AS cumulative_qty
FROM final WHERE qty > 0
WINDOW w AS (PARTITION BY symbol, side ORDER BY if(side = 'bid', -price, price))
