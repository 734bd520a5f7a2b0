WITH RECURSIVE candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND close > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
returns AS (
    SELECT c.*, p.close AS previous, ln(c.close / p.close) AS r
    FROM candles c JOIN candles p ON p.symbol = c.symbol AND p.start_time = c.start_time - 60000
),
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS minute_count,
           if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
    FROM returns a JOIN returns b ON a.start_time = b.start_time AND a.symbol < b.symbol
    GROUP BY ALL HAVING count(*) >= 10
),
links AS (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM pairs WHERE correlation >= 0.5
),
reach AS (
    SELECT DISTINCT symbol, symbol AS other FROM returns
    UNION
    SELECT reach.symbol, links.other FROM reach JOIN links ON links.symbol = reach.other
)
SELECT symbol, min(other) AS cluster_symbol, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
FROM reach GROUP BY symbol
