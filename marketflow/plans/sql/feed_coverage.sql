WITH seen AS (
    SELECT symbol, arrival_time, 'trade' AS feed FROM trades
    UNION ALL SELECT symbol, arrival_time, 'quote' AS feed FROM best_quotes
    UNION ALL SELECT symbol, arrival_time, 'depth' AS feed FROM depth_updates
    UNION ALL SELECT symbol, arrival_time, 'candle' AS feed FROM candle_updates
    UNION ALL SELECT symbol, arrival_time, 'ticker' AS feed FROM ticker_snapshots
),
minutes AS (
    SELECT symbol, floor(arrival_time / 60000) AS minute_no, list(DISTINCT feed) AS feeds
    FROM seen WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT symbol, base_asset IS NOT NULL AS listed,
       count(*) FILTER ('trade' IN feeds) AS trade_minutes,
       count(*) FILTER ('quote' IN feeds) AS quote_minutes,
       count(*) FILTER ('depth' IN feeds) AS depth_minutes,
       count(*) FILTER ('candle' IN feeds) AS candle_minutes,
       count(*) FILTER ('ticker' IN feeds) AS ticker_minutes,
       count(feeds) AS any_minutes,
       count(*) FILTER (len(feeds) = 5) AS all_minutes,
       count(*) FILTER ('trade' IN feeds AND 'quote' NOT IN feeds) AS unquoted_minutes
FROM minutes FULL JOIN trading_pairs USING (symbol) GROUP BY ALL
