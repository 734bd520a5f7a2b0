WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
),
listed AS (
    SELECT *, floor(trade_time / 3600000) AS hour_no, epoch_ms(trade_time)::DATE AS trade_date
    FROM usable JOIN trading_pairs USING (symbol)
),
rates AS (
    SELECT base_asset AS quote_asset, hour_no, sum(value) / sum(quantity) AS mean_price
    FROM listed WHERE quote_asset = 'QUSX' GROUP BY 1, 2
),
converted AS (
    SELECT *, if(quote_asset = 'QUSX', 1, mean_price) AS rate
    FROM listed LEFT JOIN rates USING (quote_asset, hour_no)
)
SELECT CASE grouping(trade_date, quote_asset, symbol)
           WHEN 0 THEN 'pair' WHEN 1 THEN 'quote_asset' WHEN 3 THEN 'day' ELSE 'total' END AS level,
       trade_date, quote_asset, symbol, count(*) AS trade_count,
       count(*) - count(rate) AS unconverted_count, coalesce(sum(value * rate), 0) AS turnover
FROM converted GROUP BY ROLLUP (trade_date, quote_asset, symbol) HAVING count(*) > 0
