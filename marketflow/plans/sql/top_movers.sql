WITH latest AS (
    SELECT *, epoch_ms(event_time)::DATE AS event_date FROM ticker_snapshots
    WHERE event_time IS NOT NULL AND price_change_percent IS NOT NULL
      AND symbol IN (SELECT symbol FROM trading_pairs)
    QUALIFY row_number() OVER (PARTITION BY symbol, event_date ORDER BY event_time DESC, record_id DESC) = 1
),
boards AS (
    SELECT *, 'gainers' AS board,
           row_number() OVER (PARTITION BY event_date ORDER BY price_change_percent DESC, symbol) AS place
    FROM latest
    UNION ALL
    SELECT *, 'losers', row_number() OVER (PARTITION BY event_date ORDER BY price_change_percent, symbol)
    FROM latest
)
SELECT event_date, board, place::INT AS rank_no, symbol, price_change_percent, close, quote_volume
FROM boards WHERE place <= 5
