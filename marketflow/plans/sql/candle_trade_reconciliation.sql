WITH candles AS (
    SELECT * FROM candle_updates
    WHERE is_closed AND symbol IS NOT NULL AND start_time IS NOT NULL
      AND volume IS NOT NULL AND num_trades IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY record_id DESC) = 1
),
usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
),
seen AS (
    SELECT symbol, floor(trade_time / 60000)::BIGINT * 60000 AS start_time,
           count(*) AS n, sum(quantity) AS quantity
    FROM usable GROUP BY ALL
)
SELECT symbol, start_time, num_trades AS candle_trades, volume AS candle_volume,
       coalesce(n, 0) AS seen_trades, coalesce(quantity, 0) AS seen_volume,
       CASE WHEN num_trades IS NULL THEN 'no_candle'
            WHEN seen_trades < num_trades THEN 'trades_missing'
            WHEN seen_trades > num_trades THEN 'trades_extra'
            WHEN seen_volume <> volume THEN 'volume_differs'
            ELSE 'match' END AS status
FROM candles FULL JOIN seen USING (symbol, start_time)
