WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
),
bands AS (
    SELECT symbol, epoch_ms(trade_time)::DATE AS trade_date, price - price % (10 * tick_size) AS band_low,
           sum(quantity) AS quantity, sum(if(NOT buyer_is_maker, quantity, 0)) AS buy_qty,
           sum(if(buyer_is_maker, quantity, 0)) AS sell_qty
    FROM usable JOIN trading_pairs USING (symbol) WHERE tick_size > 0 GROUP BY ALL
)
SELECT *, quantity / sum(quantity) OVER w AS share,
       row_number() OVER (w ORDER BY quantity DESC, band_low) = 1 AS is_busiest
FROM bands
WINDOW w AS (PARTITION BY symbol, trade_date)
