WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
      AND buyer_is_maker IS NOT NULL
),
quotes AS (
    SELECT *, best_bid_price::DECIMAL(19, 8) AS bid, best_ask_price::DECIMAL(19, 8) AS ask
    FROM best_quotes
    WHERE symbol IS NOT NULL AND best_bid_price > 0 AND best_bid_price <= best_ask_price
),
latest AS (
    SELECT symbol, arrival_time AS since, bid, ask FROM quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, arrival_time ORDER BY record_id DESC) = 1
),
matched AS (
    SELECT t.*, if(buyer_is_maker, -1, 1) AS d, (a.bid + a.ask) * 0.5 AS m0, (b.bid + b.ask) * 0.5 AS m1
    FROM usable t
    ASOF JOIN latest a ON t.symbol = a.symbol AND trade_time >= a.since
    ASOF JOIN latest b ON t.symbol = b.symbol AND trade_time + 5000 >= b.since
    WHERE trade_time - a.since <= 60000 AND trade_time + 5000 - b.since <= 60000
)
SELECT symbol, epoch_ms(trade_time)::DATE AS trade_date, count(*) AS trade_count,
       20000 * sum((price - m0) / m0 * d * value) / sum(value) AS effective_bps,
       20000 * sum((price - m1) / m0 * d * value) / sum(value) AS realized_bps,
       20000 * sum((m1 - m0) / m0 * d * value) / sum(value) AS impact_bps
FROM matched GROUP BY ALL
