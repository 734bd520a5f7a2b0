WITH quotes AS (
    SELECT *, best_bid_price::DECIMAL(19, 8) AS bid, best_ask_price::DECIMAL(19, 8) AS ask
    FROM best_quotes
    WHERE symbol IS NOT NULL AND best_bid_price > 0 AND best_bid_price <= best_ask_price
),
latest AS (
    SELECT symbol, arrival_time AS since, bid, ask FROM quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, arrival_time ORDER BY record_id DESC) = 1
),
crosses AS (
    SELECT c.symbol, b.symbol AS base_leg, q.symbol AS quote_leg
    FROM trading_pairs c
    JOIN trading_pairs b ON b.base_asset = c.base_asset AND b.quote_asset = 'QUSX'
    JOIN trading_pairs q ON q.base_asset = c.quote_asset AND q.quote_asset = 'QUSX'
),
tours AS (
    SELECT c.record_id, c.symbol, c.arrival_time, unnest(['sell_cross', 'buy_cross']) AS direction,
           unnest([c.bid * q.bid, b.bid]) AS received, unnest([b.ask, c.ask * q.ask]) AS paid
    FROM (FROM quotes JOIN crosses USING (symbol)) c
    ASOF JOIN latest b ON b.symbol = base_leg AND c.arrival_time >= b.since
    ASOF JOIN latest q ON q.symbol = quote_leg AND c.arrival_time >= q.since
    WHERE c.arrival_time - least(b.since, q.since) <= 5000
)
SELECT record_id, direction, symbol, arrival_time, 10000 * ((received - paid) / paid) AS gain_bps
FROM tours WHERE received > paid
