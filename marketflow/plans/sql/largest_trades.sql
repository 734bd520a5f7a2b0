WITH usable AS (
    SELECT *, price::DECIMAL(20, 8) * quantity AS value FROM trades
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND quantity > 0
)
SELECT symbol, epoch_ms(trade_time)::DATE AS trade_date,
       (row_number() OVER (w ORDER BY value DESC, trade_time, record_id))::INT AS rank_no,
       record_id, trade_time, buyer_is_maker, value AS trade_value,
       value / sum(value) OVER w AS day_share
FROM usable
WINDOW w AS (PARTITION BY symbol, trade_date)
QUALIFY rank_no <= 10
