"""Record validation filters and common metrics shared by the analytics modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log1p, max_by, when

from marketflow.functions.columns import all_positive, all_not_null
from marketflow.functions.numbers import BASIS_POINTS, double
from marketflow.functions.time import MINUTE_MS
from marketflow.operators.timeline import Timeline

TRADE_ORDER = ("trade_time", "record_id")
CANDLE_VALUES = ("open", "high", "low", "close", "volume", "num_trades")


def is_valid_trade() -> Column:
    """Return whether a trade has a symbol, a timestamp, and a positive price and quantity."""
    return all_not_null("symbol", "trade_time") & all_positive("price", "quantity")


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return valid trades without deduplicating: with no trade ID, identical rows may be separate fills."""
    return trades.where(is_valid_trade())


def is_buy() -> Column:
    """Return whether the taker bought, or null if the side is unknown."""
    return ~col("buyer_is_maker")


def is_sell() -> Column:
    """Return whether the taker sold, or null if the side is unknown."""
    return col("buyer_is_maker")


def signed_quantity() -> Column:
    """Return the quantity as positive for a buy, negative for a sell and 0 for an unknown side."""
    quantity = col("quantity")
    return when(is_buy(), quantity).when(is_sell(), -quantity).otherwise(0)


def is_valid_quote() -> Column:
    """Return whether a quote has a symbol and a positive bid that does not exceed its ask."""
    is_uncrossed = col("best_bid_price") <= col("best_ask_price")
    return all_not_null("symbol") & all_positive("best_bid_price") & is_uncrossed


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return valid quotes, including duplicates."""
    return quotes.where(is_valid_quote())


def mid_price() -> Column:
    """Return the midpoint of the best bid and ask."""
    return double(col("best_bid_price") + col("best_ask_price")) / 2


def spread_bps() -> Column:
    """Return the bid-ask spread in basis points of the mid price."""
    return (
        BASIS_POINTS
        * double(col("best_ask_price") - col("best_bid_price"))
        / mid_price()
    )


def listed(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the records whose symbol has an exact match in ``pairs``."""
    return records.join(pairs, "symbol", "left_semi")


def is_close_in_range() -> Column:
    """Return whether a candle satisfies 0 < low <= close <= high."""
    return all_positive("low") & col("close").between(col("low"), col("high"))


def range_bps() -> Column:
    """Return a candle's high-low range in basis points of its close."""
    return BASIS_POINTS * double(col("high") - col("low")) / double("close")


def _filter_closed_updates(updates: DataFrame) -> DataFrame:
    return updates.where(col("is_closed") & all_not_null("symbol", "start_time"))


def get_closed_candles(
    updates: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return the last stored closed candle update that satisfies ``condition``, per symbol and minute.

    The default condition requires a positive close.
    """
    candidates = _filter_closed_updates(updates).where(
        all_positive("close") if condition is None else condition
    )
    return candidates.groupBy("symbol", "start_time").agg(
        *(max_by(name, "record_id").alias(name) for name in CANDLE_VALUES)
    )


def candle_timeline(updates: DataFrame) -> Timeline:
    """Build a per-symbol timeline ordered by candle start time. Sampling the raw updates avoids a shuffle."""
    return Timeline.of(_filter_closed_updates(updates), ["symbol"], ["start_time"])


def with_returns(candles: DataFrame, keep_all: bool = False) -> DataFrame:
    """Add ``previous_close`` and ``log_return`` from the candle exactly one minute earlier.

    Candles after a gap have no return and are dropped unless ``keep_all`` is set. Each candle is exploded
    into its own minute and the next, so unlike a self-join this scans the input only once.
    """
    is_current = col("delay") == 0
    value_cols = candles.drop("symbol", "start_time").columns
    with_previous_close = (
        candles.withColumn("delay", explode(lit([0, MINUTE_MS])))
        .groupBy("symbol", (col("start_time") + col("delay")).alias("start_time"))
        .agg(
            *(F.max(when(is_current, col(name))).alias(name) for name in value_cols),
            F.max(when(~is_current, col("close"))).alias("previous_close"),
        )
        .where(
            all_not_null("close")
            if keep_all
            else all_not_null("close", "previous_close")
        )
    )
    simple_return = double(col("close") - col("previous_close")) / double(
        "previous_close"
    )
    return with_previous_close.withColumn("log_return", log1p(simple_return))


def compute_minute_returns(updates: DataFrame) -> DataFrame:
    """Compute ``log_return`` by ``symbol`` and ``start_time`` for closed candles with a previous close."""
    return with_returns(get_closed_candles(updates)).select(
        "symbol", "start_time", "log_return"
    )
