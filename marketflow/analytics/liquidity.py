"""Liquidity and transaction cost metrics from top-of-book quotes and trades."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    log1p,
    min_by,
    pmod,
    sequence,
    signum,
    struct,
    when,
)

from marketflow.analytics.records import (
    is_buy,
    spread_bps,
    filter_valid_quotes,
    filter_valid_trades,
)
from marketflow.feeds import VOLUME
from marketflow.functions.columns import all_not_null
from marketflow.functions.numbers import BASIS_POINTS, double, ratio
from marketflow.functions.time import MINUTE_MS, SECOND_MS, floor_time, utc_date
from marketflow.ingest.enrich import spread
from marketflow.operators.asof import asof_join
from marketflow.operators.clustering import kmeans_label, standardize
from marketflow.operators.quantiles import exact_percentiles
from marketflow.operators.timeline import RunningAggregate, Timeline
from marketflow.session import materialize

MAX_QUOTE_AGE_MS = MINUTE_MS


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(weight)


def trades_with_quotes(
    trades: DataFrame, quotes: DataFrame, max_age_ms: int = MAX_QUOTE_AGE_MS
) -> DataFrame:
    """As-of join each trade to the prevailing quote and classify its price against the bid and ask."""
    valid_trades = filter_valid_trades(trades).select(
        "record_id", "symbol", "trade_time", "price"
    )
    valid_quotes = filter_valid_quotes(quotes).select(
        "record_id",
        "symbol",
        col("arrival_time").alias("trade_time"),
        "best_bid_price",
        "best_ask_price",
    )
    joined = asof_join(
        valid_trades,
        {"quote": valid_quotes},
        keys=["symbol"],
        on="trade_time",
        tiebreak="record_id",
        tolerance=max_age_ms,
    )
    price, bid, ask = map(
        col, ("price", "quote.best_bid_price", "quote.best_ask_price")
    )
    placement = (
        when(col("quote").isNull(), "no_quote")
        .when((price < bid) | (price > ask), "outside")
        .when(price == ask, "at_ask")
        .when(price == bid, "at_bid")
        .otherwise("inside")
    )
    quote_age = col("trade_time") - col("quote.trade_time")
    return joined.select(
        *valid_trades.columns,
        bid,
        ask,
        quote_age.alias("quote_age_ms"),
        placement.alias("placement"),
    )


def join_quotes_after_trades(
    trades: DataFrame, quotes: DataFrame, horizon_ms: int
) -> DataFrame:
    """Range join each trade to all quotes for its symbol that arrived up to ``horizon_ms`` after it.

    Unmatched trades appear once, with nulls. Quotes are first joined to the distinct trade times
    in the same and previous time bins. This spreads a skewed symbol across all tasks and bounds
    the comparisons per quote, however many trades share a millisecond. The join back to the trades
    is salted to distribute those trades, with the matches replicated for each salt value.
    """
    join_keys = ["symbol", "trade_time"]
    price_cols = ["best_bid_price", "best_ask_price"]
    num_salts = 4 * trades.sparkSession.sparkContext.defaultParallelism
    salted_trades = trades.withColumn(
        "share", pmod(F.hash("record_id"), lit(num_salts))
    )
    trade_bin = floor_time("trade_time", horizon_ms).alias("cell")
    trade_times = salted_trades.groupBy(*join_keys, trade_bin).agg(
        collect_set("share").alias("shares")
    )
    quote_bin = floor_time("arrival_time", horizon_ms)
    matched_quotes = (
        quotes.select(
            col("record_id").alias("quote_record_id"),
            "symbol",
            "arrival_time",
            *price_cols,
        )
        .withColumn("cell", explode(array(quote_bin - horizon_ms, quote_bin)))
        .join(trade_times, ["symbol", "cell"])
        .withColumn("delay_ms", col("arrival_time") - col("trade_time"))
        .where(col("delay_ms").between(0, horizon_ms))
        .withColumn("share", explode("shares"))
    )
    return (
        salted_trades.select(
            col("record_id").alias("trade_record_id"), *join_keys, "share", "price"
        )
        .join(matched_quotes, [*join_keys, "share"], "left")
        .select(
            "trade_record_id",
            "quote_record_id",
            "symbol",
            "price",
            *price_cols,
            "delay_ms",
        )
    )


def compute_execution_costs(
    trades: DataFrame,
    quotes: DataFrame,
    horizon_ms: int = 5 * SECOND_MS,
    max_age_ms: int = MAX_QUOTE_AGE_MS,
) -> DataFrame:
    """Compute effective spread, realized spread and price impact per symbol and day.

    All are value-weighted, in basis points. A second copy of the quotes is shifted back by
    ``horizon_ms``, so one as-of join finds the mid price both at the trade and after it.
    """

    def shift_quotes(offset_ms: int) -> DataFrame:
        return filter_valid_quotes(quotes).select(
            "record_id",
            "symbol",
            (col("arrival_time") - offset_ms).alias("trade_time"),
            (col("best_bid_price") + col("best_ask_price")).alias("twice_mid"),
        )

    joined = asof_join(
        filter_valid_trades(trades).where(all_not_null("buyer_is_maker")),
        {"before": shift_quotes(0), "after": shift_quotes(horizon_ms)},
        keys=["symbol"],
        on="trade_time",
        tiebreak="record_id",
        tolerance=max_age_ms,
    )
    price_x2 = col("price") * 2
    mid_before_x2 = col("before.twice_mid")
    mid_after_x2 = col("after.twice_mid")

    def weighted_mean_bps(price_diff: Column) -> Column:
        signed_diff = when(is_buy(), price_diff).otherwise(-price_diff)
        notional = double("price") * double("quantity")
        return _weighted_mean(
            2 * BASIS_POINTS * ratio(signed_diff, mid_before_x2), notional
        )

    return (
        joined.where(all_not_null("before", "after"))
        .groupBy("symbol", utc_date("trade_time").alias("trade_date"))
        .agg(
            count("*").alias("trade_count"),
            weighted_mean_bps(price_x2 - mid_before_x2).alias("effective_bps"),
            weighted_mean_bps(price_x2 - mid_after_x2).alias("realized_bps"),
            weighted_mean_bps(mid_after_x2 - mid_before_x2).alias("impact_bps"),
        )
    )


def market_order_costs(
    ladder: DataFrame, trades: DataFrame, multiples: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Estimate the cost of market orders sized at ``multiples`` of a symbol's median trade quantity.

    ``ladder`` is the output of ``book.build_latest_ladder``. Orders consume levels starting at the
    best price, and are partially filled if the book has insufficient depth.
    """
    median_sizes = exact_percentiles(
        filter_valid_trades(trades), ["symbol"], "quantity", {"median": 50}
    )
    orders = median_sizes.withColumn(
        "multiple", explode(lit(list(multiples)))
    ).withColumn("order_qty", (col("median") * col("multiple")).cast(VOLUME))
    remaining_qty = col("order_qty") - (col("cumulative_qty") - col("qty"))
    fill_qty = least("qty", remaining_qty)
    best_price = min_by("price", "level_no")
    fill_price = _weighted_mean(double("price"), double(fill_qty))
    action = when(col("side") == "ask", "buy").otherwise("sell").alias("action")
    return (
        ladder.join(orders, "symbol")
        .where(remaining_qty > 0)
        .groupBy("symbol", action, "multiple", "order_qty")
        .agg(
            F.sum(fill_qty).cast(VOLUME).alias("filled_qty"),
            count("*").alias("level_count"),
            best_price.alias("best_price"),
            fill_price.alias("fill_price"),
            (BASIS_POINTS * F.abs(fill_price / double(best_price) - 1)).alias(
                "slippage_bps"
            ),
        )
    )


def compute_time_weighted_spread(
    quotes: DataFrame,
    bucket_ms: int = 5 * MINUTE_MS,
    max_age_ms: int = MAX_QUOTE_AGE_MS,
) -> DataFrame:
    """Compute the mean spread per symbol and time bucket, weighted by quote duration in the bucket."""
    valid_quotes = filter_valid_quotes(quotes).select(
        "symbol", "arrival_time", "record_id", "best_bid_price", "best_ask_price"
    )
    timeline = Timeline.of(valid_quotes, ["symbol"], ["arrival_time", "record_id"])
    valid_from, valid_to, bucket_start = map(
        col, ("arrival_time", "until", "bucket_start")
    )
    expiry_time = least(
        lead(valid_from).over(timeline.window()), valid_from + max_age_ms
    )
    quote_intervals = timeline.moving(valid_quotes, after=1, until=expiry_time)
    buckets = sequence(
        floor_time(valid_from, bucket_ms),
        floor_time(valid_to - 1, bucket_ms),
        lit(bucket_ms),
    )
    overlap_ms = least(valid_to, bucket_start + bucket_ms) - greatest(
        valid_from, bucket_start
    )
    return (
        quote_intervals.where(valid_to > valid_from)
        .withColumn("bucket_start", explode(buckets))
        .groupBy("symbol", bucket_start)
        .agg(
            F.sum(overlap_ms).alias("covered_ms"),
            _weighted_mean(double(spread()), overlap_ms).alias("mean_spread"),
            _weighted_mean(spread_bps(), overlap_ms).alias("mean_spread_bps"),
        )
    )


def compute_order_flow_imbalance(
    quotes: DataFrame, bucket_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute order flow imbalance per symbol and time bucket from changes in the best bid and ask.

    Follows Cont, Kukanov and Stoikov (2014). Resent quotes are deduplicated, keeping the first.
    """
    level_cols = ["best_bid_price", "best_bid_qty", "best_ask_price", "best_ask_qty"]
    valid_quotes = filter_valid_quotes(quotes).where(
        all_not_null("update_id", "best_bid_qty", "best_ask_qty")
    )
    timeline = Timeline.of(
        valid_quotes, ["symbol"], ["update_id", "arrival_time", "record_id"]
    )
    # The running max of this struct is the first copy of the latest update_id, so a single sort
    # both finds the previous quote and detects duplicates.
    quote_struct = struct(
        "update_id", -col("arrival_time"), -col("record_id"), *level_cols
    )
    changes = timeline.running(
        valid_quotes, old=RunningAggregate.max(quote_struct).before()
    ).where(col("old.update_id") < col("update_id"))

    def sum_flow(side: str, direction: int) -> Column:
        improvement = direction * signum(
            col(f"best_{side}_price") - col(f"old.best_{side}_price")
        )
        added_qty = when(improvement >= 0, col(f"best_{side}_qty")).otherwise(0)
        removed_qty = when(improvement <= 0, col(f"old.best_{side}_qty")).otherwise(0)
        return F.sum(added_qty - removed_qty).cast(VOLUME).alias(f"{side}_flow")

    return (
        changes.groupBy(
            "symbol", floor_time("arrival_time", bucket_ms).alias("bucket_start")
        )
        .agg(
            count("*").alias("change_count"),
            sum_flow("bid", direction=1),
            sum_flow("ask", direction=-1),
        )
        .withColumn("imbalance", (col("bid_flow") - col("ask_flow")).cast(VOLUME))
    )


def cluster_liquidity_regimes(
    quotes: DataFrame, num_regimes: int = 4, bucket_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Cluster per-symbol time buckets by quote count, spread and mid-price range using k-means."""
    mid_x2 = col("best_bid_price") + col("best_ask_price")
    bucket_stats = materialize(
        filter_valid_quotes(quotes)
        .groupBy("symbol", floor_time("arrival_time", bucket_ms).alias("bucket_start"))
        .agg(
            count("*").alias("quote_count"),
            avg(spread_bps()).alias("spread_bps"),
            (BASIS_POINTS * ratio(F.max(mid_x2) - F.min(mid_x2), F.max(mid_x2))).alias(
                "range_bps"
            ),
        )
    )
    features = {
        f"{name}_score": log1p(name)
        for name in ("quote_count", "spread_bps", "range_bps")
    }
    scaled = standardize(bucket_stats, **features)
    return scaled.select(
        *bucket_stats.columns,
        kmeans_label(scaled, list(features), num_regimes).alias("regime"),
    )
