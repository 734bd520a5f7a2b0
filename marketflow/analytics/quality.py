"""Data quality checks for validity, completeness, timeliness and cross-feed consistency.

``histories`` arguments map the names in ``dataset.HISTORY_TABLES`` to their DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from marketflow.analytics.records import (
    TRADE_ORDER,
    get_closed_candles,
    filter_valid_quotes,
    filter_valid_trades,
)
from marketflow.feeds import AMOUNT
from marketflow.functions.columns import all_not_null
from marketflow.functions.numbers import (
    double,
    from_unscaled,
    quotient,
    ratio,
    to_unscaled,
)
from marketflow.functions.time import MINUTE_MS, floor_time, utc_date
from marketflow.ingest.enrich import spread
from marketflow.operators.asof import asof_join
from marketflow.operators.quantiles import exact_percentiles
from marketflow.operators.rows import union_all, with_columns_once
from marketflow.operators.timeline import (
    OVERLAP_COLUMN,
    SLICE_COLUMN,
    RunningAggregate,
    Timeline,
)
from marketflow.session import materialize
from marketflow.sources.dataset import HISTORY_TABLES

LATENESS_THRESHOLDS_MS = (0, 1_000, 10_000, 60_000, 120_000, 600_000, 3_600_000)

_CROSSED = "best_ask_price < best_bid_price"
_REMOVED_LEVEL = "best_bid_qty = 0 OR best_ask_qty = 0"
_OUTSIDE_RANGE = "open > high OR open < low OR close > high OR close < low"

# Table-specific validation rules, as SQL predicates that are true for violating rows.
TABLE_RULES = {
    "trades": {"not_positive": "price <= 0 OR quantity <= 0"},
    "best_quotes": {"crossed": _CROSSED},
    "depth_updates": {"removed_level": _REMOVED_LEVEL},
    "candle_updates": {
        "outside_range": _OUTSIDE_RANGE,
        "bad_span": "close_time != start_time + 59999",
    },
    "ticker_snapshots": {"crossed": _CROSSED, "outside_range": _OUTSIDE_RANGE},
}

_COVERAGE_COLUMNS = {
    "trades": "trade_minutes",
    "best_quotes": "quote_minutes",
    "depth_updates": "depth_minutes",
    "candle_updates": "candle_minutes",
    "ticker_snapshots": "ticker_minutes",
}


def count_rule_violations(
    histories: Mapping[str, DataFrame], pairs: DataFrame
) -> DataFrame:
    """Count the rows that violate each validation rule, in a single pass per table."""
    listed_symbols = pairs.select("symbol", lit(True).alias("listed"))

    def count_table_violations(table: str, df: DataFrame) -> DataFrame:
        rules = {
            "null_field": ~all_not_null(*df.columns),
            "unlisted_symbol": all_not_null("symbol") & col("listed").isNull(),
            **{rule: expr(predicate) for rule, predicate in TABLE_RULES[table].items()},
        }
        counts = df.join(listed_symbols, "symbol", "left").agg(
            count("*").alias("row_count"),
            *(count_if(predicate).alias(rule) for rule, predicate in rules.items()),
        )
        return counts.unpivot("row_count", list(rules), "rule", "failed_count").select(
            lit(table).alias("table_name"), "rule", "row_count", "failed_count"
        )

    return union_all(
        count_table_violations(table, df) for table, df in histories.items()
    )


def measure_float_error(quotes: DataFrame) -> DataFrame:
    """Measure the rounding error in each symbol's spread when prices are stored as 32-bit floats."""
    float_spread = col("best_ask_price").cast("float") - col("best_bid_price").cast(
        "float"
    )
    error = F.abs(double(float_spread) - double(spread()))
    return (
        filter_valid_quotes(quotes)
        .where(spread() > 0)
        .groupBy("symbol")
        .agg(
            count("*").alias("quote_count"),
            avg(error).alias("mean_error"),
            F.max(error).alias("max_error"),
            F.max(ratio(error, spread())).alias("max_relative_error"),
        )
    )


def _union_exchange_times(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``time`` and ``arrival_time`` for every row with an exchange timestamp."""
    return union_all(
        df.select(
            lit(table).alias("table_name"), col(time_col).alias("time"), "arrival_time"
        )
        for table, df in histories.items()
        if (time_col := HISTORY_TABLES[table].time_column)
    ).where(all_not_null("time"))


def compute_latency_percentiles(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact daily exchange-to-broker latency percentiles per feed with an exchange timestamp."""
    latencies = _union_exchange_times(histories).withColumns(
        {"event_date": utc_date("time"), "delay": col("arrival_time") - col("time")}
    )
    keys = ["table_name", "event_date"]
    histogram = materialize(
        latencies.groupBy(*keys, "delay").agg(count("*").alias("copies"))
    )
    totals = histogram.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"),
        F.sum(when(col("delay") < 0, col("copies")).otherwise(0)).alias(
            "negative_count"
        ),
        F.min("delay").alias("min_ms"),
        F.max("delay").alias("max_ms"),
    )
    percentile_levels = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    percentiles = exact_percentiles(
        histogram, keys, "delay", percentile_levels, weight="copies"
    )
    return totals.join(percentiles, keys).select(
        *keys, "row_count", "negative_count", "min_ms", *percentile_levels, "max_ms"
    )


def count_late_trades(
    trades: DataFrame, thresholds_ms: Sequence[int] = LATENESS_THRESHOLDS_MS
) -> DataFrame:
    """Count the trades that lag the latest trade time seen so far by more than each threshold."""
    trade_times = trades.where(all_not_null("trade_time")).select(
        "arrival_time", "record_id", "trade_time"
    )
    timeline = Timeline.of(trade_times, [], ["arrival_time", "record_id"])
    lag = col("newest") - col("trade_time")
    late_counts = (
        struct(
            lit(threshold_ms).cast("bigint").alias("allowance_ms"),
            count("*").alias("trade_count"),
            count_if(lag > threshold_ms).alias("lost_count"),
        )
        for threshold_ms in thresholds_ms
    )
    return (
        timeline.running(trade_times, newest=RunningAggregate.max("trade_time"))
        .agg(array(*late_counts).alias("losses"))
        .select(inline("losses"))
        .withColumn("lost_share", ratio("lost_count", "trade_count"))
    )


def compute_feed_coverage(
    histories: Mapping[str, DataFrame], pairs: DataFrame
) -> DataFrame:
    """Count the minutes covered by each feed for every observed or listed symbol."""
    feed_flags = {table: 1 << index for index, table in enumerate(_COVERAGE_COLUMNS)}
    arrivals = union_all(
        histories[table]
        .where(all_not_null("symbol"))
        .select(
            "symbol",
            floor_time("arrival_time", MINUTE_MS).alias("minute"),
            lit(flag).alias("feed"),
        )
        for table, flag in feed_flags.items()
    )
    minute_coverage = arrivals.groupBy("symbol", "minute").agg(
        bit_or("feed").alias("feeds")
    )

    def is_covered_by(table: str) -> Column:
        return col("feeds").bitwiseAND(feed_flags[table]) != 0

    return (
        union_all([minute_coverage, pairs.select("symbol", lit(True).alias("listed"))])
        .groupBy("symbol")
        .agg(
            (count("listed") > 0).alias("listed"),
            *(
                count_if(is_covered_by(table)).alias(name)
                for table, name in _COVERAGE_COLUMNS.items()
            ),
            count("feeds").alias("any_minutes"),
            count_if(col("feeds") == sum(feed_flags.values())).alias("all_minutes"),
            count_if(is_covered_by("trades") & ~is_covered_by("best_quotes")).alias(
                "unquoted_minutes"
            ),
        )
    )


def find_sequence_gaps(depth: DataFrame) -> DataFrame:
    """Return the ranges of missing order book update IDs and the time each sequence resumed."""
    id_ranges = depth.where(
        all_not_null("symbol") & (col("first_update_id") <= col("last_update_id"))
    )
    deduplicated_ranges = id_ranges.groupBy("symbol", "first_update_id").agg(
        F.max("last_update_id").alias("last_update_id"),
        F.min("event_time").alias("resumed_time"),
    )
    timeline = Timeline.of(id_ranges, ["symbol"], ["first_update_id"])
    last_missing = col("first_update_id") - 1
    return (
        timeline.running(
            deduplicated_ranges, covered=RunningAggregate.max("last_update_id").before()
        )
        .where(col("covered") < last_missing)
        .select(
            "symbol",
            (col("covered") + 1).alias("first_missing"),
            last_missing.alias("last_missing"),
            (last_missing - col("covered")).alias("missing_count"),
            "resumed_time",
        )
    )


def reconcile_candles(updates: DataFrame, trades: DataFrame) -> DataFrame:
    """Compare each minute's captured trades with the exchange's own closed candle."""
    candles = get_closed_candles(updates, all_not_null("volume", "num_trades")).select(
        "symbol",
        "start_time",
        col("num_trades").alias("candle_trades"),
        col("volume").alias("candle_volume"),
    )
    trade_totals = (
        filter_valid_trades(trades)
        .groupBy("symbol", floor_time("trade_time", MINUTE_MS).alias("start_time"))
        .agg(count("*").alias("seen_trades"), F.sum("quantity").alias("seen_volume"))
    )
    status = (
        when(col("candle_trades").isNull(), "no_candle")
        .when(col("seen_trades") < col("candle_trades"), "trades_missing")
        .when(col("seen_trades") > col("candle_trades"), "trades_extra")
        .when(col("seen_volume") != col("candle_volume"), "volume_differs")
        .otherwise("match")
    )
    return (
        candles.join(trade_totals, ["symbol", "start_time"], "full")
        .withColumns(
            {name: coalesce(name, lit(0)) for name in ("seen_trades", "seen_volume")}
        )
        .withColumn("status", status)
    )


def reconcile_depth_with_quotes(depth: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count, per symbol, the depth updates whose first levels match the best quote as of their update ID."""
    price_cols = ["best_bid_price", "best_ask_price"]
    updates = depth.where(all_not_null("symbol", "last_update_id", *price_cols)).select(
        "symbol",
        col("last_update_id").alias("update_id"),
        "record_id",
        *price_cols,
        expr(_REMOVED_LEVEL).alias("removed"),
    )
    valid_quotes = filter_valid_quotes(quotes).where(all_not_null("update_id"))
    joined = asof_join(
        updates,
        {"quote": valid_quotes.select("symbol", "update_id", "record_id", *price_cols)},
        keys=["symbol"],
        on="update_id",
        tiebreak="record_id",
    )
    bid_matches, ask_matches = (col(name) == col("quote")[name] for name in price_cols)
    return joined.groupBy("symbol").agg(
        count("*").alias("update_count"),
        count("quote").alias("matched_count"),
        count_if(bid_matches).alias("bid_equal"),
        count_if(ask_matches).alias("ask_equal"),
        count_if(bid_matches & ask_matches).alias("both_equal"),
        count_if("removed").alias("removed_first"),
    )


def find_price_outliers(
    trades: DataFrame,
    tolerance: Fraction = Fraction(2, 100),
    radius_rows: int = 10,
    radius_ms: int = MINUTE_MS,
    min_neighbours: int = 5,
) -> DataFrame:
    """Return trades whose relative deviation from their neighbours' median price exceeds ``tolerance``.

    Neighbours are the ``radius_rows`` trades on either side that lie within ``radius_ms``. Medians are
    expensive, so periods whose price range is too narrow to contain an outlier or one of its neighbours
    are filtered out first.
    """
    trade_prices = filter_valid_trades(trades).select(
        "record_id", "symbol", "trade_time", to_unscaled("price").alias("units")
    )
    timeline = Timeline.of(trade_prices, ["symbol"], TRADE_ORDER)
    price, median = col("units"), col("median")

    def max_deviation(reference_price: Column) -> Column:
        return quotient(reference_price * tolerance.numerator, tolerance.denominator)

    prefilter_window = timeline.window().rowsBetween(-2 * radius_rows, 2 * radius_rows)
    candidates = (
        timeline.with_margins(trade_prices, radius_rows, radius_rows)
        .withColumns(
            {
                "position": row_number().over(timeline.window()),
                "low": F.min(price).over(prefilter_window),
                "high": F.max(price).over(prefilter_window),
            }
        )
        .where(col("high") - col("low") > max_deviation(col("low")))
    )

    window = (
        Window.partitionBy("symbol", SLICE_COLUMN)
        .orderBy("position")
        .rangeBetween(-radius_rows, radius_rows)
    )
    with_neighbours = candidates.withColumn(
        "around", collect_list(struct("record_id", "trade_time", price)).over(window)
    ).where(~col(OVERLAP_COLUMN))
    neighbours = F.filter(
        "around",
        lambda other: (other["record_id"] != col("record_id"))
        & (F.abs(other["trade_time"] - col("trade_time")) <= radius_ms),
    )
    return (
        with_columns_once(with_neighbours, prices=sort_array(neighbours["units"]))
        .where(size("prices") >= min_neighbours)
        .withColumn(
            "median", get("prices", quotient(size("prices") - 1, 2).cast("int"))
        )
        .where(F.abs(price - median) > max_deviation(median))
        .select(
            "record_id",
            "symbol",
            "trade_time",
            from_unscaled(price).cast(AMOUNT).alias("price"),
            from_unscaled(median).cast(AMOUNT).alias("median_price"),
            ratio(price - median, median).alias("deviation"),
        )
    )
