"""Order flow and volume analytics derived from the trade feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from marketflow.analytics.dashboards import quantity_by_side
from marketflow.analytics.records import (
    TRADE_ORDER,
    is_buy,
    signed_quantity,
    filter_valid_trades,
)
from marketflow.feeds import AMOUNT, VOLUME
from marketflow.functions.columns import all_positive, all_not_null
from marketflow.functions.numbers import (
    BASIS_POINTS,
    DECIMAL_SCALE_FACTOR,
    double,
    from_unscaled,
    quotient,
    ratio,
    to_unscaled,
    wide_divmod,
)
from marketflow.functions.time import floor_time, utc_date
from marketflow.ingest.enrich import trade_value
from marketflow.operators.rows import top_n_per_group, union_all
from marketflow.operators.timeline import RunningAggregate, Timeline
from marketflow.session import materialize

_SYMBOL_DAY_KEYS = ["symbol", "trade_date"]
_BUCKETS_PER_BLOCK = 4096


def _valid_trades_with_date(trades: DataFrame) -> DataFrame:
    return filter_valid_trades(trades).withColumn("trade_date", utc_date("trade_time"))


def taker_sweeps(trades: DataFrame) -> DataFrame:
    """Find taker orders filled at multiple prices, grouping fills into orders by time and side."""
    price_levels = (
        filter_valid_trades(trades)
        .where(all_not_null("buyer_is_maker"))
        .groupBy("symbol", "trade_time", "buyer_is_maker", "price")
        .agg(
            count("*").alias("fills"),
            F.sum(to_unscaled("quantity").cast("decimal(28,0)")).alias("units"),
        )
    )
    sweeps = (
        price_levels.groupBy("symbol", "trade_time", "buyer_is_maker")
        .agg(
            F.sum("fills").alias("fill_count"),
            count("*").alias("level_count"),
            F.sum("units").alias("units"),
            F.sum(to_unscaled("price") * col("units")).alias("value"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        .where(col("level_count") > 1)
    )
    first_price = when(is_buy(), col("low")).otherwise(col("high"))
    # Slippage is a small difference of two large values, so use unscaled integers to keep precision.
    value_at_first_price = to_unscaled(first_price) * col("units")
    slippage = ratio(F.abs(col("value") - value_at_first_price), value_at_first_price)
    return sweeps.select(
        "symbol",
        "trade_time",
        when(is_buy(), "buy").otherwise("sell").alias("side"),
        "fill_count",
        "level_count",
        from_unscaled("units").alias("quantity"),
        first_price.alias("first_price"),
        when(is_buy(), col("high")).otherwise(col("low")).alias("last_price"),
        (ratio("value", "units") / DECIMAL_SCALE_FACTOR).alias("vwap"),
        (BASIS_POINTS * slippage).alias("slippage_bps"),
    )


def sessionize_trades(
    trades: DataFrame, max_gap_ms: int, *previous_sessions: DataFrame
) -> DataFrame:
    """Group each symbol's trades into sessions, splitting on gaps longer than ``max_gap_ms``.

    For incremental processing, pass ``previous_sessions`` for the new trades to extend or merge.
    """

    def merge_sessions(df: DataFrame, group_key: Column) -> DataFrame:
        return (
            df.groupBy("symbol", group_key.alias("group"))
            .agg(
                F.min("first_trade_time").alias("first_trade_time"),
                F.max("last_trade_time").alias("last_trade_time"),
                F.sum("trade_count").alias("trade_count"),
                F.sum("quantity").cast(VOLUME).alias("quantity"),
                F.sum("traded_value").alias("traded_value"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
            )
            .drop("group")
        )

    per_trade = filter_valid_trades(trades).withColumns(
        {
            **dict.fromkeys(["first_trade_time", "last_trade_time"], col("trade_time")),
            **dict.fromkeys(["low", "high"], col("price")),
            "trade_count": lit(1),
            "traded_value": trade_value(),
        }
    )
    # Trades in a bucket of this width always share a session, so pre-aggregate before the shuffle.
    start_time = col("first_trade_time")
    sources = [
        merge_sessions(per_trade, floor_time(start_time, max_gap_ms + 1)),
        *previous_sessions,
    ]
    partials = union_all(
        df.withColumn("source", lit(index)) for index, df in enumerate(sources)
    )

    timeline = Timeline.of(
        per_trade.withColumn("source", lit(0)),
        ["symbol"],
        ["first_trade_time", "source"],
    )
    lagged = timeline.running(
        materialize(partials), reached=RunningAggregate.max("last_trade_time").before()
    )
    is_new_session = col("reached").isNull() | (
        start_time - col("reached") > max_gap_ms
    )
    return merge_sessions(
        timeline.running(
            lagged, run=RunningAggregate.max(when(is_new_session, start_time))
        ),
        col("run"),
    )


def compute_volume_delta(trades: DataFrame) -> DataFrame:
    """Compute running net taker quantity (all-time and daily) and daily VWAP as of each trade."""
    valid_trades = _valid_trades_with_date(trades)
    running_totals = Timeline.of(valid_trades, ["symbol"], TRADE_ORDER).running(
        valid_trades,
        period="trade_date",
        cumulative_delta=RunningAggregate.sum(signed_quantity()),
        day_delta=RunningAggregate.sum(signed_quantity()).per_period(),
        day_value=RunningAggregate.sum(
            double("price") * double("quantity")
        ).per_period(),
        day_quantity=RunningAggregate.sum(double("quantity")).per_period(),
    )
    return running_totals.select(
        "record_id",
        "symbol",
        "trade_time",
        col("cumulative_delta").cast(VOLUME),
        col("day_delta").cast(VOLUME),
        ratio("day_value", "day_quantity").alias("day_vwap"),
    )


def compute_volume_profile(
    trades: DataFrame, pairs: DataFrame, ticks_per_band: int = 10
) -> DataFrame:
    """Aggregate each listed pair's daily volume by price band and flag the highest-volume band."""
    band_widths = pairs.where(all_positive("tick_size")).select(
        "symbol", (to_unscaled("tick_size") * ticks_per_band).alias("width")
    )
    band_volumes = (
        _valid_trades_with_date(trades)
        .join(band_widths, "symbol")
        .groupBy(
            *_SYMBOL_DAY_KEYS,
            "width",
            quotient(to_unscaled("price"), col("width")).alias("band"),
        )
        .agg(*quantity_by_side())
    )
    # With one row per band, window partitions scale with the daily price range, not the trade count.
    day_window = Window.partitionBy(*_SYMBOL_DAY_KEYS)
    is_busiest = row_number().over(day_window.orderBy(desc("quantity"), "band")) == 1
    return band_volumes.select(
        *_SYMBOL_DAY_KEYS,
        from_unscaled(col("band") * col("width")).cast(AMOUNT).alias("band_low"),
        "quantity",
        "buy_qty",
        "sell_qty",
        ratio("quantity", F.sum("quantity").over(day_window)).alias("share"),
        is_busiest.alias("is_busiest"),
    )


def get_largest_trades(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` trades by value per symbol and day, with their share of the daily total."""
    valid_trades = _valid_trades_with_date(trades).withColumn(
        "trade_value", trade_value()
    )
    daily_totals = valid_trades.groupBy(*_SYMBOL_DAY_KEYS).agg(
        F.sum("trade_value").alias("day_value")
    )
    # Sort on an integer approximation first, so most comparisons avoid decoding wide decimals.
    sort_prefix = (col("trade_value") * 10_000).try_cast("bigint")
    order_by = [sort_prefix.desc_nulls_first(), desc("trade_value"), *TRADE_ORDER]
    return (
        top_n_per_group(valid_trades, _SYMBOL_DAY_KEYS, order_by, top_n)
        .join(daily_totals, _SYMBOL_DAY_KEYS)
        .select(
            *_SYMBOL_DAY_KEYS,
            "rank_no",
            "record_id",
            "trade_time",
            "buyer_is_maker",
            col("trade_value").cast("decimal(38,16)"),
            ratio("trade_value", "day_value").alias("day_share"),
        )
    )


def compute_flow_toxicity(
    trades: DataFrame, trades_per_bucket: int = 50, length: int = 50
) -> DataFrame:
    """Compute the mean buy/sell imbalance over the last ``length`` buckets of exactly equal volume.

    This is the VPIN measure of Easley, Lopez de Prado and O'Hara (2012) with known taker sides.
    The bucket size is ``trades_per_bucket`` times the symbol's mean trade quantity.
    """
    runs = _build_volume_bucket_runs(
        filter_valid_trades(trades).where(all_not_null("buyer_is_maker")),
        trades_per_bucket,
    )

    # Repartition runs into blocks of bucket numbers before exploding them, to spread a very large
    # trade across tasks. Each block also includes the lookback buckets its moving average needs.
    block_ids = sequence(
        quotient("first_no", _BUCKETS_PER_BLOCK),
        quotient(col("last_no") + length - 1, _BUCKETS_PER_BLOCK),
    )
    block_start = col("block") * _BUCKETS_PER_BLOCK
    bucket_numbers = sequence(
        greatest("first_no", block_start - length + 1),
        least("last_no", block_start + _BUCKETS_PER_BLOCK - 1),
    )
    buckets = (
        runs.withColumn("block", explode(block_ids))
        .repartition("symbol", "block")
        .withColumn("bucket_no", explode(bucket_numbers))
    )
    sell_units = col("size") - col("bought")
    window = (
        Window.partitionBy("symbol", "block")
        .orderBy("bucket_no")
        .rowsBetween(1 - length, 0)
    )
    return (
        buckets.withColumn(
            "toxicity",
            avg(ratio(F.abs(col("bought") - sell_units), "size")).over(window),
        )
        .where(col("bucket_no") >= block_start)
        .select(
            "symbol",
            "bucket_no",
            "end_time",
            from_unscaled("bought").alias("buy_qty"),
            from_unscaled(sell_units).alias("sell_qty"),
            "toxicity",
        )
    )


def _build_volume_bucket_runs(
    valid_trades: DataFrame, trades_per_bucket: int
) -> DataFrame:
    """Build runs of complete volume buckets, numbered ``first_no`` to ``last_no``.

    Each bucket has total volume ``size`` and buy volume ``bought``, in unscaled units.
    A run spans multiple buckets only when a single trade fills them all.
    """
    trades = valid_trades.select(
        "symbol", *TRADE_ORDER, "buyer_is_maker", to_unscaled("quantity").alias("units")
    )
    units = col("units").cast("decimal(18,0)")
    bucket_size = col("size")
    numerator = F.sum(units) * trades_per_bucket
    trade_count = count("*")
    ceil_size = (numerator + pmod(-numerator, trade_count)) / trade_count
    bucket_sizes = materialize(
        trades.groupBy("symbol").agg(ceil_size.cast("decimal(28,0)").alias("size"))
    )

    running_totals = Timeline.of(trades, ["symbol"], TRADE_ORDER).running(
        trades, end=RunningAggregate.sum(units)
    )
    head_no, start_offset = wide_divmod(col("end") - units, bucket_size)
    tail_no, end_offset = wide_divmod(col("end") - 1, bucket_size)
    bucketed = running_totals.join(bucket_sizes, "symbol").withColumns(
        {"head": head_no, "tail": tail_no}
    )
    first_bucket = col("head")
    last_bucket = col("tail")

    def build_segment(
        first_no: Column, last_no: Column, units_per_bucket: Column
    ) -> Column:
        units_per_bucket = units_per_bucket.cast("decimal(28,0)")
        return struct(
            first_no.alias("first_no"),
            last_no.alias("last_no"),
            units_per_bucket.alias("part"),
        )

    segments = when(
        first_bucket == last_bucket,
        array(build_segment(first_bucket, first_bucket, units)),
    ).otherwise(
        array(
            build_segment(first_bucket, first_bucket, bucket_size - start_offset),
            build_segment(first_bucket + 1, last_bucket - 1, bucket_size),
            build_segment(last_bucket, last_bucket, end_offset + 1),
        )
    )
    return (
        bucketed.select(
            "symbol", "size", "trade_time", "buyer_is_maker", inline(segments)
        )
        .where(col("first_no") <= col("last_no"))
        .groupBy("symbol", "size", "first_no", "last_no")
        .agg(
            F.max("trade_time").alias("end_time"),
            F.sum(when(is_buy(), col("part")).otherwise(0)).alias("bought"),
            F.sum("part").alias("held"),
        )
        .where(col("held") == bucket_size)
    )
