"""Incrementally maintained tables that accept corrections: current candles, trade flow and the trade archive.

Each is partitioned by day, so the cost of a batch scales with the affected days, not the full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from marketflow.analytics import dashboards
from marketflow.analytics.records import filter_valid_trades
from marketflow.feeds import AMOUNT, VOLUME
from marketflow.functions.columns import all_not_null
from marketflow.functions.time import MINUTE_MS, floor_time, utc_date
from marketflow.ingest.enrich import trade_value
from marketflow.sources.dataset import SCHEMAS
from marketflow.sources.folders import Folder
from marketflow.sources.tables import BatchTable, DailyTable, SummaryTable


class CandleTable:
    """Stores the highest-ranked update for each candle. A stale update never overwrites it."""

    def __init__(self, root: Folder):
        schema = (
            "symbol string, start_time bigint, event_time bigint, "
            f"open {AMOUNT}, high {AMOUNT}, low {AMOUNT}, close {AMOUNT}, volume {VOLUME}, "
            "num_trades int, is_closed boolean, update_count bigint, last_arrival bigint, "
            "record_id bigint"
        )
        self.table = SummaryTable(root, schema, "start_time")

    def upsert(self, updates: DataFrame, batch_id: str) -> None:
        """Upsert a batch of candle updates, skipping those seen in earlier batches."""
        self.table.add(
            updates.where(all_not_null("symbol", "start_time")), batch_id, self._best
        )

    def read(self) -> DataFrame:
        """Return one row per candle, with its update count and latest arrival time."""
        return self.table.read().drop("record_id")

    @staticmethod
    def _best(existing: DataFrame, updates: DataFrame) -> DataFrame:
        distinct_updates = updates.distinct().withColumns(
            {"update_count": lit(1), "last_arrival": col("arrival_time")}
        )
        return dashboards.get_top_row_per_group(
            existing.union(distinct_updates.select(*existing.columns)).groupBy(
                "symbol", "start_time"
            ),
            dashboards.CANDLE_ORDER,
            [*dashboards.CANDLE_COLUMNS, "record_id"],
            F.sum("update_count").alias("update_count"),
            F.max("last_arrival").alias("last_arrival"),
        )


class TradeFlowTable:
    """Stores trade flow per symbol and minute, with support for late-arriving trades."""

    _TOTALS = {
        "trade_count": "bigint",
        "quantity": VOLUME,
        "buy_qty": VOLUME,
        "sell_qty": VOLUME,
        "traded_value": "decimal(38,16)",
        "late_count": "bigint",
    }

    def __init__(self, root: Folder):
        totals_ddl = ", ".join(
            f"{name} {sql_type}" for name, sql_type in self._TOTALS.items()
        )
        schema = f"symbol string, bucket_start bigint, {totals_ddl}"
        self.table = SummaryTable(root, schema, "bucket_start")

    def add(self, trades: DataFrame, batch_id: str, *, late: bool = False) -> None:
        """Add a batch of trades to the per-minute totals, skipping those seen in earlier batches."""
        bucket_start = floor_time("trade_time", MINUTE_MS)
        bucketed = filter_valid_trades(trades).withColumns(
            {"bucket_start": bucket_start, "late": lit(late)}
        )
        self.table.add(bucketed, batch_id, self._summed)

    def read(self) -> DataFrame:
        """Return the trade flow metrics and late trade count per symbol and minute."""
        flow = dashboards.derive_flow_metrics(self.table.read())
        return flow.select(
            "symbol", "bucket_start", *dashboards.FLOW_COLUMNS, "late_count"
        )

    def corrections(self) -> DataFrame:
        """Return the minute buckets that were ``inserted`` or ``updated`` by late trades."""
        all_late = col("late_count") == col("trade_count")
        change_type = when(all_late, "inserted").otherwise("updated")
        return (
            self.read().where(col("late_count") > 0).withColumn("change", change_type)
        )

    def _summed(self, existing: DataFrame, trades: DataFrame) -> DataFrame:
        keys = ["symbol", "bucket_start"]
        batch_totals = trades.groupBy(*keys).agg(
            *dashboards.flow_aggregates(), count_if("late").alias("late_count")
        )
        sums = (
            F.sum(name).cast(sql_type).alias(name)
            for name, sql_type in self._TOTALS.items()
        )
        return existing.unionByName(batch_totals).groupBy(*keys).agg(*sums)


class TradeArchive:
    """Stores trades in compacted files per UTC day. Rows missing a symbol or trade time are quarantined.

    The symbol is not a partition column, because an empty partition value would be read back as null.
    """

    def __init__(self, root: Folder):
        self.days = DailyTable(root / "days", SCHEMAS["trades"], utc_date("trade_time"))
        self.quarantine = BatchTable(root / "quarantine", SCHEMAS["trades"])

    def load(self, trades: DataFrame, batch_id: str) -> None:
        """Merge trades into the archive without duplicates, rewriting only the affected daily partitions."""
        is_valid = all_not_null("symbol") & utc_date("trade_time").isNotNull()
        self.quarantine.append_unseen(trades.where(~is_valid), "record_id", batch_id)
        self.days.merge(trades.where(is_valid), batch_id, self._with_unseen)

    def manifest(self, is_late: Column) -> DataFrame:
        """Return summary statistics for the archived trades per day and symbol."""
        return (
            self.days.read()
            .groupBy(utc_date("trade_time").alias("trade_date"), "symbol")
            .agg(
                count("*").alias("trade_count"),
                count_if(is_late).alias("late_count"),
                F.min("trade_time").alias("first_trade_time"),
                F.max("trade_time").alias("last_trade_time"),
                F.sum(trade_value()).alias("traded_value"),
            )
        )

    @staticmethod
    def _with_unseen(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.unionByName(incoming.join(existing, "record_id", "left_anti"))
