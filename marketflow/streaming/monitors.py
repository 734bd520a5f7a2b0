"""Monitors: streaming jobs that carry a small amount of state between micro-batches.

Spark's keyed state would send all of a symbol's rows through one task, and its stream joins and
session windows hold every row of the last two batches, which exhausts memory when a job catches up
on a backlog. A monitor instead treats each micro-batch as an ordinary, fully parallel DataFrame and
retains only what later batches need. Results (``findings``) and state (``memory``) are stored by batch
id, so replays are idempotent: a replayed batch starts from the same state and writes no duplicates.

A ``ReorderBuffer`` delivers records to the monitor in arrival order. A batch's intermediate tables are
removed when it ends, so a monitor can run indefinitely.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import StreamingQuery

from marketflow.analytics import flow, liquidity
from marketflow.analytics.records import filter_valid_quotes, filter_valid_trades
from marketflow.feeds import AMOUNT, VOLUME
from marketflow.functions.columns import all_not_null
from marketflow.functions.time import MINUTE_MS, SECOND_MS
from marketflow.operators.gaps import find_gaps
from marketflow.operators.rows import union_all
from marketflow.operators.timeline import RunningAggregate, Timeline
from marketflow.session import materialize, scratch_scope
from marketflow.sources.folders import Folder
from marketflow.sources.tables import BatchTable, Snapshots
from marketflow.streaming.control import batch_name, start_stream
from marketflow.streaming.lateness import Lateness, arrived_within
from marketflow.streaming.ordering import ReorderBuffer


@dataclass(frozen=True)
class Monitor(ABC):
    """Base class for stateful jobs that append each micro-batch's findings under ``folder``."""

    folder: Folder
    lateness: Lateness = Lateness()

    findings_schema: ClassVar[str]
    memory_schema: ClassVar[str]

    @property
    def findings(self) -> BatchTable:
        return BatchTable(self.folder / "findings", self.findings_schema)

    @cached_property
    def memory(self) -> Snapshots:
        return Snapshots(self.folder / "memory", self.memory_schema)

    def start(
        self, *streams: DataFrame, checkpoint: Folder, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the monitor. Multiple streams are unioned, keeping all their columns."""
        buffer = ReorderBuffer(self.folder, self.lateness.disorder_ms, *streams)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                records, now = buffer.release(batch, batch_id)
                prev_state = self.memory.read(
                    [batch_name(batch_id - 1)] if batch_id else []
                )
                findings, state = self.step(records, prev_state, now)
                self.findings.append(findings, batch_name(batch_id))
                self.memory.append(state, batch_name(batch_id))

        return start_stream(
            buffer.stream.writeStream.foreachBatch(process_batch), checkpoint, every
        )

    def read(self) -> DataFrame:
        """Return all findings written so far."""
        return self.findings.read()

    @abstractmethod
    def step(
        self, batch: DataFrame, state: DataFrame, now: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch's findings and updated state. Later batches have no arrivals before ``now``."""


class QuoteCleaner(Monitor):
    """Emits a quote only if its update id exceeds all earlier update ids for its symbol.

    This drops duplicate quotes and late ones superseded by a newer quote.
    """

    memory_schema = "symbol string, update_id bigint"
    findings_schema = (
        "symbol string, update_id bigint, record_id bigint, arrival_time bigint, "
        f"best_bid_price {AMOUNT}, best_bid_qty {AMOUNT}, best_ask_price {AMOUNT}, best_ask_qty {AMOUNT}"
    )

    def step(
        self, batch: DataFrame, state: DataFrame, now: int
    ) -> tuple[DataFrame, DataFrame]:
        quotes = batch.where(all_not_null("symbol", "update_id"))
        timeline = Timeline.of(quotes, ["symbol"], ["arrival_time", "record_id"])
        prev_max_id = greatest("earlier_id", "remembered_id")
        deduplicated = (
            timeline.running(
                quotes, earlier_id=RunningAggregate.max("update_id").before()
            )
            .join(
                state.withColumnRenamed("update_id", "remembered_id"), "symbol", "left"
            )
            .where(prev_max_id.isNull() | (col("update_id") > prev_max_id))
        )
        max_ids = (
            union_all([quotes, state])
            .groupBy("symbol")
            .agg(F.max("update_id").alias("update_id"))
        )
        return deduplicated.select(*quotes.columns), max_ids


@dataclass(frozen=True)
class SilenceMonitor(Monitor):
    """Records each time a symbol goes more than ``max_gap_ms`` without a quote."""

    max_gap_ms: int = MINUTE_MS

    memory_schema = "symbol string, arrival_time bigint"
    findings_schema = (
        "symbol string, silent_from bigint, resumed_at bigint, silence_ms bigint"
    )

    def step(
        self, batch: DataFrame, state: DataFrame, now: int
    ) -> tuple[DataFrame, DataFrame]:
        arrivals = (
            batch.where(all_not_null("symbol"))
            .select(*state.columns)
            .unionByName(state)
        )
        gaps = find_gaps(
            arrivals,
            Timeline.of(arrivals, ["symbol"], ["arrival_time"]),
            self.max_gap_ms,
        )
        last_seen = arrivals.groupBy("symbol").agg(
            F.max("arrival_time").alias("arrival_time")
        )
        return gaps.toDF("symbol", "silent_from", "resumed_at", "silence_ms"), last_seen

    def ongoing(self) -> DataFrame:
        """Return the symbols with an ongoing gap, measured against the latest quote of any symbol."""
        last_seen = self.memory.read_last()
        now = last_seen.select(F.max("arrival_time")).scalar()
        return last_seen.select(
            "symbol",
            col("arrival_time").alias("silent_from"),
            (now - col("arrival_time")).alias("silence_ms"),
        ).where(col("silence_ms") > self.max_gap_ms)

    def read(self) -> DataFrame:
        """Return closed gaps, plus ongoing gaps with a null ``resumed_at``."""
        return union_all([super().read(), self.ongoing()])


@dataclass(frozen=True)
class BurstMonitor(Monitor):
    """Reports sessions of at least ``min_trades`` trades, each within ``max_gap_ms`` of the previous one.

    A session stays in state until no on-time trade could extend it or merge it with another.
    """

    max_gap_ms: int = SECOND_MS
    min_trades: int = 5

    memory_schema = findings_schema = (
        "symbol string, first_trade_time bigint, last_trade_time bigint, trade_count bigint, "
        f"quantity {VOLUME}, traded_value decimal(38,16), low {AMOUNT}, high {AMOUNT}"
    )

    def step(
        self, batch: DataFrame, state: DataFrame, now: int
    ) -> tuple[DataFrame, DataFrame]:
        event_watermark = now - self.lateness.allowed_ms
        trades = batch.where(arrived_within("trade_time", self.lateness.allowed_ms))
        is_open = col("last_trade_time") >= event_watermark - self.max_gap_ms
        sessions = flow.sessionize_trades(trades, self.max_gap_ms, state)
        candidates = materialize(
            sessions.where(is_open | (col("trade_count") >= self.min_trades))
        )
        return candidates.where(~is_open), candidates.where(is_open)


@dataclass(frozen=True)
class QuoteResponseMonitor(Monitor):
    """Joins each trade to the quotes that arrive up to ``horizon_ms`` after it.

    The state holds trades whose horizon has not elapsed and quotes that a late trade could still match.
    """

    horizon_ms: int = SECOND_MS

    _PRICES = f"price {AMOUNT}, best_bid_price {AMOUNT}, best_ask_price {AMOUNT}"
    memory_schema = f"record_id bigint, symbol string, trade_time bigint, arrival_time bigint, {_PRICES}"
    findings_schema = f"trade_record_id bigint, quote_record_id bigint, symbol string, {_PRICES}, delay_ms bigint"

    def step(
        self, batch: DataFrame, state: DataFrame, now: int
    ) -> tuple[DataFrame, DataFrame]:
        allowed_ms = self.lateness.allowed_ms
        on_time = filter_valid_trades(batch).where(
            arrived_within("trade_time", allowed_ms)
        )
        trades = union_all([on_time, state.where(all_not_null("trade_time"))])
        quotes = union_all([filter_valid_quotes(batch), filter_valid_quotes(state)])

        horizon_elapsed = col("trade_time") < now - self.horizon_ms
        within_retention = col("arrival_time") >= now - max(allowed_ms, self.horizon_ms)
        next_state = union_all(
            [trades.where(~horizon_elapsed), quotes.where(within_retention)]
        )
        matches = liquidity.join_quotes_after_trades(
            trades.where(horizon_elapsed), quotes, self.horizon_ms
        )
        return matches, next_state.select(*state.columns)
