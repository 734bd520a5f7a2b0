"""Parquet tables with atomic, idempotent writes keyed by batch ID.

Each batch is written to a hidden staging folder and committed by renaming it into the table. A job
that fails mid-write therefore leaves the table unchanged, and a retry skips a committed batch.
Files are never modified in place. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, shiftright
from pyspark.sql.types import StructType

from marketflow.functions.time import DAY_MS, floor_time, utc_date
from marketflow.operators.rows import union_all
from marketflow.session import materialize
from marketflow.sources.folders import Folder

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
"""Merges a table's existing rows with incoming changes to produce its new rows."""

_RANGE_INDEX_PATH = "_index/ranges"
_RANGE_BITS = 10


def _read(
    root: Folder, schema: StructType | str, folders: Iterable[Folder]
) -> DataFrame:
    reader = root.spark.read.schema(schema).option("recursiveFileLookup", "true")
    return reader.parquet(*(folder.path for folder in folders))


@dataclass(frozen=True)
class BatchTable:
    """An append-only table stored as ``<root>/<batch_id>/``."""

    root: Folder
    schema: StructType | str

    def __contains__(self, batch_id: str) -> bool:
        return (self.root / batch_id).exists()

    def batches(self) -> list[str]:
        """Return the sorted IDs of the committed batches."""
        return self.root.names()

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` unless ``batch_id`` is already committed."""
        if batch_id not in self:
            staging = self.root.staging()
            df.write.parquet(staging.path)
            staging.move_to(self.root / batch_id)

    def append_unseen(
        self, df: DataFrame, id_col: str, batch_id: str, per: Sequence[str] = ()
    ) -> None:
        """Append rows whose ``id_col``, unique globally or within the ``per`` columns, is not yet stored.

        Each batch stores a small index of the ID ranges it covers. IDs increase over time, so few
        earlier batches overlap, and the data files of all other batches are skipped.
        """
        if batch_id in self:
            return

        def get_ranges(records: DataFrame) -> DataFrame:
            return records.select(
                *per, shiftright(id_col, _RANGE_BITS).alias("range_no")
            ).distinct()

        if self.batches():
            df = materialize(df)
            new_ranges = get_ranges(df)
            index_folders = (
                self.root / name / _RANGE_INDEX_PATH for name in self.batches()
            )
            index = _read(
                self.root, new_ranges.withColumn("batch", lit("")).schema, index_folders
            )
            overlaps = (
                index.join(new_ranges, new_ranges.columns, "left_semi")
                .select("batch")
                .distinct()
                .collect()
            )
            df = df.join(
                self.read(name for (name,) in overlaps), [*per, id_col], "left_anti"
            )
        staging = self.root.staging()
        df.write.parquet(staging.path)
        ranges = get_ranges(_read(self.root, self.schema, [staging])).withColumn(
            "batch", lit(batch_id)
        )
        ranges.write.parquet((staging / _RANGE_INDEX_PATH).path)
        staging.move_to(self.root / batch_id)

    def read(self, batch_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        names = self.batches() if batch_ids is None else batch_ids
        return _read(self.root, self.schema, (self.root / name for name in names))


@dataclass(frozen=True)
class Snapshots(BatchTable):
    """A table in which each batch is a full snapshot that supersedes the previous one.

    The last two are retained, since a replayed batch starts from its predecessor. Older ones are deleted
    only if this instance wrote them; those from earlier runs are left to the storage retention policy.
    """

    _written: deque[str] = field(default_factory=deque, compare=False)

    def append(self, df: DataFrame, batch_id: str) -> None:
        if batch_id not in self:
            super().append(df, batch_id)
            self._written.append(batch_id)
        if len(self._written) > 2:
            (self.root / self._written.popleft()).remove()

    def read_last(self) -> DataFrame:
        """Read the snapshot whose batch ID sorts last."""
        return self.read(self.batches()[-1:])


class DailyTable:
    """A table updated by rewriting whole day partitions: ``<root>/<version_no>-<batch_id>/day=<date>/``.

    Each partition is read from the latest version that contains it. Partitions that this instance both
    wrote and replaced are deleted on application exit; ``superseded`` lists those from earlier runs.
    """

    def __init__(self, root: Folder, schema: StructType | str, day: Column):
        self.root = root
        self.schema = schema
        self.day = coalesce(day.cast("string"), lit("undated"))
        self._written: dict[str, Folder] = {}

    def read(self, days: Iterable[date | str] | None = None) -> DataFrame:
        """Read the current rows for the given days (all by default), pruning other partitions."""
        current = {day: partitions[-1] for day, partitions in self._copies().items()}
        selected_days = (
            current.keys()
            if days is None
            else current.keys() & {f"day={day}" for day in days}
        )
        return _read(
            self.root, self.schema, (current[day] for day in sorted(selected_days))
        )

    def merge(self, changes: DataFrame, batch_id: str, merge_fn: MergeFunction) -> None:
        """Replace the partitions affected by ``changes`` with ``merge_fn(existing rows, changes)``.

        Does nothing if ``batch_id`` has already been merged.
        """
        versions = self.root.names()
        if batch_id in (version.partition("-")[2] for version in versions):
            return
        affected_days = (
            changes.select(self.day).distinct().collect() if versions else []
        )
        merged = merge_fn(self.read(day for (day,) in affected_days), changes)
        staging = self.root.staging()
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rebalanced = merged.withColumn("day", self.day).hint("rebalance", "day")
        rebalanced.write.partitionBy("day").parquet(staging.path)
        version_no = int(versions[-1].partition("-")[0]) + 1 if versions else 0
        version = self.root / f"{version_no:08d}-{batch_id}"
        staging.move_to(version)
        self._tidy_after(version)

    def superseded(self) -> list[str]:
        """Return the paths of superseded partitions, for a retention policy to expire."""
        return [
            partition.path
            for partitions in self._copies().values()
            for partition in partitions[:-1]
        ]

    def _tidy_after(self, version: Folder) -> None:
        for partition in self._replaced_by(version):
            partition.remove_at_exit()

    def _replaced_by(self, version: Folder) -> list[Folder]:
        """Record a new version's partitions and return the superseded ones written by this instance."""
        partitions = {day: version / day for day in version.names()}
        replaced = [self._written[day] for day in partitions if day in self._written]
        self._written |= partitions
        return replaced

    def _copies(self) -> dict[str, list[Folder]]:
        partitions_by_day: dict[str, list[Folder]] = {}
        for version in self.root.names():
            for day in (self.root / version).names():
                partitions_by_day.setdefault(day, []).append(self.root / version / day)
        return partitions_by_day


class StreamingDailyTable(DailyTable):
    """A ``DailyTable`` for a streaming query, which may run indefinitely and only replays its last batch.

    Partitions that this instance wrote and replaced are deleted one batch later, giving in-flight
    readers time to finish. Their version folders are deleted once empty.
    """

    def __init__(self, root: Folder, schema: StructType | str, day: Column):
        super().__init__(root, schema, day)
        self._expiring: list[Folder] = []

    def _tidy_after(self, version: Folder) -> None:
        for partition in self._expiring:
            partition.remove()
            if not partition.parent.names():
                partition.parent.remove()
        self._expiring = self._replaced_by(version)


class SummaryTable:
    """Aggregates partitioned by day, with input records deduplicated across batches.

    Each partition stores its processed record IDs alongside the aggregates, as bitmaps of 64 IDs each.
    Both are replaced in one atomic commit, so they stay consistent.
    """

    def __init__(self, root: Folder, schema: str, time_col: str):
        self._time = time_col
        self._days = DailyTable(
            root, f"{schema}, id_block bigint, id_bits bigint", utc_date(time_col)
        )

    def read(self, days: Iterable[date | str] | None = None) -> DataFrame:
        """Read the aggregates for the given days, or all days by default."""
        return self._aggregates(self._days.read(days))

    def add(self, records: DataFrame, batch_id: str, merge_fn: MergeFunction) -> None:
        """Replace the affected days' aggregates with ``merge_fn(existing aggregates, new records)``."""

        def merge_new_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            bitmaps = existing.where("id_block IS NOT NULL").select(
                self._time, "id_block", "id_bits"
            )
            day = floor_time(self._time, DAY_MS)
            block = shiftright("record_id", 6)
            bit = expr("shiftleft(1L, int(record_id & 63))")
            same_block = (day == col("seen_day")) & (block == col("id_block"))
            is_seen = same_block & (bit.bitwiseAND(col("id_bits")) != 0)
            new_records = incoming.join(
                bitmaps.withColumnRenamed(self._time, "seen_day"), is_seen, "left_anti"
            )
            bitmaps = bitmaps.union(new_records.select(day, block, bit)).groupBy(
                self._time, "id_block"
            )
            aggregates = merge_fn(self._aggregates(existing), new_records)
            return union_all(
                [aggregates, bitmaps.agg(bit_or("id_bits").alias("id_bits"))]
            )

        self._days.merge(records, batch_id, merge_new_records)

    @staticmethod
    def _aggregates(df: DataFrame) -> DataFrame:
        return df.where("id_block IS NULL").drop("id_block", "id_bits")
