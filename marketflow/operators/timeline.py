"""Running aggregates and moving windows that avoid processing an entire key in one task.

``Window.partitionBy("symbol")`` sends a symbol's entire history to a single task. A ``Timeline``
range-partitions the rows into slices of similar size and applies the window per key and slice. Each
slice needs little data from the others: a prefix aggregate, or a few overlapping rows. These are
computed from per-slice summaries, at most ``slicing.MAX_SLICES`` per key. The query plan is the same
for any data volume; only the number of slices changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from marketflow.functions.columns import ColumnOrName, to_column
from marketflow.operators.rows import top_n_per_group, union_all
from marketflow.operators.slicing import (
    SliceBoundary,
    assign_slice_ids,
    sample_slice_boundaries,
)

SLICE_COLUMN = "_slice"
OVERLAP_COLUMN = "_borrowed"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate per key, with a function to merge partial results across slices."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    pick_by_order: Callable[[Column, Column], Column] | None = None
    last_row: int = Window.currentRow
    restarts: bool = False

    @classmethod
    def sum(cls, value: ColumnOrName) -> RunningAggregate:
        """Create a running sum."""
        return cls(
            to_column(value),
            F.sum,
            lambda local, prefix: coalesce(local + prefix, local, prefix),
        )

    @classmethod
    def count(cls) -> RunningAggregate:
        """Create a running count, equivalent to a 1-based row number."""
        return cls.sum(lit(1))

    @classmethod
    def max(cls, value: ColumnOrName) -> RunningAggregate:
        """Create a running maximum."""
        return cls(to_column(value), F.max, greatest)

    @classmethod
    def first(cls, value: ColumnOrName) -> RunningAggregate:
        """Create an aggregate that returns the first non-null value."""
        return cls(
            to_column(value),
            lambda v: F.first(v, True),
            lambda local, prefix: coalesce(prefix, local),
            min_by,
        )

    @classmethod
    def last(cls, value: ColumnOrName) -> RunningAggregate:
        """Create an aggregate that returns the latest non-null value (forward fill)."""
        return cls(to_column(value), lambda v: F.last(v, True), coalesce, max_by)

    def before(self) -> RunningAggregate:
        """Return a copy that excludes the current row from the window frame."""
        return replace(self, last_row=-1)

    def per_period(self) -> RunningAggregate:
        """Return a copy that resets at the start of each period."""
        return replace(self, restarts=True)

    def summary(self, name: str, order: Sequence[str]) -> Column:
        """Aggregate column ``name`` over an entire group without requiring sorted input."""
        value = col(name)
        if self.pick_by_order is None:
            return self.aggregate(value).alias(name)
        return self.pick_by_order(value, when(value.isNotNull(), struct(*order))).alias(
            name
        )


@dataclass(frozen=True)
class Timeline:
    """A per-key row ordering, range-partitioned into slices.

    Keys and order columns must not be null, and order columns must be numeric. The methods keep
    the slice ID column in their output, so consecutive steps share one shuffle.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[SliceBoundary, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_weight: int = 1,
    ) -> Timeline:
        """Sample slice boundaries from ``df``. They can be reused for any similarly distributed table."""
        return cls(
            tuple(keys),
            tuple(order),
            tuple(sample_slice_boundaries(df, order, row_weight)),
        )

    def per(self, *keys: str) -> Timeline:
        """Return a timeline with the same slice boundaries and different partition keys."""
        return replace(self, keys=keys)

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by key and slice."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice ID column to ``df`` if it is missing."""
        return (
            df
            if SLICE_COLUMN in df.columns
            else assign_slice_ids(df, self.order, self.cuts, SLICE_COLUMN)
        )

    def running(
        self,
        df: DataFrame,
        *,
        period: str | None = None,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add each of ``aggregates`` as a column, with the same result as a window over the entire key.

        ``period`` names a column that is non-decreasing in sort order. ``per_period`` aggregates
        reset whenever its value changes.
        """
        input_exprs = {name: agg.value for name, agg in aggregates.items()}
        period_cols = [period] if period else []

        def accumulate(
            name: str,
            partition_cols: Sequence[str],
            order_cols: Sequence[str],
            frame_end: int,
        ) -> Column:
            if aggregates[name].restarts:
                window = Window.partitionBy(*partition_cols, *period_cols).orderBy(
                    *order_cols
                )
            else:
                window = Window.partitionBy(*partition_cols).orderBy(
                    *period_cols, *order_cols
                )
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return aggregates[name].aggregate(col(name)).over(frame)

        slice_keys = [*self.keys, SLICE_COLUMN]
        sliced_df = self.sliced(df).withColumns(input_exprs)
        local_aggs = sliced_df.withColumns(
            {
                name: accumulate(name, slice_keys, self.order, agg.last_row)
                for name, agg in aggregates.items()
            }
        )
        summaries = sliced_df.groupBy(*slice_keys, *period_cols).agg(
            *(agg.summary(name, self.order) for name, agg in aggregates.items())
        )
        prefix_exprs = (
            accumulate(name, self.keys, [SLICE_COLUMN], -1)
            .cast(summaries.schema[name].dataType)
            .alias(name)
            for name in aggregates
        )
        prefix_aggs = summaries.select(
            *slice_keys, struct(*period_cols, *prefix_exprs).alias("_carried")
        )
        if period:
            # Only a slice's first period continues from the preceding slices.
            prefix_aggs = prefix_aggs.groupBy(*slice_keys).agg(
                F.min("_carried").alias("_carried")
            )

        def merge_prefix(name: str, agg: RunningAggregate) -> Column:
            prefix = col("_carried")[name]
            if agg.restarts:
                prefix = when(col("_carried")[period] == col(period), prefix)
            return agg.combine(col(name), prefix)

        return (
            local_aggs.join(prefix_aggs, slice_keys, "left")
            .withColumns(
                {name: merge_prefix(name, agg) for name, agg in aggregates.items()}
            )
            .drop("_carried")
        )

    def moving(
        self, df: DataFrame, *, before: int = 0, after: int = 0, **columns: Column
    ) -> DataFrame:
        """Add ``columns`` over ``self.window()``, using at most ``before`` preceding and ``after`` following rows."""
        windowed_df = self.with_margins(df, before, after).withColumns(columns)
        return windowed_df.where(~col(OVERLAP_COLUMN)).drop(OVERLAP_COLUMN)

    def with_margins(self, df: DataFrame, before: int, after: int) -> DataFrame:
        """Pad each slice with copies of its preceding and following rows, flagged by ``OVERLAP_COLUMN``."""
        sliced_df = self.sliced(df)
        parts = [sliced_df.withColumn(OVERLAP_COLUMN, lit(False))]
        if before:
            parts.append(self._margin(sliced_df, before, toward=asc, away=desc))
        if after:
            parts.append(self._margin(sliced_df, after, toward=desc, away=asc))
        return union_all(parts)

    def _margin(
        self, df: DataFrame, num_rows: int, toward: Callable, away: Callable
    ) -> DataFrame:
        """Return the ``num_rows`` rows preceding each slice in ``toward`` order; they may span several slices."""
        value_cols = [
            name for name in df.columns if name not in (*self.keys, SLICE_COLUMN)
        ]
        boundary_rows = top_n_per_group(
            df,
            [*self.keys, SLICE_COLUMN],
            [away(name) for name in self.order],
            num_rows,
        )
        key_window = Window.partitionBy(*self.keys).orderBy(
            *(toward(name) for name in self.order)
        )
        overlaps = boundary_rows.select(
            *self.keys,
            SLICE_COLUMN,
            lead(SLICE_COLUMN).over(key_window).alias("_next"),
            collect_list(struct(*value_cols))
            .over(key_window.rowsBetween(1 - num_rows, 0))
            .alias("_rows"),
        ).where(col("_next") != col(SLICE_COLUMN))
        return overlaps.select(
            *self.keys,
            col("_next").alias(SLICE_COLUMN),
            inline("_rows"),
            lit(True).alias(OVERLAP_COLUMN),
        )
