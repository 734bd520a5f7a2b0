"""As-of join: match each row to the latest lookup rows at or before its time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketflow.operators.rows import union_all
from marketflow.operators.slicing import assign_slice_ids
from marketflow.operators.timeline import SLICE_COLUMN, RunningAggregate, Timeline

_KEY_NO = "_key_no"


def asof_join(
    left: DataFrame,
    lookups: Mapping[str, DataFrame],
    *,
    keys: Sequence[str],
    on: str,
    tiebreak: str,
    tolerance: int | None = None,
) -> DataFrame:
    """Add one struct column per lookup table, containing its latest matching row or null.

    A lookup row matches if it has the same ``keys`` and its ``on`` value is at or before the left
    row's, within ``tolerance``. The latest match is chosen by ``on``, then ``tiebreak``. All tables
    must have these columns, without nulls. The struct excludes the join keys and the tiebreak column.

    The tables are unioned, ordered by key and time, and split into slices in which lookup values are
    forward-filled. Rows are shuffled once, no candidate pairs are generated, and duplicate lookup rows
    never cause fan-out.
    """
    order = [_KEY_NO, on, "_is_left", tiebreak]

    def add_sort_columns(df: DataFrame, is_left: int) -> DataFrame:
        return df.withColumns(
            {_KEY_NO: xxhash64(concat_ws("", *keys)), "_is_left": lit(is_left)}
        )

    def prepare_lookup(name: str, lookup: DataFrame) -> DataFrame:
        values = struct(*lookup.drop(*keys, tiebreak).columns).alias(name)
        return add_sort_columns(lookup, 0).select(*keys, *order, values)

    lookup_rows = union_all(
        prepare_lookup(name, lookup) for name, lookup in lookups.items()
    )
    combined = union_all([add_sort_columns(left, 1), lookup_rows])
    timeline = Timeline.of(combined, keys, order)
    rows = union_all(
        [
            timeline.sliced(combined),
            _get_carry_in_rows(timeline, lookup_rows, list(lookups)),
        ]
    )

    def forward_fill(name: str) -> Column:
        return last(name, True).over(
            timeline.window().rowsBetween(Window.unboundedPreceding, 0)
        )

    def apply_tolerance(name: str) -> Column:
        match = col(name)
        return (
            match
            if tolerance is None
            else when(col(on) - match[on] <= tolerance, match)
        )

    filled = rows.withColumns({name: forward_fill(name) for name in lookups}).where(
        "_is_left = 1"
    )
    return filled.select(
        *left.columns, *(apply_tolerance(name).alias(name) for name in lookups)
    )


def _get_carry_in_rows(
    timeline: Timeline, lookup_rows: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return the latest lookup values at the start of each later slice that a key extends into.

    These rows have no time value, so they sort first within their key and slice.
    """
    latest = (
        RunningAggregate.last(name).summary(name, timeline.order) for name in names
    )
    slice_ends = (
        timeline.sliced(lookup_rows)
        .groupBy(*timeline.keys, _KEY_NO, SLICE_COLUMN)
        .agg(*latest)
    )
    slice_ends = assign_slice_ids(
        slice_ends,
        [_KEY_NO],
        [boundary[:1] for boundary in timeline.cuts],
        "_last_slice",
    )
    key_window = Window.partitionBy(*timeline.keys).orderBy(SLICE_COLUMN)
    filled = slice_ends.withColumns(
        {
            "_until": coalesce(lead(SLICE_COLUMN).over(key_window), "_last_slice"),
            **{name: last(name, True).over(key_window) for name in names},
        }
    )
    target_slice = explode(sequence(col(SLICE_COLUMN) + 1, "_until")).alias(
        SLICE_COLUMN
    )
    return filled.where(col("_until") > col(SLICE_COLUMN)).select(
        *timeline.keys, _KEY_NO, target_slice, *names
    )
