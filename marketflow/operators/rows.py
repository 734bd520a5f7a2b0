"""Row-level DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, inline, row_number, struct

from marketflow.functions.columns import ColumnOrName


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would re-parse
    a JSON payload for each filter. Passing the values through a generator acts as an optimizer barrier.
    """
    computed = df.withColumns(columns)
    return computed.select(*df.columns, inline(array(struct(*columns))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``rank_no``.

    Spark also applies the limit before the shuffle, so each task shuffles few rows even for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= n)


def aggregate_by_key(
    df: DataFrame, keys: Sequence[ColumnOrName], **aggregates: Column
) -> DataFrame:
    """Compute per-key aggregates that can be joined efficiently to skewed data.

    Spark's skew join optimization applies only if both sides are shuffled for the join. The aggregates
    therefore pass through a generator, which hides their existing partitioning from the optimizer.
    """
    grouped = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(inline(array(struct("*"))))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join ``aggregate_by_key`` results to each row without moving a group to one task. Keys must not be null."""
    return df.join(aggregate_by_key(df, keys, **aggregates), list(keys))


def sort_within_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys``, sort each group by ``order`` and flag its first row in ``opens``.

    A ``mapInArrow`` function can then stream the groups batch by batch without buffering a whole group.
    """
    is_first_row = row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
    return (
        df.repartition(*keys)
        .withColumn("opens", is_first_row)
        .sortWithinPartitions(*keys, *order)
    )
