"""Exponential smoothing over the full history of a series, without a sequential pass."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, struct

from marketflow.functions.numbers import quotient

# Natural logarithms of the maximum weight within a block, and of the factor by which a double
# can shrink before it underflows to zero.
_LOG_MAX_WEIGHT = 400
_LOG_UNDERFLOW = 745


@dataclass(frozen=True)
class DecayedSum:
    """The recurrence y[i] = decay * y[i - 1] + value[i], starting from 0, for 0 < decay < 1."""

    value: Column
    decay: float


def with_decayed_sums(
    df: DataFrame, keys: Sequence[str], position: str, **sums: DecayedSum
) -> DataFrame:
    """Add a column for each decayed sum in ``sums``. ``position`` must number each key's rows consecutively.

    Within a block of a few hundred to a few thousand rows, the recurrence is a running sum with
    increasing weights. Each block's final value is then propagated to later blocks until it underflows
    to zero, so the history is never truncated and each window partition holds at most one block.
    """
    decay_rates = [-math.log(series.decay) for series in sums.values()]
    block_size = max(1, int(_LOG_MAX_WEIGHT / max(decay_rates)))
    num_carry_blocks = math.ceil(_LOG_UNDERFLOW / (min(decay_rates) * block_size))
    offset = col(position) % block_size

    def compute_decay(name: str, steps: Column) -> Column:
        return F.pow(lit(sums[name].decay), steps)

    rows = df.withColumns(
        {
            "_block": quotient(position, block_size),
            **{name: s.value for name, s in sums.items()},
        }
    )
    block_totals = rows.groupBy(*keys, "_block").agg(
        *(
            F.sum(col(name) * compute_decay(name, block_size - 1 - offset)).alias(name)
            for name in sums
        )
    )
    propagated = block_totals.withColumn(
        "_gap", explode(sequence(lit(0), lit(num_carry_blocks - 1)))
    )
    carry_in_sums = (
        F.sum(col(name) * compute_decay(name, col("_gap") * block_size)).alias(name)
        for name in sums
    )
    carry_in_rows = propagated.groupBy(
        *keys, (col("_block") + col("_gap") + 1).alias("_block")
    ).agg(struct(*carry_in_sums).alias("_opening"))

    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def compute_decayed_sum(name: str) -> Column:
        local_sum = F.sum(col(name) * compute_decay(name, -offset)).over(running_window)
        carry_in = coalesce(col("_opening")[name], lit(0.0)) * sums[name].decay
        return (carry_in + local_sum) * compute_decay(name, offset)

    return (
        rows.join(carry_in_rows, [*keys, "_block"], "left")
        .withColumns({name: compute_decayed_sum(name) for name in sums})
        .drop("_block", "_opening")
    )
