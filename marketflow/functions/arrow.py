"""Lossless conversions between Arrow arrays and Python lists, for the steps that run in Python."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa


def to_bool_list(values: pa.Array) -> list[bool]:
    """Convert a boolean array without nulls to a list. Much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def decimals_to_unscaled(decimals: pa.Array) -> list[int]:
    """Convert decimals with a precision of up to 18 to unscaled integers."""
    return decimals.view(pa.decimal128(18, 0)).cast(pa.int64()).to_numpy().tolist()


def unscaled_to_decimals(unscaled: Sequence[int | None], precision: int) -> pa.Array:
    """Convert unscaled integers to decimals with a scale of 8."""
    return pa.array(unscaled, pa.decimal128(precision, 0)).view(
        pa.decimal128(precision, 8)
    )
