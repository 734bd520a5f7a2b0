"""Shared test helpers for locating datasets, building small tables and comparing results with DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketflow.sources.dataset import SCHEMAS, table_path


def dataset(name: str) -> str:
    """Return the path to the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema. Missing values are null; record IDs default to the row index."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))

    def coerce_decimal(name: str, value):
        is_decimal = value is not None and pa.types.is_decimal(schema.field(name).type)
        return Decimal(str(value)) if is_decimal else value

    records = [
        {
            "record_id": i,
            **{name: coerce_decimal(name, value) for name, value in row.items()},
        }
        for i, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, schema)


def make_table(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from ``rows`` using ``arrow_table``."""
    return spark.createDataFrame(arrow_table(table, rows))


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a SQL statement in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in tables:
            path = Path(table_path(data_dir, table))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so rounding differences cannot change which rows are compared."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_keys])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
