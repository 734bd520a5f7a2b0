"""Strict JSON parsing and field extraction.

Spark's built-in parsers are permissive: they ignore text after the first value and coerce between
strings, numbers and booleans. Market data needs strict parsing, so that malformed input becomes
null rather than a plausible but incorrect value.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)

from marketflow.functions.columns import ColumnOrName, let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# The ``schema_of_variant`` result required to cast a value to each SQL type.
_VARIANT_SCHEMAS = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
}

_SENTINEL_KEY = "end_of_text"
_SENTINEL_VALUE = uuid.uuid4().hex[:16]


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap ``text`` in a JSON array, followed by a random sentinel that the input cannot spoof.

    The sentinel is the array's second element only if the text is exactly one JSON value.
    """
    return concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":"{_SENTINEL_VALUE}"}}]'))


def parse_object(spark: SparkSession, text: Column) -> Column:
    """Parse ``text`` into a variant, or return null unless it is exactly one JSON object.

    Use ``variant_path`` to access its members. Duplicate keys resolve to the last value. Spark
    only supports that through a session config, which this function enables.
    """
    spark.conf.set(_DUPLICATE_KEYS_SETTING, "true")

    def check_sentinel(parsed: Column) -> Column:
        return when(
            try_variant_get(parsed, f"$[1].{_SENTINEL_KEY}", "string")
            == _SENTINEL_VALUE,
            parsed,
        )

    return when(
        text.rlike(r"^\s*\{"),
        let(try_parse_json(_wrap_with_sentinel(text)), check_sentinel),
    )


def variant_path(path: str) -> str:
    """Build the variant path of a member, such as ``data.b[0]``, in a ``parse_object`` result.

    The path is case-sensitive, which matters for frames whose keys differ only by case.
    """
    return f"$[0].{path}"


def get_member(value: ColumnOrName, path: str) -> Column:
    """Extract the variant at ``path``. A missing path returns SQL null; a JSON null does not."""
    return try_variant_get(value, path, "variant")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    schema = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema == "ARRAY", "array")
        .when(schema == "OBJECT", "object")
        .when(value.isNotNull(), "number")
    )


def cast_variant(value: Column, sql_type: str) -> Column:
    """Cast a variant to ``sql_type``, returning null on a JSON type mismatch or overflow."""
    schema = schema_of_variant(value)
    if sql_type in _VARIANT_SCHEMAS:
        type_matches = schema == _VARIANT_SCHEMAS[sql_type]
    else:
        type_matches = substring_index(schema, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    return when(type_matches, try_variant_get(value, "$", sql_type))


def number(value: ColumnOrName, path: str, sql_type: str) -> Column:
    """Extract a finite number, quoted or unquoted, at ``path`` as ``sql_type``; otherwise null."""
    text = regexp_extract(try_variant_get(value, path, "string"), _NUMBER_PATTERN, 0)
    if sql_type.startswith("decimal"):
        return let(text, _normalize_extreme_numbers).try_cast(sql_type)
    # Unlike a conditional, array_remove drops infinities without evaluating the number twice.
    return get(
        array_remove(array_remove(array(text.try_cast(sql_type)), math.inf), -math.inf),
        0,
    )


def _normalize_extreme_numbers(text: Column) -> Column:
    """Map scientific notation outside the double range to zero (underflow) or null (overflow).

    A decimal cast would otherwise expand these exponents into all their digits.
    """
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(~text.ilike("%e%"), text)
        .when(magnitude == 0, "0")
        .when(magnitude < math.inf, text)
    )


def _needs_type_check(sql_type: str) -> bool:
    """Whether ``from_json`` coerces to this type: any value to string, or a quoted number to decimal."""
    return sql_type == "string" or sql_type.startswith("decimal")


def parse_record(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse a flat object with a known schema, which is about twice as fast as ``parse_object``.

    The result is null unless ``text`` is exactly one JSON object. Read it with ``record_fields``.
    """
    fields_ddl = ", ".join(
        f"`{name}`: {'variant' if _needs_type_check(sql_type) else sql_type}"
        for name, sql_type in field_types.items()
    )
    parsed = from_json(
        _wrap_with_sentinel(text),
        f"array<struct<{fields_ddl}, {_SENTINEL_KEY}: string>>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda values: when(
            get(values, 1)[_SENTINEL_KEY] == _SENTINEL_VALUE, values[0]
        ),
    )


def record_fields(record: Column, field_types: Mapping[str, str]) -> list[Column]:
    """Extract typed columns from a ``parse_record`` result. Type mismatches become null."""
    return [
        (
            cast_variant(record[name], sql_type)
            if _needs_type_check(sql_type)
            else record[name]
        ).alias(name)
        for name, sql_type in field_types.items()
    ]
