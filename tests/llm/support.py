"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketflow.sources.dataset import table_path
from tests.support import dataset

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key score label features raw count spans ids start length region node handle rank draw words lines "
    "stratum kept clean carried fold digest payload message part total position text_hash probability"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "sta",
        "ul",
        "vé",
        "dor",
        "pi",
        "an",
        "esh",
        "to",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3])))
        for _ in range(n_words)
    ]
    return " ".join(f"{word}." if rng.random() < 0.1 else word for word in words)


def edge_case_documents() -> list[Document]:
    """Return documents covering common edge cases.

    Includes null, empty and very long texts, null and duplicate IDs, duplicate rows and special characters.
    """
    duplicate_text = generate_text(random.Random(1), 60)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, generate_text(random.Random(2), 70)),
        (-4, duplicate_text),
        (-4, duplicate_text),
        (-4, generate_text(random.Random(3), 55)),
        (
            -5,
            "Ünï 😀 ΣΑΣ İ a\u00a0b x\x00y \ufeffz \u2028 <|endoftext|> e\u0301 it's\r\n\n\n  two",
        ),
        (-6, "x" * 5_000),
        (-7, generate_text(random.Random(4), 180_000)),
    ]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to expose column name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def sample_rows(table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in the sf0.01 sample dataset as tuples."""
    arrow_table = pq.read_table(table_path(dataset("sf0.01"), table_name))
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of rows."""
    return Counter(map(tuple, df.select(*columns).collect()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
