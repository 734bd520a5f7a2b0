"""Tests for off-heap memory retained by the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketflow.llm.corpus import select_texts
from marketflow.llm.tokenizer import SharedEncoder, Vocabulary

MB = 2**20
VECTORED_READS_KEY = "parquet.hadoop.vectored.io.enabled"


def resident_bytes() -> int:
    return 1024 * int(
        re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
    )


def bytes_left_by_encoding(vocabulary: Vocabulary) -> int:
    """Return the bytes a simulated worker retains after encoding a batch and releasing the broadcast."""
    rng = random.Random(1)
    texts = [
        " ".join(map(str, rng.choices(range(200_000), k=1_000))) for _ in range(1_500)
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    fake_context = SimpleNamespace(broadcast=lambda value: SimpleNamespace(value=value))

    baseline_bytes = resident_bytes()
    encoder = SharedEncoder(SimpleNamespace(sparkContext=fake_context), vocabulary)
    assert sum(len(ids) for _, ids in encoder.encode([batch])) == len(texts)
    del encoder
    return resident_bytes() - baseline_bytes


def test_worker_releases_encoder_memory():
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2)
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        assert pool.submit(bytes_left_by_encoding, vocabulary).result() < 40 * MB


def test_reading_texts_does_not_retain_row_group_sized_buffer(spark, tmp_path):
    rng = random.Random(2)
    path = str(tmp_path / "documents.parquet")
    texts = [rng.randbytes(512).hex() for _ in range(64 * 1_024)]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}), path, compression="none"
    )
    direct_memory = getattr(
        getattr(spark._jvm.org.apache.spark.metrics, "DirectPoolMemory$"), "MODULE$"
    )

    baseline_bytes = direct_memory.getMetricValue(None)
    texts_df = select_texts(spark.newSession().read.parquet(path))
    assert texts_df.selectExpr("sum(octet_length(text))").first()[0] == 64 * MB
    assert direct_memory.getMetricValue(None) - baseline_bytes < 16 * MB


@pytest.mark.parametrize(
    "setting", [VECTORED_READS_KEY, f"spark.hadoop.{VECTORED_READS_KEY}"]
)
def test_explicitly_enabled_vectored_reads_are_not_overridden(spark, setting):
    session = spark.newSession()
    session.conf.set(setting, "true")
    select_texts(session.sql("SELECT 1 AS doc_id, '' AS text"))
    assert session.conf.get(VECTORED_READS_KEY, "true") == "true"
