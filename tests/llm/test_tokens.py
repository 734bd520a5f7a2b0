from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from marketflow.llm.files import open_file
from marketflow.llm.packing import assemble_sequences, pack_documents
from marketflow.llm.patterns import (
    pack_best_fit,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_packing,
)
from marketflow.llm.queries import packed_pieces, stored_token_ids
from marketflow.llm.token_store import (
    ShardLayout,
    ShardReader,
    read_token_store,
    write_token_store,
)
from marketflow.llm.tokenizer import Encoder, Vocabulary, tokenize
from tests.llm.support import (
    row_counts,
    documents,
    edge_case_documents,
    generate_text,
    sample_rows,
)
from tests.support import dataset

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    "the",
    "É",
    "'s",
    "'",
    "1",
    " ",
    "\n",
    "\t",
    ".",
    ",",
    "\xa0",
    "\x85",
    "\u0301",
    "Σ",
    "😀",
]


@cache
def vocabulary(name: str) -> Vocabulary:
    return Vocabulary.load(name, end_id=2)


@cache
def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def expected_token_ids(name: str, text: str | None) -> bytes:
    return np.array(
        [*library(name).encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_fragment_encoding_matches_full_text_encoding(name):
    assert vocabulary(name).cuts_at_words
    encoder = Encoder(vocabulary(name))

    @given(
        st.lists(
            st.none()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
            max_size=20,
        )
    )
    def check_encoding(texts):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert encoded.to_binary().to_pylist() == [
            expected_token_ids(name, text) for text in texts
        ]

    check_encoding()


def test_token_ids_are_correct_across_cache_growth_and_overflow(monkeypatch):
    monkeypatch.setattr("marketflow.llm.tokenizer._BLOCK_BYTES", 2_000)
    monkeypatch.setattr("marketflow.llm.tokenizer._CACHE_BYTES", 15_000)
    encoder = Encoder(vocabulary(BYTE_BPE))
    rng = random.Random(5)
    for text in (generate_text(rng, n_words) for n_words in range(100)):
        assert encoder.encode(pa.array([text])).to_binary().to_pylist() == [
            expected_token_ids(BYTE_BPE, text)
        ]


def test_encodes_full_text_when_tokenizer_merges_across_words(tmp_path):
    Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 3}, [("f", " ")])).save(
        str(tmp_path / "joining.json")
    )
    cross_word_vocab = Vocabulary.load("joining.json", 2, str(tmp_path))
    assert Encoder(cross_word_vocab).encode(pa.array(["f f"])).values.tolist() == [
        3,
        0,
        2,
    ]


def test_sample_corpus_is_stored_in_doc_id_order(spark):
    expected, start = Counter(), 0
    for doc_id, text in sorted(sample_rows("documents", "doc_id", "text")):
        ids = expected_token_ids(WORD_BPE, text)
        expected[doc_id, start, len(ids) // 4, zlib.crc32(ids)] += 1
        start += len(ids) // 4
    assert row_counts(stored_token_ids(spark, dataset("sf0.01")), "*") == expected


@pytest.mark.parametrize("layout", [ShardLayout(1_001, 1), ShardLayout(4_096, 8)])
def test_edge_case_documents_round_trip_across_multiple_shards(spark, tmp_path, layout):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        *edge_case_documents(),
        *((i // 10_000, f"row {i % 3}") for i in range(20_000)),
    ]
    write_token_store(
        documents(session, rows),
        str(tmp_path),
        vocabulary(WORD_BPE),
        layout,
        shard_ids=100,
    )
    stored_rows = read_token_store(session, str(tmp_path)).orderBy("start").collect()

    assert len(list(tmp_path.glob("*.planes"))) > 3
    expected = Counter(
        (doc_id, expected_token_ids(WORD_BPE, text)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == expected
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *sorted_doc_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *(row.start + row.n_tokens for row in stored_rows[:-1]),
    ]


def test_shard_reader_reads_ranges_and_detects_corruption(spark, tmp_path):
    rows = edge_case_documents()[-1:]
    write_token_store(
        documents(spark, rows), str(tmp_path), vocabulary(WORD_BPE), ShardLayout(10_000)
    )
    (shard_path,) = tmp_path.glob("*.planes")
    ids = expected_token_ids(WORD_BPE, rows[0][1])
    assert shard_path.stat().st_size < len(ids) / 2

    # Deliberately corrupt the first chunk.
    corrupted = bytearray(shard_path.read_bytes())
    corrupted[500] ^= 0xFF
    Path(shard_path).write_bytes(corrupted)
    with open_file(str(shard_path)) as shard_file:
        assert (
            ShardReader(shard_file).ids(19_990, 40_003).tobytes()
            == ids[4 * 19_990 : 4 * 40_003]
        )
        with pytest.raises(zstandard.ZstdError):
            ShardReader(shard_file).ids(0, 1)
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), str(tmp_path), vocabulary(WORD_BPE))


def get_slots(plan: Counter, capacity: int) -> list[int]:
    slots = [0] * (capacity + 1)
    for pattern, repeats in plan.items():
        assert 0 < sum(pattern) <= capacity and repeats > 0
        for length in pattern:
            slots[length] += repeats
    return slots


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**12]), min_size=1, max_size=40)
)
def test_packing_plan_has_exactly_one_slot_per_piece(counts):
    assert get_slots(plan_packing(np.array([0, *counts])), len(counts)) == [0, *counts]


def test_repeat_counts_satisfy_nnls_optimality_conditions():
    histogram = np.insert(np.random.default_rng(3).integers(0, 500, 64), 0, 0)
    patterns = enumerate_full_patterns(histogram)
    matrix = np.array([np.bincount(pattern, minlength=65)[1:] for pattern in patterns])
    repeats = fit_repeat_counts(patterns, histogram)
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.01
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-6
    )


def test_pattern_packing_fills_sequences_that_best_fit_underfills():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 30]] = [600, 1_200]
    assert plan_packing(histogram) == {(40, 30, 30): 600}
    assert pack_best_fit(histogram.tolist(), 100) == {(40, 40): 300, (30, 30, 30): 400}


def expected_pieces(rows, capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        ids = expected_token_ids(BYTE_BPE, text)
        ends = range(len(ids) // 4, 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(ids[4 * start : 4 * end]),
            ] += 1
    return pieces


def check_packing(packed_rows, input_rows, capacity: int) -> None:
    assert Counter(tuple(row)[:5] for row in packed_rows) == expected_pieces(
        input_rows, capacity
    )
    seq_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )
    assert len(seq_lengths) <= 1.01 * sum(seq_lengths.values()) / capacity + 1


def test_sample_corpus_is_packed_efficiently(spark):
    packed_rows = packed_pieces(spark, dataset("sf0.01")).collect()
    check_packing(packed_rows, sample_rows("documents", "doc_id", "text"), 1_024)


def test_edge_case_documents_are_packed_and_assembled(sliced_spark):
    rows = [*edge_case_documents(), *((i, " the" * i) for i in range(260))]
    packed_df = pack_documents(
        tokenize(documents(sliced_spark, rows), vocabulary(BYTE_BPE)), 128
    )
    packed_rows = packed_df.collect()
    check_packing(packed_rows, rows, 128)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert row.offset in sequence.offsets and sequence.ids[
            4 * row.offset :
        ].startswith(row.ids)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), vocabulary(WORD_BPE))
    assert read_token_store(spark, str(tmp_path)).count() == 0
    assert (
        pack_documents(tokenize(documents(spark, []), vocabulary(BYTE_BPE)), 16).count()
        == 0
    )
