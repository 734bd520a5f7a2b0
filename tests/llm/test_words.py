from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from marketflow.llm import corpus
from marketflow.llm.arrays import RaggedArray, slice_by_size
from marketflow.llm.words import NOT_SPACE, WordSpans

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "b", "É", "😀", " ", "\n", "\x0b", "\x00", "abcdefgh", "z" * 31]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    words = WordSpans.of(
        RaggedArray.of_bytes(pa.array(["cut off", *texts], pa.string())[1:]), NOT_SPACE
    )
    assert words.spelled(words.offsets[:-1], words.counts).to_pylist() == list(
        map(split, texts)
    )


@given(TEXTS)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts):
    words = WordSpans.of(RaggedArray.of_bytes(pa.array(texts, pa.string())), NOT_SPACE)
    pairs = set()
    for width in (1, 2, 5):
        for doc_words, hashes in zip(
            map(split, texts), words.shingles(width), strict=True
        ):
            shingles = [
                tuple(doc_words[i : i + width])
                for i in range(max(len(doc_words) - width + 1, bool(doc_words)))
            ]
            pairs |= set(zip(shingles, hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_slices_respect_size_limit_unless_single_row_exceeds_it():
    slices = slice_by_size(np.array([4, 4, 20, 1, 9, 3]), 10)
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_long_texts_use_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    ids_df = spark.newSession().range(0, 300, 1, 1)
    documents_df = corpus.select_texts(
        ids_df.selectExpr("id AS doc_id", "repeat('x', 100000) AS text")
    )
    assert (
        max(
            size
            for (size,) in documents_df.mapInArrow(
                get_batch_sizes, "bytes long"
            ).collect()
        )
        < 5_000_000
    )
