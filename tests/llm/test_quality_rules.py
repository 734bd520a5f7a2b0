from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import avg, col, when

from marketflow.llm.corpus import held_out, read_corpus
from marketflow.llm.quality_rules import (
    FalseRejectionBound,
    Rule,
    binomial_tail_probabilities,
    apply_quality_rules,
    compute_quality_metrics,
    select_cutoffs,
)
from marketflow.llm.queries import rule_verdicts
from tests.llm.support import (
    row_counts,
    documents,
    edge_case_documents,
    get_physical_plan,
    sample_rows,
    table,
)
from tests.support import dataset

LABELS_SCHEMA = "doc_id long, quality int"


def expected_base_metrics(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
        not failed,
    )


def binomial_tail(n: int, k: int, rate: Fraction) -> float:
    return float(
        sum(
            math.comb(n, count) * rate**count * (1 - rate) ** (n - count)
            for count in range(k + 1)
        )
    )


def test_metrics_match_python_reference_and_only_base_rules_apply_with_few_labels(
    spark,
):
    rows = [
        *sample_rows("documents", "doc_id", "text"),
        *edge_case_documents(),
        *(
            (-9, text)
            for text in ("a a a", "a a a a", "a b c\na b c\n \n \na b c \n<#>")
        ),
    ]
    input_df = documents(spark, rows).withColumn(
        "lang", when(col("doc_id") % 2 == 0, "en")
    )
    result_df = apply_quality_rules(
        input_df,
        table(spark, LABELS_SCHEMA, [(1, 1), (1, 0), (2, None), (None, 1), (-4, 1)]),
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    expected = Counter(
        (doc_id, *expected_base_metrics(text or "")) for doc_id, text in rows
    )
    assert (
        row_counts(result_df, "doc_id", *metric_columns, "base_failed", "kept")
        == expected
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_physical_plan(compute_quality_metrics(input_df, "lang")),
    )


def test_binomial_tails_are_exact_even_for_large_holdouts(spark):
    strata = table(
        spark,
        "name string, n_good long",
        [("a", 0), ("b", 59), ("c", 700), ("d", 1_000_000)],
    )
    tails = binomial_tail_probabilities(
        strata.selectExpr("n_good AS stratum", "n_good"), 0.05
    )
    for n, k, p_value in tails.where("stratum < 1000").collect():
        assert p_value == pytest.approx(binomial_tail(n, k, Fraction(1, 20)), rel=1e-9)
    assert tails.where("good_rejected = 50000").first().p_value == pytest.approx(
        0.5012, abs=1e-4
    )


def test_selects_best_cutoffs_within_false_rejection_bound_per_stratum(spark):
    rng = random.Random(3)
    rules = [
        Rule("x_rate", "x", "n", (0.1, 0.3, 0.5)),
        Rule("y_rate", "y", "n", (0.2, 0.6)),
    ]
    rows = [
        (
            stratum,
            label,
            *(round(rng.expovariate(1 / (scale if label else 60))) for _ in rules),
            100,
        )
        for stratum, size, scale in (
            ("tidy", 900, 2),
            ("noisy", 900, 12),
            ("tiny", 30, 2),
        )
        for label in rng.choices([0, 1], k=size)
    ]
    expected = Counter()
    for stratum in ("tidy", "noisy", "tiny"):
        stratum_rows, valid_candidates = [row for row in rows if row[0] == stratum], []
        for cutoffs in product(*((*rule.candidates, math.inf) for rule in rules)):
            rejected = Counter(
                label
                for _, label, x, y, n in stratum_rows
                if x / n > cutoffs[0] or y / n > cutoffs[1]
            )
            if binomial_tail(
                sum(row[1] for row in stratum_rows), rejected[1], Fraction(1, 10)
            ) <= 0.05 / (3 * 12):
                valid_candidates.append(
                    (rejected[0] - rejected[1], -rejected[1], *cutoffs)
                )
        if valid_candidates:
            expected[stratum, *max(valid_candidates)[2:]] += 1

    holdout = table(spark, "name string, good int, x long, y long, n long", rows)
    holdout = holdout.selectExpr("name AS stratum", "good AS label", "x", "y", "n")
    assert len({row[1:] for row in expected}) == 2
    selected = select_cutoffs(holdout, rules, FalseRejectionBound(0.1, 0.95))
    assert row_counts(selected, "stratum", "x_rate", "y_rate") == expected


def test_rejects_low_quality_and_keeps_high_quality_held_out_documents(spark):
    labels = read_corpus(spark, dataset("sf0.1"), "labels").where(held_out())
    result_df = (
        rule_verdicts(spark, dataset("sf0.1"))
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        result_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_quality_rules(
            documents(spark, []), table(spark, LABELS_SCHEMA, []), stratum="region"
        ).count()
        == 0
    )
