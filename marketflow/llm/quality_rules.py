"""Quality rules with statistically calibrated cutoffs, using only built-in Spark functions.

Implements Learn then Test (Angelopoulos et al., 2021). Each combination of candidate cutoffs has the
null hypothesis that its false rejection rate in a stratum exceeds the allowed rate. It is tested on a
labelled holdout set with an exact binomial test, at a significance level divided by the number of
combinations and strata (Bonferroni correction). A combination is certified if its null hypothesis is
rejected. All certifications hold simultaneously at the stated confidence, so each stratum can select
its best certified combination.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    desc,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    log,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketflow.functions.columns import let
from marketflow.llm.corpus import (
    get_valid_labels,
    text_or_empty,
    drop_conflicting_labels,
)
from marketflow.llm.expressions import count_matching_chars
from marketflow.operators.rows import top_n_per_group
from marketflow.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Rejects a document if the ratio of two quality metrics exceeds a cutoff chosen from ``candidates``."""

    name: str
    part: str
    whole: str
    candidates: tuple[float, ...]

    def ratio(self) -> Column:
        return col(self.part) / greatest(self.whole, lit(1))

    def choices(self) -> Column:
        """Return the candidate cutoffs plus infinity, which disables the rule."""
        return lit([*map(float, self.candidates), math.inf])


RULES = (
    Rule("symbols_per_word", "n_symbols", "n_words", (0.03, 0.1, 0.3, 1.0)),
    Rule("repeated_word_share", "n_repeat_words", "n_words", (0.2, 0.3, 0.4)),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", (0.2, 0.4, 0.6)),
    Rule("capital_share", "n_capitals", "word_chars", (0.15, 0.3, 0.6)),
    Rule("mean_word_length", "word_chars", "n_words", (8, 10, 15)),
)


@dataclass(frozen=True)
class FalseRejectionBound:
    """Upper bound on the fraction of good documents rejected, holding jointly for all strata at ``confidence``."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "the share must lie between 0 and 1, and the confidence from 0.5 up to 1"
            )


def compute_quality_metrics(documents: DataFrame, stratum: str) -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, ``text_hash``, full-text counts and ``base_failed`` flag.

    A document fails the base rules if it has fewer than 50 words, or over half are in repeated trigrams.
    """
    text, words = col("text"), col("words")
    texts = documents.select(
        "doc_id",
        text_or_empty(stratum).alias("stratum"),
        text_or_empty("text").alias("text"),
    )
    tokenized = texts.withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matching_chars(text, _SYMBOL_PATTERN),
        "n_capitals": count_matching_chars(text, r"\p{Lu}"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(words),
    }
    metrics = tokenized.select(
        "doc_id",
        "stratum",
        xxhash64(text).alias("text_hash"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes duplicates adjacent."""

    def build_trigram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_repeated_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["phrase"].isin(
                get(trigrams, index - 1)["phrase"], get(trigrams, index + 1)["phrase"]
            )

        starts = F.filter(trigrams, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
        )
        return size(array_distinct(flatten(positions)))

    trigrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_trigram)
    return when(
        size(words) > REPEAT_WINDOW, let(sort_array(trigrams), count_repeated_words)
    ).otherwise(0)


def select_cutoffs(
    holdout: DataFrame,
    rules: Sequence[Rule] = RULES,
    bound: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Return each stratum's cutoffs, one column per rule, with their holdout counts and p-value.

    ``holdout`` has the columns of ``compute_quality_metrics`` plus ``label`` (1 for good documents).
    The certified combination with the fewest holdout errors is selected, breaking ties by fewer false
    rejections and then by higher cutoffs. Strata with too few good documents to certify any
    combination are omitted.
    """
    rule_names = [rule.name for rule in rules]

    def get_passing_cutoffs(rule: Rule) -> Column:
        return F.filter(rule.choices(), lambda cutoff: rule.ratio() <= cutoff).alias(
            rule.name
        )

    # Pre-aggregate documents that pass the same cutoffs to keep the downstream data small.
    label_counts = F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad")
    passing_cutoffs = holdout.select(
        "stratum", "label", *map(get_passing_cutoffs, rules)
    )
    group_counts = materialize(
        passing_cutoffs.groupBy("stratum", *rule_names).agg(*label_counts)
    )
    strata = group_counts.groupBy("stratum").agg(
        F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad")
    )
    n_hypotheses = max(strata.count(), 1) * math.prod(
        len(rule.candidates) + 1 for rule in rules
    )

    for name in rule_names:
        group_counts = group_counts.withColumn(name, explode(name))
    passing = group_counts.groupBy("stratum", *rule_names).agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")
    )
    rejection_counts = passing.join(strata, "stratum").select(
        "stratum",
        *rule_names,
        "n_good",
        "n_bad",
        (col("n_good") - col("good")).alias("good_rejected"),
        (col("n_bad") - col("bad")).alias("bad_rejected"),
    )
    p_values = binomial_tail_probabilities(strata, bound.max_false_rejection)
    test_results = rejection_counts.join(p_values, ["stratum", "good_rejected"])
    certified = test_results.where(
        col("p_value") <= (1 - bound.confidence) / n_hypotheses
    )
    order_by = [
        col("good_rejected") - col("bad_rejected"),
        "good_rejected",
        *map(desc, rule_names),
    ]
    return top_n_per_group(certified, ["stratum"], order_by, 1).drop("rank_no")


def binomial_tail_probabilities(strata: DataFrame, rate: float) -> DataFrame:
    """Compute the exact binomial CDF at ``good_rejected`` for ``n_good`` trials with probability ``rate``.

    Counts above the mean are omitted: their p-value exceeds 0.5, so they are never significant. Terms
    are computed from successive ratios in log space to avoid overflow.
    """
    n, k = col("n_good"), col("good_rejected")
    counts = strata.withColumn(
        "good_rejected", explode(sequence(lit(0), floor(n * rate)))
    )
    log_ratio = when(k == 0, n * math.log1p(-rate)).otherwise(
        log((n - k + 1) / k * rate / (1 - rate))
    )
    cumulative_window = (
        Window.partitionBy("stratum")
        .orderBy(k)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    terms = counts.withColumn("chance", exp(F.sum(log_ratio).over(cumulative_window)))
    return terms.select(
        "stratum",
        "good_rejected",
        F.sum("chance").over(cumulative_window).alias("p_value"),
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``broken_rules`` (the names of the rules a row fails) and the ``kept`` flag."""
    failed_rules = array_compact(
        array(*(when(rule.ratio() > col(rule.name), rule.name) for rule in rules))
    )
    with_cutoffs = metrics.join(materialize(cutoffs), "stratum", "left")
    return with_cutoffs.select(
        *metrics.columns,
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("broken_rules"),
    )


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    bound: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Compute quality metrics, calibrate cutoffs against ``labels.quality``, and apply them to all documents.

    The bound applies to documents that pass the base rules. Duplicate labelled texts count once, and
    null or conflicting labels are ignored. Strata without certified cutoffs use only the base rules.
    A null stratum is treated as an empty string. Null or empty texts have no words and fail. Every row
    is evaluated, including those with null or duplicate ids. Empty input returns no rows. Other
    columns are ignored.
    """
    metrics = materialize(compute_quality_metrics(documents, stratum))
    labelled = metrics.where(~col("base_failed")).join(
        get_valid_labels(labels, "quality"), "doc_id"
    )
    holdout = drop_conflicting_labels(
        labelled, *(name for name in metrics.columns if name != "doc_id")
    )
    return apply_cutoffs(metrics, select_cutoffs(holdout, rules, bound), rules).drop(
        "text_hash"
    )
