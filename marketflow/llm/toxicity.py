"""Score texts for toxicity with gradient-boosted trees over a few dense features.

Abusive words vary by language and community, so the model supplements a short built-in list with a
lexicon of words and stems learned from the labels. Training features use out-of-fold lexicons, so the
trees learn how a lexicon behaves on unseen text. One fold is held out from tree training to calibrate
the output with isotonic regression. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from marketflow.llm.arrays import RaggedArray, chunk_text_batches, slice_texts
from marketflow.llm.corpus import (
    NUM_FOLDS,
    broadcast_if_small,
    text_or_empty,
    sample_training_examples,
    use_small_batches,
)
from marketflow.llm.words import WordSpans, byte_class, in_class
from marketflow.operators.rows import top_n_per_group
from marketflow.session import materialize

# Common English insults, so that even a few labels give a usable model.
INSULTS = (
    "asshole bastard bitch clown creep disgusting dumb fool freak idiot idiots imbecile jerk loser "
    "losers moron morons pathetic scum stupid trash ugly worthless"
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre tú usted"
NEARBY_WORDS = 5
STEM_LENGTHS_BYTES = (4, 5)
# Maximum number of terms each toxic example contributes to the lexicon.
TOP_TERMS_PER_DOCUMENT = 3
# Lexicon weight thresholds for low-, medium- and high-confidence toxic words.
WEIGHT_TIERS = (0.5, 0.65, 0.8)
MIN_LEAF_EXAMPLES = 10

_LETTER = byte_class(rb"[a-z\x80-\xFF]")
_LEET_CHARS = byte_class(rb"[013457@$*]")
_LEET_TRANSLATION = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)
_CAPITAL = byte_class(rb"[A-Z]")
_EMPHASIS = byte_class(rb"[!?]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
# Lead byte and length of the UTF-8 sequences for quotation marks, dashes and other symbols.
_MULTIBYTE_SYMBOLS = ((0xC2, 2), (0xE2, 3))


@dataclass(frozen=True)
class Lexicon:
    """Word and stem hashes, each weighted by a conservative estimate of the toxicity rate of its documents."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Return the weight of each term, or 0 if it is not in the lexicon."""
        indices = pc.index_in(
            pa.array(hashes.view(np.int64)), pa.array(self.terms)
        ).fill_null(-1)
        return np.append(self.weights, 0.0)[indices.to_numpy()]


def _normalize_words(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Return lowercased words with leetspeak such as "1d1ot" decoded, and the obfuscated letter count per text."""
    lowercased = RaggedArray.of_bytes(pc.utf8_lower(texts))
    data = lowercased.values.copy()
    for lead_byte, length in _MULTIBYTE_SYMBOLS:
        data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = ord(" ")
    raw = data.tobytes()
    continues_word = np.append(in_class(raw, _LETTER), False)
    continues_word[lowercased.offsets] = False
    is_obfuscated = in_class(raw, _LEET_CHARS) & continues_word[1:]
    data[is_obfuscated] = _LEET_TRANSLATION[data[is_obfuscated]]
    return (
        WordSpans.of(RaggedArray(data, lowercased.offsets), _LETTER),
        lowercased.where(is_obfuscated).sizes,
    )


def _hash_terms(words: WordSpans) -> list[np.ndarray]:
    """Hash words and their stems. The hashes differ even when the stem is the whole word."""
    return [words.hashes(), *(~words.hashes(length) for length in STEM_LENGTHS_BYTES)]


def extract_toxicity_features(
    texts: pa.Array, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute dense features for valid UTF-8 texts, keyed by feature name."""
    words, n_obfuscated = _normalize_words(texts)
    hashes, *stem_hashes = _hash_terms(words)
    text_indices = words.per_text(hashes).owners()
    n_words = np.maximum(words.counts, 1)

    def match_word_list(word_list: str) -> np.ndarray:
        return np.isin(hashes, _normalize_words(pa.array([word_list]))[0].hashes())

    def count_per_text(selection: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[selection], minlength=len(texts))

    is_insult = match_word_list(INSULTS)
    is_pronoun = match_word_list(SECOND_PERSON)
    word_weights = np.maximum(lexicon.weigh(hashes), is_insult)
    weights = np.max([word_weights, *map(lexicon.weigh, stem_hashes)], axis=0)
    hits = np.flatnonzero(weights)
    features = {
        "log_words": np.log(n_words),
        "insult_density": count_per_text(is_insult) / n_words,
    }
    for tier in WEIGHT_TIERS:
        tier_hits = hits[weights[hits] >= tier]
        _, unique_indices = np.unique(
            hashes[tier_hits] + text_indices[tier_hits].view(np.uint64),
            return_index=True,
        )
        features[f"density_{tier}"] = count_per_text(tier_hits) / n_words
        features[f"distinct_{tier}"] = count_per_text(tier_hits[unique_indices])
        features[f"whole_word_density_{tier}"] = (
            count_per_text(tier_hits[word_weights[tier_hits] >= tier]) / n_words
        )
    features["top_weight"] = np.zeros(len(texts))
    np.maximum.at(features["top_weight"], text_indices[hits], weights[hits])

    pronoun_indices = np.flatnonzero(is_pronoun)
    window_start = np.maximum(hits - NEARBY_WORDS, words.offsets[text_indices[hits]])
    window_end = np.minimum(
        hits + NEARBY_WORDS + 1, words.offsets[text_indices[hits] + 1]
    )
    targeted_hits = hits[
        np.searchsorted(pronoun_indices, window_end)
        > np.searchsorted(pronoun_indices, window_start)
    ]
    features["second_person_density"] = count_per_text(pronoun_indices) / n_words
    features["second_person_proximity"] = count_per_text(targeted_hits) / np.maximum(
        count_per_text(hits), 1
    )
    features["obfuscation_rate"] = n_obfuscated / n_words

    text_bytes = RaggedArray.of_bytes(texts)
    raw = text_bytes.values.tobytes()
    n_bytes = np.maximum(text_bytes.sizes, 1)
    for name, char_class in {
        "capital": _CAPITAL,
        "emphasis": _EMPHASIS,
        "punctuation": _PUNCTUATION,
    }.items():
        features[f"{name}_rate"] = (
            text_bytes.where(in_class(raw, char_class)).sizes / n_bytes
        )
    return features


def _build_feature_arrays(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    matrix = np.column_stack(list(extract_toxicity_features(texts, lexicon).values()))
    return RaggedArray.of_sizes(
        matrix.ravel(), np.full(len(texts), matrix.shape[1])
    ).to_lists()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If training lacked either class, it has no trees and always predicts ``prior``."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that it is toxic based on its full text.

        Null texts are scored as empty strings. Identical texts get the same score regardless of id, and
        duplicate rows are preserved. Empty input returns no rows. Other columns are ignored.
        """
        return self._scored(documents, col("doc_id")).withColumnRenamed(
            "carried", "doc_id"
        )

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows whose ``score`` is below ``threshold``, preserving all columns."""
        scored_df = self._scored(documents, struct("*"))
        return scored_df.where(col("score") < threshold).select("carried.*")

    def _scored(self, documents: DataFrame, passthrough_col: Column) -> DataFrame:
        if self.trees is None:
            return documents.select(
                passthrough_col.alias("carried"), lit(self.prior).alias("score")
            )
        lexicon = self.lexicon
        use_small_batches(documents.sparkSession)

        @arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _build_feature_arrays(texts[rows], lexicon)
                    for rows in slice_texts(texts)
                ]
            )

        vectors = array_to_vector(extract_features(text_or_empty("text")))
        features_df = documents.select(
            passthrough_col.alias("carried"), vectors.alias("features")
        )
        return self.calibration.transform(
            _predict_raw_scores(self.trees, features_df)
        ).select("carried", "score")


def _predict_raw_scores(
    gbt_model: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    n_trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model to ``labels.toxic`` on at most ``max_examples`` labelled documents.

    Null labels, conflicting labels and labels with no matching document are excluded.
    """
    spark = documents.sparkSession
    fold_col = pmod(xxhash64("text"), lit(NUM_FOLDS)).cast("int")
    examples = sample_training_examples(
        documents, labels, "toxic", max_examples
    ).withColumn("fold", fold_col)
    train_class_counts = [
        count_if((col("fold") > 0) & (col("label") == label)) for label in (0, 1)
    ]
    prior, minority_count = examples.agg(
        avg("label"), least(*train_class_counts)
    ).first()
    if not minority_count:
        return ToxicityModel(prior or 0.0)

    *out_of_fold_lexicons, lexicon = _fit_lexicons(examples)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, out_of_fold_lexicon in enumerate(out_of_fold_lexicons):
                for chunk in chunk_text_batches(
                    [batch.filter(pc.equal(batch["fold"], fold))]
                ):
                    features = _build_feature_arrays(chunk["text"], out_of_fold_lexicon)
                    yield chunk.drop_columns("text").append_column("features", features)

    # GBT samples split candidates per partition, so use a single sorted partition for reproducibility.
    materialized_df = materialize(
        examples.mapInArrow(
            extract_features, "label int, fold int, features array<double>"
        )
    )
    features_df = materialized_df.coalesce(1).sortWithinPartitions("features", "label")
    features_df = features_df.withColumn("features", array_to_vector("features"))
    min_leaf_size = min(MIN_LEAF_EXAMPLES, minority_count // 3 + 1)
    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=depth,
        minInstancesPerNode=min_leaf_size,
        maxBins=256,
        seed=1,
    )
    gbt_model = classifier.fit(features_df.where("fold > 0"))

    # Add endpoints (0, 0) and (1, 1) so the curve increases even if the calibration fold lacks a class.
    endpoints_df = spark.range(0, 2, 1, 1).select(
        col("id").cast("double").alias("raw"), col("id").alias("label")
    )
    holdout_df = (
        _predict_raw_scores(gbt_model, features_df.where("fold = 0"))
        .select("raw", "label")
        .union(endpoints_df)
    )
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        holdout_df
    )
    return ToxicityModel(prior, lexicon, gbt_model, calibration)


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by one fitted on all folds.

    Every rare word in a heavily duplicated toxic text looks toxic, so a term is included only if it is
    among the highest-weighted terms of some toxic example. This also bounds the lexicon size by the
    number of examples.
    """

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words, _ = _normalize_words(chunk["text"])
            terms = np.column_stack(_hash_terms(words))
            distinct_terms = RaggedArray(
                terms.ravel(), terms.shape[1] * words.offsets
            ).distinct()
            yield chunk.drop_columns("text").append_column(
                "terms", distinct_terms.to_lists()
            )

    def replicate_per_lexicon(df: DataFrame) -> DataFrame:
        return df.withColumn("without", explode(lit(list(range(NUM_FOLDS + 1))))).where(
            "fold != without"
        )

    hashed_df = examples.withColumn("example", xxhash64("text"))
    terms_df = hashed_df.mapInArrow(
        extract_terms, "label int, fold int, example long, terms array<long>"
    )
    occurrences_df = terms_df.select(
        "label", "fold", "example", explode("terms").alias("term")
    )
    counts_df = occurrences_df.groupBy("term", "fold").agg(
        F.sum("label").alias("toxic"), count("*").alias("total")
    )
    weight = _wilson_lower_bound(F.sum("toxic"), F.sum("total")).alias("weight")
    weights_df = replicate_per_lexicon(counts_df).groupBy("term", "without").agg(weight)
    candidates_df = broadcast_if_small(
        weights_df.where(col("weight") >= WEIGHT_TIERS[0])
    )

    matches_df = replicate_per_lexicon(occurrences_df.where("label = 1")).join(
        candidates_df, ["term", "without"]
    )
    top_terms_df = top_n_per_group(
        matches_df,
        ["without", "example"],
        [desc("weight"), "term"],
        TOP_TERMS_PER_DOCUMENT,
    )
    entries = top_terms_df.select("without", "term", "weight").distinct().toArrow()
    held_out_fold, terms, weights = (column.to_numpy() for column in entries.columns)
    return [
        Lexicon(terms[held_out_fold == fold], weights[held_out_fold == fold])
        for fold in range(NUM_FOLDS + 1)
    ]


def _wilson_lower_bound(positives: Column, total: Column) -> Column:
    """Return the lower bound of the one-sided 95% Wilson score interval for a proportion."""
    z = 1.645
    return (
        positives
        + z**2 / 2
        - z * sqrt(positives * (total - positives) / total + z**2 / 4)
    ) / (total + z**2)
