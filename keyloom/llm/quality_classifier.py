"""Score text quality using kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the fit to a
fixed-size linear problem: each partition computes partial sums of the normal equations, and only the
aggregated matrix is collected. Training therefore uses every label, regardless of dataset size. Isotonic
regression on a 20% holdout calibrates the ridge score to a probability.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import (
    combine_hashes,
    frequencies,
    from_list_array,
    segment_sum,
    to_list_array,
    window_hashes,
)
from keyloom.llm.frames import (
    fits_broadcast,
    checkpoint_and_count,
    with_computed_columns,
)
from keyloom.llm.training import IsotonicCalibrator, fit_isotonic, filter_valid_labels
from keyloom.llm.words import is_one_of, split_words, is_code_point_start, to_bytes

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_longest_word",
    "letter_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
    "lines_per_word",
    "capitalised_words",
    "unlettered_words",
    "distinct_words",
    "word_concentration",
    "repeated_trigrams",
)

# Floor on the standard deviation, so standardisation does not amplify small differences in low-variance statistics.
_MIN_SCALE = 0.1
_ROWS_PER_PARTITION = 250_000
_CALIBRATION_BINS = 200


class KernelRidge(NamedTuple):
    """A model that predicts `features(statistics) @ weights`. Standardisation is built into the frequencies and phases."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return each row's random Fourier features, followed by a constant 1 for the intercept."""
        fourier_features = math.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack([fourier_features, np.ones(len(statistics))])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights


class QualityClassifier(NamedTuple):
    ridge: KernelRidge
    calibration: IsotonicCalibrator


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    num_components: int = 256,
    bandwidth: float = 1.5,
    l2_penalty: float = 0.1,
) -> QualityClassifier:
    """Fit a classifier on `docs` (doc_id, text) and all `labels` (doc_id, label), where 1 means high quality.

    The kernel length scale is `bandwidth` times a document's typical distance from the mean, and `l2_penalty`
    is the regularisation strength. Null labels and IDs are ignored, and multiple labels for a document are
    averaged. With no labels, nothing supports rejection, so every text with at least one word scores 1.
    """
    examples, num_examples = checkpoint_and_count(
        _compute_labelled_statistics(docs, labels)
    )
    examples = examples.coalesce(math.ceil(max(num_examples, 1) / _ROWS_PER_PARTITION))
    statistic_cols = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    moments = examples.agg(
        F.array(*map(F.avg, statistic_cols)),
        F.array(*map(F.stddev_pop, statistic_cols)),
    ).first()
    means, stddevs = np.nan_to_num(np.array(moments, float))

    rng = np.random.default_rng(0)
    scales = bandwidth * math.sqrt(len(STATISTICS)) * np.maximum(stddevs, _MIN_SCALE)
    projection = rng.normal(size=(len(STATISTICS), num_components)) / scales[:, None]
    ridge = KernelRidge(
        projection, rng.uniform(0, 2 * np.pi, num_components) - means @ projection
    )
    if not num_examples:
        return QualityClassifier(
            ridge._replace(weights=np.zeros(num_components + 1)),
            IsotonicCalibrator(np.zeros(1), np.ones(1)),
        )

    is_held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    # Each split needs both classes. If there are too few labels for that, train and calibrate on all examples.
    can_split = (
        examples.select(is_held_out, F.col("label") > 0.5).distinct().count() == 4
    )
    train_df, calibration_df = (
        (examples.filter(~is_held_out), examples.filter(is_held_out))
        if can_split
        else (examples,) * 2
    )
    ridge = ridge._replace(weights=_solve_normal_equations(train_df, ridge, l2_penalty))
    return QualityClassifier(ridge, _calibrate(calibration_df, ridge))


def score_quality(
    docs: DataFrame, model: QualityClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the probability that `text` is high quality, and `predicted`: 1 if `score >= threshold`, else 0.

    Text that is null or has no words scores 0. Rows are scored independently, including duplicates.
    """

    def score_batch(texts):
        statistics = compute_document_statistics(texts)
        return [
            model.calibration(model.ridge(statistics))
            * (statistics[:, STATISTICS.index("log_words")] > 0)
        ]

    return with_computed_columns(docs, score_batch, "score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. All statistics are language- and script-agnostic."""
    (data, offsets), words = to_bytes(texts), split_words(texts)
    word_counts = words.counts()
    doc_indices = words.owners()
    hashes = words.hashes()
    is_letter, is_upper = _get_letter_masks(data)
    letter_counts, digit_counts, punctuation_counts = (
        segment_sum(mask, offsets)
        for mask in (is_letter, data - 48 < 10, is_one_of(data, b".,;:?"))
    )
    char_counts = segment_sum(words.ends - words.starts, words.bounds) - segment_sum(
        ~is_code_point_start(data), offsets
    )
    max_word_lengths = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_lengths, doc_indices, words.ends - words.starts)

    def safe_divide(numerator, denominator):
        return numerator / np.maximum(denominator, 1)

    def average_over_words(values):
        return safe_divide(segment_sum(values, words.bounds), word_counts)

    word_frequencies = frequencies(combine_hashes(hashes, doc_indices))
    trigram_frequencies = frequencies(
        combine_hashes(
            combine_hashes(window_hashes(hashes, 3), doc_indices),
            np.minimum(words.remaining(), 3),
        )
    )
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(safe_divide(char_counts, word_counts)),
            np.log1p(max_word_lengths),
            safe_divide(letter_counts, char_counts),
            safe_divide(segment_sum(is_upper, offsets), letter_counts),
            safe_divide(digit_counts, char_counts),
            safe_divide(
                char_counts - letter_counts - digit_counts - punctuation_counts,
                char_counts,
            ),
            np.log1p(safe_divide(punctuation_counts, word_counts)),
            np.log1p(safe_divide(segment_sum(data == ord("\n"), offsets), word_counts)),
            average_over_words(is_upper[words.starts]),
            average_over_words(~is_letter[words.starts] & ~is_letter[words.ends - 1]),
            average_over_words(1 / word_frequencies),
            safe_divide(average_over_words(word_frequencies - 1), word_counts - 1),
            average_over_words(trigram_frequencies > 1),
        ]
    )


def _get_letter_masks(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the UTF-8 bytes that start a letter and of those that start an uppercase letter."""
    is_letter = (data | 32) - 97 < 26
    is_upper = data - 65 < 26
    non_ascii_chars = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<U1"
    )
    lead_byte_indices = np.flatnonzero(data >= 0xC0)
    is_letter[lead_byte_indices], is_upper[lead_byte_indices] = np.strings.isalpha(
        non_ascii_chars
    ), np.strings.isupper(non_ascii_chars)
    return is_letter, is_upper & is_letter


def _compute_labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (doc_id, statistics, label) rows without shuffling text.

    Small label sets are broadcast. Otherwise, statistics are computed before the join.
    """

    def compute_batch_statistics(texts):
        return [
            to_list_array(
                compute_document_statistics(texts).ravel(),
                len(STATISTICS) * np.arange(len(texts) + 1),
            )
        ]

    def with_statistics(df):
        return with_computed_columns(
            df, compute_batch_statistics, "statistics array<double>"
        ).drop("text")

    targets, num_targets = checkpoint_and_count(
        filter_valid_labels(labels).groupBy("doc_id").agg(F.avg("label").alias("label"))
    )
    texts = docs.select("doc_id", "text")
    if fits_broadcast(targets, num_targets):
        return with_statistics(texts.join(F.broadcast(targets), "doc_id"))
    return with_statistics(texts).join(targets, "doc_id")


def _to_statistics_matrix(column: pa.Array) -> np.ndarray:
    return from_list_array(column)[0].reshape(-1, len(STATISTICS))


def _solve_normal_equations(
    examples: DataFrame, ridge: KernelRidge, l2_penalty: float
) -> np.ndarray:
    num_features = len(ridge.phases) + 1

    def aggregate_partition(batches):
        # Augmented matrix: the Gram matrix X^T X, with X^T y as the last column.
        augmented = np.zeros((num_features, num_features + 1))
        for batch in batches:
            features = ridge.features(_to_statistics_matrix(batch["statistics"]))
            augmented += features.T @ np.column_stack(
                [features, batch["label"].to_numpy()]
            )
        yield pa.record_batch(
            {"entry": np.arange(augmented.size), "value": augmented.ravel()}
        )

    partial_sums = examples.mapInArrow(aggregate_partition, "entry long, value double")
    totals = (
        partial_sums.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    augmented = totals["value"].to_numpy().reshape(num_features, num_features + 1)
    penalties = np.append(np.full(num_features - 1, l2_penalty), 0)
    return np.linalg.solve(augmented[:, :-1] + np.diag(penalties), augmented[:, -1])


def _calibrate(examples: DataFrame, ridge: KernelRidge) -> IsotonicCalibrator:
    @F.arrow_udf("double")
    def binned_score(statistics: pa.Array) -> pa.Array:
        return pa.array(
            np.round(
                ridge(_to_statistics_matrix(statistics)).clip(0, 1) * _CALIBRATION_BINS
            )
            / _CALIBRATION_BINS
        )

    histogram = examples.groupBy(binned_score("statistics")).agg(
        F.sum("label"), F.count("*")
    )
    return fit_isotonic(*np.array(sorted(histogram.collect()), float).T)
