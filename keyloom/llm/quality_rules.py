"""Filter texts using two count-based heuristics and logistic regression on hashed n-grams.

The features are word unigrams and bigrams and character trigrams and 4-grams, with case and symbols
preserved. Each value is the square root of the n-gram's relative frequency within its family, so features
reflect diversity rather than length. The margin is calibrated to a probability on held-out labels, then
compared with fixed thresholds.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import (
    combine_hashes,
    ranges_to_mask,
    frequencies,
    expand_ranges,
    run_bounds,
    segment_sum,
    window_hashes,
)
from keyloom.llm.frames import chunks, with_computed_columns
from keyloom.llm.training import (
    PlattCalibrator,
    bounded_sample,
    fit_platt,
    sample_texts,
    sigmoid,
    filter_valid_labels,
)
from keyloom.llm.words import (
    Words,
    code_points,
    is_one_of,
    split_words,
    is_code_point_start,
    to_bytes,
)

# Heuristic thresholds: minimum word count and maximum percentage of words in repeated windows.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_FEATURE_BITS = 18
_WORD_NGRAMS, _CHARACTER_NGRAMS = (1, 2), (3, 4)
_NUM_NGRAM_FAMILIES = len(_WORD_NGRAMS) + len(_CHARACTER_NGRAMS)
# Knuth's multiplier for 32-bit multiplicative hashing.
_HASH_MULTIPLIER = 2654435761
_BATCH_BYTES, _LEARNING_RATE = 1 << 15, 4.0
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


class NgramClassifier(NamedTuple):
    weights: np.ndarray
    bias: float
    calibration: PlattCalibrator

    def margins(self, texts: pa.Array, words: Words) -> np.ndarray:
        feature_matrices = _extract_ngram_features(texts, words)
        return self.bias + sum(
            segment_sum(self.weights[indices] * values, offsets)
            for indices, values, offsets in feature_matrices
        )


def fit_ngram_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 12 << 20,
    epochs: int = 8,
) -> NgramClassifier:
    """Fit a classifier on `docs` (doc_id, text) and `labels` (doc_id, label), where 1 means high quality.

    Training samples whole texts, up to `max_documents` and `max_bytes`, and holds out 20% for calibration.
    Null labels and IDs are ignored, duplicate labels count once, and a document with conflicting labels
    contributes to both classes. With no labels, every text gets a probability near 1.
    """
    texts, targets = sample_texts(
        docs, bounded_sample(filter_valid_labels(labels), max_documents), [], max_bytes
    )
    targets = targets.to_numpy()
    weights = np.zeros(_NUM_NGRAM_FAMILIES << _FEATURE_BITS, np.float32)
    if not len(texts):
        return NgramClassifier(weights, 10.0, PlattCalibrator(1.0, 0.0))
    num_held_out = len(texts) // 5
    model = NgramClassifier(
        weights,
        _train(weights, texts[num_held_out:], targets[num_held_out:], epochs),
        PlattCalibrator(1.0, 0.0),
    )
    margins = [
        model.margins(texts[chunk], split_words(texts[chunk]))
        for chunk in chunks(texts[:num_held_out])
    ]
    return model._replace(
        calibration=fit_platt(np.concatenate([[], *margins]), targets[:num_held_out])
    )


def apply_quality_rules(
    docs: DataFrame,
    model: NgramClassifier,
    keep_threshold: float = 0.5,
    high_threshold: float = 0.9,
) -> DataFrame:
    """Add counts, a quality probability and a filter decision for each row's `text`.

    - `n_words` and `word_chars`: the number of words, split on ASCII whitespace, and their total code points.
    - `n_symbols`: the number of characters that are in `SYMBOLS`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words in five-word windows that occur more than once in the text.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `probability` and `tier`: the probability of high quality, and its bucket (high, medium or low).
    - `kept`: whether `base_failed` is false and the probability is at least `keep_threshold`.

    Null or empty text has zero counts and therefore fails. Rows are evaluated independently, including duplicates.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias, calibration = model.bias, model.calibration

    def score_batch(texts):
        words = split_words(texts)
        classifier = NgramClassifier(broadcast_weights.value, bias, calibration)
        return *_compute_rule_counts(texts, words), calibration(
            classifier.margins(texts, words).astype(float)
        )

    n_words = F.col("n_words")
    probability = F.col("probability")
    fails_heuristics = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_computed_columns(
        docs, score_batch, f"{_COUNTS_SCHEMA}, probability double"
    ).withColumns(
        {
            "base_failed": fails_heuristics,
            "tier": F.when(probability >= high_threshold, "high")
            .when(probability >= keep_threshold, "medium")
            .otherwise("low"),
            "kept": ~fails_heuristics & (probability >= keep_threshold),
        }
    )


def _compute_rule_counts(texts: pa.Array, words: Words) -> tuple[np.ndarray, ...]:
    data, offsets = to_bytes(texts)
    word_chars = segment_sum(words.ends - words.starts, words.bounds) - segment_sum(
        ~is_code_point_start(data), offsets
    )

    lines = split_words(texts, b"\n")
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate = np.ones(len(has_word), bool)
    is_duplicate[
        np.unique(combine_hashes(lines.hashes(), lines.owners()), return_index=True)[1]
    ] = False
    n_dup_lines = segment_sum(has_word & is_duplicate, lines.bounds)

    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    window_keys = combine_hashes(
        window_hashes(words.hashes(), REPEAT_WINDOW), words.owners()
    )[starts]
    starts = starts[frequencies(window_keys) > 1]
    n_repeat_words = segment_sum(
        ranges_to_mask(starts, starts + REPEAT_WINDOW, len(words.starts)), words.bounds
    )
    return (
        words.counts(),
        word_chars,
        segment_sum(is_one_of(data, SYMBOLS), offsets),
        n_dup_lines,
        n_repeat_words,
    )


def _extract_ngram_features(
    texts: pa.Array, words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a CSR matrix (feature indices, values, row offsets) per n-gram family, with one row per text."""
    word_codes = (words.hashes().astype(np.uint32), words.bounds)
    families = [(word_codes, _WORD_NGRAMS), (code_points(texts), _CHARACTER_NGRAMS)]
    feature_offset = 0
    for (codes, offsets), ngram_sizes in families:
        # Pack the document and feature indices into one 32-bit key, so a single sort counts features for all texts.
        doc_keys = np.arange(len(offsets), dtype=np.uint32) << _FEATURE_BITS
        key_prefixes = np.repeat(doc_keys[:-1], np.diff(offsets))
        hashes = np.zeros_like(codes)
        for n in range(1, max(ngram_sizes) + 1):
            hashes = ((hashes ^ (hashes >> 15)) + np.roll(codes, 1 - n)) * np.uint32(
                _HASH_MULTIPLIER
            )
            if n in ngram_sizes:
                keys = key_prefixes | (hashes >> (32 - _FEATURE_BITS))
                num_incomplete = np.minimum(np.diff(offsets), n - 1)
                keys[expand_ranges(offsets[1:] - num_incomplete, num_incomplete)] = (
                    doc_keys[-1]
                )
                keys.sort()
                run_offsets = run_bounds(keys[: len(keys) - num_incomplete.sum()])
                keys = keys[run_offsets[:-1]]
                row_offsets = np.searchsorted(keys, doc_keys)
                relative_frequencies = np.diff(run_offsets) / np.repeat(
                    np.diff(offsets) - num_incomplete, np.diff(row_offsets)
                )
                yield feature_offset + (keys & ((1 << _FEATURE_BITS) - 1)), np.sqrt(
                    relative_frequencies, dtype=np.float32
                ), row_offsets
                feature_offset += 1 << _FEATURE_BITS


def _train(
    weights: np.ndarray, texts: pa.Array, targets: np.ndarray, epochs: int
) -> float:
    """Fit the weights in place by stochastic gradient descent on the log loss, and return the bias."""
    batches = [
        (
            list(_extract_ngram_features(texts[chunk], split_words(texts[chunk]))),
            targets[chunk],
        )
        for chunk in chunks(texts, _BATCH_BYTES)
    ]
    bias, rng = 0.0, np.random.default_rng(0)
    # Run extra epochs on small samples so they still get enough gradient steps.
    schedule = rng.permutation(
        np.arange(max(epochs * len(batches), 1000)) % len(batches)
    )
    for step, batch_index in enumerate(schedule):
        feature_matrices, batch_targets = batches[batch_index]
        margins = bias + sum(
            segment_sum(weights[indices] * values, offsets)
            for indices, values, offsets in feature_matrices
        )
        step_size = _LEARNING_RATE * (1 - step / len(schedule)) / len(batch_targets)
        scaled_residuals = (step_size * (batch_targets - sigmoid(margins))).astype(
            np.float32
        )
        for indices, values, offsets in feature_matrices:
            np.add.at(
                weights, indices, values * np.repeat(scaled_residuals, np.diff(offsets))
            )
        bias += float(scaled_residuals.sum())
    return bias
