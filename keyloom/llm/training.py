"""Utilities for bounded sampling of labelled rows and for probability calibration."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.frames import stage, sanitize_text


def filter_valid_labels(labels_df: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Return the key and label of the rows with a non-null key and a `label` of 0 or 1."""
    label = F.col("label").cast("double")
    return labels_df.filter(F.col(key_col).isNotNull() & label.isin(0, 1)).select(
        key_col, label.alias("label")
    )


def hash_to_unit_interval(*columns: str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return F.xxhash64(*columns).bitwiseAND((1 << 53) - 1) / (1 << 53)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """At most `max_rows` distinct rows, drawn by their hash and so the same for any partitioning."""
    sample_key = hash_to_unit_interval(*df.columns)
    distinct_count = df.agg(F.approx_count_distinct(sample_key)).first()[0]
    # Pre-filter so that only about twice the sample size is shuffled, regardless of the input size.
    return (
        df.filter(sample_key * distinct_count <= 2 * max_rows + 100)
        .distinct()
        .orderBy(sample_key)
        .limit(max_rows)
    )


def sample_texts(
    docs_df: DataFrame, labels_df: DataFrame, extra_join_keys: list[str], max_bytes: int
) -> tuple[pa.Array, pa.Array]:
    """Collect the full texts and labels for a small `labels_df` (doc_id, label), up to `max_bytes` of text.

    Rows are joined on `doc_id` and `extra_join_keys`. If several texts share an id, the lexicographically
    smallest is used.
    """
    join_keys = ["doc_id", *extra_join_keys]
    joined_df = docs_df.select(*join_keys, sanitize_text()).join(
        F.broadcast(labels_df), join_keys
    )
    byte_length = F.octet_length("text")
    texts_df = stage(
        joined_df.filter(byte_length <= max_bytes)
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    hashed_df = texts_df.withColumn("draw", F.xxhash64("label", "doc_id"))
    sizes = (
        hashed_df.select("draw", byte_length.alias("size")).toArrow().sort_by("draw")
    )
    hashes_within_budget = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    sample = (
        hashed_df.filter(F.col("draw") <= max(hashes_within_budget.tolist(), default=0))
        .toArrow()
        .sort_by("draw")
    )
    return sample["text"].combine_chunks(), sample["label"].combine_chunks()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class PlattCalibrator(NamedTuple):
    """A logistic mapping from a margin to the probability of label 1."""

    slope: float
    intercept: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> PlattCalibrator:
    """Fit Platt scaling on held-out log-odds. If either class is missing, the log-odds are left unscaled."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    if not positives or not negatives:
        return PlattCalibrator(1.0, 0.0)
    # Label smoothing keeps the slope finite when the classes are perfectly separable.
    targets = np.where(
        labels > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design_matrix, weights = np.column_stack(
        [margins, np.ones(len(margins))]
    ), np.zeros(2)

    def log_loss(candidate):
        return (
            np.logaddexp(0, design_matrix @ candidate)
            - targets * (design_matrix @ candidate)
        ).sum()

    for _ in range(30):
        predicted = sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (predicted * (1 - predicted))
        ) @ design_matrix + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (predicted - targets))
        weights = min(
            (weights - step * 0.5**halvings for halvings in range(8)), key=log_loss
        )
    return PlattCalibrator(*weights.tolist())


class IsotonicCalibrator(NamedTuple):
    """A non-decreasing, piecewise linear mapping from a score to the probability of label 1."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> IsotonicCalibrator:
    """Fit isotonic regression (pool adjacent violators) on a label histogram sorted by ascending score."""
    pools = []
    for n_positive, total in zip(positives.tolist(), totals.tolist()):
        n_bins = 1
        while pools and pools[-1][0] * total >= n_positive * pools[-1][1]:
            prev_positive, prev_total, prev_bins = pools.pop()
            n_positive, total, n_bins = (
                n_positive + prev_positive,
                total + prev_total,
                n_bins + prev_bins,
            )
        pools.append((n_positive, total, n_bins))
    return IsotonicCalibrator(
        scores,
        np.repeat(
            [n_positive / total for n_positive, total, _ in pools],
            [n_bins for *_, n_bins in pools],
        ),
    )
