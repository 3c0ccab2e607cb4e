import shutil
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyloom.llm import queries
from keyloom.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_classifier,
    score_quality,
)
from keyloom.llm.quality_rules import apply_quality_rules, fit_ngram_classifier
from keyloom.llm.training import bounded_sample, sample_texts
from keyloom.sources.scratch import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    with_conflicting_columns,
    words_of,
)
from tests.support import use_cluster_settings, to_multiset

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def docs(spark, medium_data):
    return spark.read.parquet(f"{medium_data}/documents.parquet")


@pytest.fixture(scope="module")
def labels(spark, medium_data):
    return spark.read.parquet(f"{medium_data}/labels.parquet").select(
        "doc_id", F.col("quality").alias("label")
    )


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            start + step
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for step in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_and_low_quality_held_out_documents_are_dropped(
    spark, docs, labels
):
    model = fit_ngram_classifier(
        with_conflicting_columns(docs, "label draw"), labels.filter("doc_id % 3 != 0")
    )
    text_at_threshold = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    text_above_threshold = text_at_threshold.replace("38 39", "<#>")
    edge_case_docs = make_corpus(
        spark,
        [],
        *[
            (None, text)
            for text in [*EDGE_CASE_TEXTS, text_at_threshold, text_above_threshold]
        ],
    )
    result_df = apply_quality_rules(
        with_conflicting_columns(
            docs.select("doc_id", "text").union(edge_case_docs), "kept n_words"
        ),
        model,
    )
    rows = result_df.join(labels, "doc_id", "left").collect()
    for row in rows:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert actual == reference_counts(row.text) and 0 <= row.probability <= 1
        assert row.kept == (not row.base_failed and row.tier != "low")
    held_out = [
        row
        for row in rows
        if row.label is not None and row.doc_id % 3 == 0 and not row.base_failed
    ]
    assert np.mean([row.kept == row.label for row in held_out]) >= 0.97
    assert np.mean([(row.probability - row.label) ** 2 for row in held_out]) < 0.02


def test_sample_respects_size_limits_and_is_independent_of_partitioning(docs, labels):
    sample_df = bounded_sample(labels, 50)
    assert (
        to_multiset(sample_df)
        == to_multiset(bounded_sample(labels.union(labels).repartition(5), 50))
        and sample_df.count() == 50
    )
    texts, _ = sample_texts(docs, sample_df, [], max_bytes=40_000)
    assert 20_000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 40_000


def test_scores_separate_held_out_classes_without_label_leakage(
    spark, medium_data, labels, tmp_path
):
    scores = queries.quality_scores(spark, medium_data)
    held_out = scores.filter("held_out").join(labels, "doc_id").collect()
    assert all(row.predicted == (row.score >= 0.7) for row in held_out)
    assert all(
        np.mean([row.predicted == label for row in held_out if row.label == label])
        >= 0.9
        for label in (0, 1)
    )

    original_labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    flipped_labels = [
        row
        | {
            "quality": row["quality"]
            ^ (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        }
        for row in original_labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{medium_data}/documents.parquet", tmp_path)
    assert np.allclose(
        sorted(queries.quality_scores(spark, str(tmp_path)).collect()),
        sorted(scores.collect()),
    )


def test_broadcast_and_shuffled_labels_produce_same_model(spark, docs, labels):
    broadcast_model = fit_quality_classifier(docs, labels)
    with use_cluster_settings(spark):
        shuffle_model = fit_quality_classifier(docs, labels)
    assert np.allclose(broadcast_model.ridge.weights, shuffle_model.ridge.weights)
    assert np.allclose(broadcast_model.calibration, shuffle_model.calibration)


def test_aggregated_normal_equations_match_ridge_solution(spark):
    texts = ["plain words here.", "More plain words, and more.", "### $$$ %%%"]
    label_rows = [(0, 1), (0, 1), (1, 1), (1, 0), (2, 0), (2, None), (None, 1), (7, 1)]
    ridge = fit_quality_classifier(
        with_conflicting_columns(make_corpus(spark, texts), "label"),
        create_literal_df(spark, label_rows, LABELS_SCHEMA),
    ).ridge
    features = ridge.features(compute_document_statistics(pa.array(texts)))
    penalty = np.diag([0.1] * 256 + [0])
    assert np.allclose(
        ridge.weights,
        np.linalg.solve(features.T @ features + penalty, features.T @ [1, 0.5, 0]),
    )


@pytest.mark.parametrize("given", [[], [(3, 1), (0, 1)]], ids=["no label", "one class"])
def test_model_without_negative_examples_rejects_only_texts_with_no_words(spark, given):
    edge_case_docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_TEXTS, (3, "one")), "score statistics"
    )
    labels_df = create_literal_df(spark, given, LABELS_SCHEMA)
    rows = score_quality(
        edge_case_docs, fit_quality_classifier(edge_case_docs, labels_df)
    ).collect()
    assert [row.predicted for row in rows] == [
        int(bool(words_of(text))) for text in [*EDGE_CASE_TEXTS, "one"]
    ]
    assert (
        apply_quality_rules(
            edge_case_docs, fit_ngram_classifier(edge_case_docs, labels_df)
        )
        .filter("tier = 'low'")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    empty_docs = make_corpus(spark, [])
    empty_labels = create_literal_df(spark, [], LABELS_SCHEMA)
    assert score_quality(
        empty_docs, fit_quality_classifier(empty_docs, empty_labels)
    ).isEmpty()
    assert apply_quality_rules(
        empty_docs, fit_ngram_classifier(empty_docs, empty_labels)
    ).isEmpty()
