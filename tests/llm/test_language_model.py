import math
import random
import zlib
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm import language_model, queries
from keyloom.llm.arrays import grouped_hashes, mix64
from keyloom.llm.bloom import (
    LogFrequencyFilter,
    answered_levels,
    levels_to_counts,
    build_counts_row,
    read_levels,
    build_lookup_requests,
)
from keyloom.llm.language_model import fit_language_model, score_documents
from keyloom.sources.scratch import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    overflowing_buckets,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, settings

END = " end "


def tokens_of(text: str | None) -> list[str]:
    return [*words_of(text, lower=True), END]


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = random.Random(1)
    phrases = [" ".join(random_words(rng, 3)) for _ in range(60)]
    return (
        [" ".join(rng.choices(phrases, k=12) + random_words(rng, 2)) for _ in range(80)]
        + EDGE_CASE_TEXTS
        + ["one"] * 3
    )


@pytest.fixture(scope="module")
def model(spark, training):
    with overflowing_buckets(spark):
        return fit_language_model(
            with_conflicting_columns(make_corpus(spark, training), "key count"),
            bits_per_entry=4000,
        )


def test_bloom_filter_never_underestimates_and_rarely_overestimates(spark):
    keys = mix64(np.arange(1, 20_001, dtype=np.uint64))
    counts = 1 + 40_000 // np.arange(1, 10_001) ** 2
    counts_df = create_literal_df(
        spark,
        zip(keys.view(np.int64).tolist(), counts.tolist()),
        "key long, count long",
    )
    error = read_levels(
        LogFrequencyFilter.build(counts_df, 12).to_array(), keys
    ).astype(int)
    error[:10_000] -= [count.bit_length() for count in counts.tolist()]
    assert error.min() == 0 and (error > 0).mean() < 0.02 and (error > 1).mean() < 0.002


def test_scores_match_reference_implementation(spark, training, model):
    ngram_counts = Counter(
        tuple(sequence[end - length : end])
        for sequence in ([END, *tokens_of(text)] for text in training)
        for end in range(2, len(sequence) + 1)
        for length in range(1, min(3, end) + 1)
    )
    discounted_totals = Counter()
    distinct_successors = Counter()
    for ngram, count in ngram_counts.items():
        discounted_totals[ngram[:-1]] += count - 1
        distinct_successors[ngram[:-1]] += 1
    total = discounted_totals[()] + distinct_successors[()]
    types = distinct_successors[()]

    def quantize(count):
        return levels_to_counts(max(count, 0).bit_length())

    def probability(ngram):
        if len(ngram) == 1:
            return (quantize(ngram_counts[ngram] - 1) + types / (types + 1)) / total
        mass = quantize(discounted_totals[ngram[:-1]])
        backoff_weight = quantize(distinct_successors[ngram[:-1]])
        lower_order_prob = probability(ngram[1:])
        return (
            (quantize(ngram_counts[ngram] - 1) + backoff_weight * lower_order_prob)
            / (mass + backoff_weight)
            if mass
            else lower_order_prob
        )

    texts = [*training, "never seen before", " ".join(reversed(words_of(training[0])))]
    rows = sorted(
        score_documents(
            with_conflicting_columns(make_corpus(spark, texts), "score row rare"), model
        ).collect()
    )
    assert (model.tokens, model.types) == (total, types)
    for row, tokens in zip(rows, map(tokens_of, texts), strict=True):
        sequence, counts = (END, *tokens), [ngram_counts[token,] for token in tokens]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(map(bool, counts)))
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / (total + 0.1 * (types + 1))) for c in counts)
        )
        ends = range(2, len(sequence) + 1)
        assert row.score == pytest.approx(
            sum(
                math.log10(probability(sequence[max(0, end - 3) : end])) for end in ends
            )
        )
    assert rows[-1].perplexity > 20 * rows[0].perplexity


def test_join_and_broadcast_scores_match(spark, training, model):
    docs = make_corpus(
        spark, training, (0, training[0]), (0, "same id"), (None, "no id")
    )
    join_scores_df = score_documents(
        docs, model, max_broadcast_bytes=0, max_broadcast_words=5
    )
    assert model.filter.shards > 1
    assert to_multiset(join_scores_df) == to_multiset(score_documents(docs, model))


def test_lookup_response_uses_one_byte_per_key(spark, model):
    vocabulary_keys = model.vocabulary.toArrow()["key"].to_numpy().view(np.uint64)
    keys = np.concatenate([vocabulary_keys, mix64(vocabulary_keys)])
    shards = model.filter.shards
    responses = model.filter.answer(
        spark.createDataFrame(pa.table(build_lookup_requests(7, keys, shards)))
    ).toArrow()
    assert responses.column_names == ["asker", "shard", "levels"]
    assert sum(map(len, responses["levels"].to_pylist())) == len(keys)
    assert (
        answered_levels(responses, shards, keys).tolist()
        == read_levels(model.filter.to_array(), keys).tolist()
    )


@pytest.mark.parametrize("limit", ["64k", -1])
def test_filter_above_session_broadcast_threshold_is_not_collected(
    spark, training, model, limit
):
    docs = make_corpus(spark, training)
    with patch.object(
        LogFrequencyFilter, "to_array", side_effect=model.filter.to_array
    ) as mock_to_array:
        broadcast_scores = to_multiset(score_documents(docs, model))
        assert mock_to_array.call_count == 1
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
            assert to_multiset(score_documents(docs, model)) == broadcast_scores
            assert score_documents(make_corpus(spark, []), model).isEmpty()
        assert mock_to_array.call_count == 1


def test_multi_pass_shuffle_matches_single_pass_scores(
    spark, training, model, monkeypatch
):
    docs = make_corpus(spark, training, (0, training[0]), (None, "no id")).repartition(
        9
    )
    single_pass_scores = to_multiset(score_documents(docs, model))
    monkeypatch.setattr(language_model, "_WORDS_PER_PASS", 5000)
    multi_pass_model = fit_language_model(
        make_corpus(spark, training), bits_per_entry=4000
    )
    assert np.array_equal(multi_pass_model.filter.to_array(), model.filter.to_array())
    with patch.object(
        LogFrequencyFilter, "answer", side_effect=multi_pass_model.filter.answer
    ) as mock_answer:
        assert (
            to_multiset(
                score_documents(
                    docs, multi_pass_model, max_broadcast_bytes=0, max_broadcast_words=5
                )
            )
            == single_pass_scores
        )
    assert mock_answer.call_count > 2


def test_fit_shuffles_far_fewer_rows_than_ngrams(spark):
    docs = make_corpus(spark, [" ".join(f"w{i}" for i in range(10_000))] * 2)
    row_counts = []
    original_group_by = type(docs).groupBy

    def group_by_spy(df, *keys):
        row_counts.append(df.count())
        return original_group_by(df, *keys)

    with patch.object(type(docs), "groupBy", group_by_spy):
        assert fit_language_model(docs).types == 10_001
    assert 0 < max(row_counts) < 1000


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 1024])
def test_hashes_differing_only_in_low_bits_form_separate_groups(size):
    high, low = np.random.default_rng(1).integers(0, 20, (2, size), np.uint64)
    hashes = mix64(high) ^ low
    order, group_bounds = grouped_hashes(hashes)
    assert sorted(order) == list(range(size))
    assert hashes[order].tolist() == sorted(hashes.tolist())
    assert (
        np.diff(group_bounds).tolist()
        == np.unique(hashes, return_counts=True)[1].tolist()
    )


def test_count_uses_one_filter_entry_per_bit():
    for count in (1, 2, 3, 4, 2**31, 2**62 - 1, 2**62, 2**63 - 1):
        assert build_counts_row(np.array([7]), np.array([count]))[
            "entries"
        ].to_pylist() == [count.bit_length()]


def test_intermediate_ngram_counts_and_texts_are_not_left_on_disk(spark, training):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    docs = make_corpus(spark, training)
    fitted_model = fit_language_model(docs)
    scores = score_documents(docs, fitted_model, max_broadcast_bytes=0)
    referenced_files = [
        file
        for df in (fitted_model.vocabulary, fitted_model.filter.table, scores)
        for file in df.inputFiles()
    ]
    assert set(checkpoint_dir.iterdir()) - existing_paths == {
        checkpoint_dir / Path(file).parent.name for file in referenced_files
    }
    assert scores.count() == len(training)


def test_model_fitted_on_empty_corpus_assigns_probability_one(spark):
    empty_model = fit_language_model(make_corpus(spark, []))
    assert score_documents(make_corpus(spark, ["a b"]), empty_model).collect() == [
        (0, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert score_documents(make_corpus(spark, []), empty_model).isEmpty()


def test_model_outperforms_baseline_on_held_out_documents(spark, medium_data):
    rows = queries.language_model_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert (
        sum(row.base_score for row in rows if row.held_out)
        < sum(row.score for row in rows if row.held_out)
        < 0
    )
