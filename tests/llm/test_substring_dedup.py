import random
from collections import Counter

import pytest

from keyloom.llm import queries
from keyloom.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    overflowing_buckets,
    random_words,
    run_reference_sql,
    with_conflicting_columns,
    words_of,
)
from tests.support import use_cluster_settings, to_multiset


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 12, 35])
def test_removes_exactly_the_words_in_repeated_windows(spark, window):
    rng = random.Random(window)
    texts = list(EDGE_CASE_TEXTS)
    for offset in range(45):
        # Cover passage lengths of window - 1, window and window + 1 at every alignment.
        passage = random_words(rng, window - 1 + offset % 3)
        texts += [
            " ".join(
                random_words(rng, prefix_length)
                + passage
                + random_words(rng, offset % 2)
            )
            for prefix_length in (offset, offset % 4)
        ]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(20)] + [
        " x ".join([" ".join(random_words(rng, 40))] * 2)
    ]
    duplicate_row = (500, " ".join(random_words(rng, 50)))
    docs = make_corpus(
        spark,
        texts,
        duplicate_row,
        duplicate_row,
        (500, " ".join(random_words(rng, 50))),
        (None, texts[-2]),
    )
    with use_cluster_settings(spark), overflowing_buckets(spark):
        rows = remove_repeated_passages(
            with_conflicting_columns(docs, "row places n_words"), window
        ).collect()

    def get_sliding_windows(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    window_counts = Counter(
        ngram for row in rows for ngram in get_sliding_windows(words_of(row.text))
    )
    assert len(rows) == len(texts) + 4
    for row in rows:
        words = words_of(row.text)
        starts = [
            start
            for start, ngram in enumerate(get_sliding_windows(words))
            if window_counts[ngram] > 1
        ]
        removed_positions = {start + step for start in starts for step in range(window)}
        assert (row.n_words, row.n_removed, row.places) == (
            len(words),
            len(removed_positions),
            "extra",
        )
        assert row.kept_text == " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed_positions
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_data):
    expected = run_reference_sql(
        queries.repeated_passages, spark.read.parquet(f"{small_data}/documents.parquet")
    )
    assert to_multiset(queries.repeated_passages(spark, small_data)) == to_multiset(
        expected
    )
