import random
from unittest.mock import patch

import numpy as np

from keyloom.llm import near_dedup, queries
from keyloom.llm.arrays import lengths_to_bounds, combine_hashes, mix64, scale_to_range
from keyloom.llm.minhash import super_minhash
from keyloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_words,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import to_multiset, sorted_rows, settings


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
    )
    return [replacements.get(pos, word) for pos, word in enumerate(words)]


def test_early_stopping_matches_full_permutation_signature():
    sizes, num_slots = [1, 0, 3, 20, 200], 16
    elements = mix64(np.arange(1, sum(sizes) + 1, dtype=np.uint64))
    bounds = lengths_to_bounds(np.array(sizes))
    expected = np.full((len(sizes), num_slots), np.inf)
    for element_idx, set_idx in enumerate(np.repeat(range(len(sizes)), sizes)):
        permutation = list(range(num_slots))
        for rank in range(num_slots):
            rank_hash = combine_hashes(elements[element_idx : element_idx + 1], rank)
            swap_idx = rank + scale_to_range(rank_hash, num_slots - rank)[0]
            permutation[rank], permutation[swap_idx] = (
                permutation[swap_idx],
                permutation[rank],
            )
            expected[set_idx, permutation[rank]] = min(
                expected[set_idx, permutation[rank]],
                rank + int(rank_hash[0]) % 2**32 / 2**32,
            )
    assert np.array_equal(super_minhash(elements, bounds, num_slots), expected)


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_standard_minhash():
    starts = np.repeat(100 * np.arange(1000), 2) + np.tile([1, 11], 1000)
    elements = mix64((starts[:, None] + np.arange(30)).ravel().astype(np.uint64))
    signatures = super_minhash(elements, 30 * np.arange(2001), 64)
    jaccard_estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert (
        abs(jaccard_estimates.mean() - 0.5) < 0.01
        and jaccard_estimates.var() < 0.7 * 0.25 / 64
    )


def test_groups_match_all_pairs_comparison(spark):
    rng = random.Random(5)
    base_words = random_words(rng, 120)
    edit_chain = [random_words(rng, 90)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], rng.randint(1, 3)))
    threshold_case = random_words(rng, 22)
    word_lists = [
        apply_random_edits(rng, base_words, rng.randint(1, 4)) for _ in range(120)
    ] + edit_chain
    word_lists += [threshold_case, threshold_case[:19], threshold_case[4:]]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, rng.sample(word_lists, len(word_lists))),
        *["A  b\nC d"] * 60,
        "a b c d",
        "",
        None,
    ]
    docs = make_corpus(spark, texts, (3, "one"), (3, "same id"), (None, "one"))
    without_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with without_broadcasts, patch.object(
        near_dedup, "_bridges", wraps=near_dedup._bridges
    ) as mock_bridges:
        groups_df = find_near_duplicate_groups(
            with_conflicting_columns(docs, "kept node row"),
            SimilarityConfig(3, 0.85, tile_shingles=1500),
        )
        assert to_multiset(groups_df) == to_multiset(
            run_reference_sql(queries.near_duplicates, docs)
        )
    assert mock_bridges.called


def test_documents_sharing_only_boilerplate_skip_tiled_comparison(spark):
    rng = random.Random(6)
    boilerplate = random_words(rng, 85)
    texts = [
        " ".join(boilerplate + [f"own{doc_id}-{pos}" for pos in range(15)])
        for doc_id in range(400)
    ]
    with patch.object(near_dedup, "_bridges") as mock_bridges:
        assert (
            find_near_duplicate_groups(make_corpus(spark, texts)).filter("kept").count()
            == 400
        )
    assert not mock_bridges.called


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    words = random_words(random.Random(7), 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-1])
    docs = make_corpus(
        spark,
        [text, near_duplicate, "", "", None, "alone"],
        (0, text),
        (0, near_duplicate),
        (1, "same id"),
        (None, text),
    )
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs, "winner text_hash")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "winner",
        "text_hash",
        "odd.name",
    ]
    assert sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        *[(doc_id,) for doc_id in range(6)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_reference_sql(
        queries.near_duplicates, spark.read.parquet(f"{medium_data}/documents.parquet")
    )
    assert to_multiset(queries.near_duplicates(spark, medium_data)) == to_multiset(
        expected
    )
