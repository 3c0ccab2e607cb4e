import random

import pytest

from keyloom.llm import queries
from keyloom.llm.decontamination import find_contamination, find_nearest_passage
from keyloom.sources.scratch import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns

ITEMS_SCHEMA = "item_id long, text string"


def reference_match(item: list, text: list) -> tuple[int, int]:
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, item_word in enumerate(item, 1):
            column.append(
                min(
                    prev_column[row] + 1,
                    column[-1] + 1,
                    prev_column[row - 1] + (word != item_word),
                )
            )
        best = min(best, (column[-1], end))
    return best


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(10)
    for _ in range(300):
        item = rng.choices(range(3), k=rng.choice([1, 5, 20, 70]))
        text = rng.choices(range(4), k=rng.randrange(90))
        assert find_nearest_passage(item, text) == reference_match(item, text)


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 250], ids=["one block", "several blocks"]
)
def test_finds_all_matches_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(11)
    items = [
        rng.choices("abcdefgh", k=size)
        for size in (4, 5, 9, 10, 15, 16, 24, 31, 70, 70)
    ]
    texts = []
    for item in items * 8:
        leaked = list(item)
        for _ in range(len(item) // 5 + rng.randint(0, 2)):
            pos = rng.randrange(len(leaked))
            leaked[pos : pos + rng.randint(0, 1)] = rng.choices(
                "xyz", k=rng.randint(0, 1)
            )
        texts.append(
            rng.choices("abcdefgh", k=rng.randrange(12))
            + leaked
            + rng.choices("abcd", k=rng.randrange(3))
        )
    benchmark = create_literal_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    rows = find_contamination(
        make_corpus(spark, map(" ".join, texts)), benchmark, block_bytes=block_bytes
    ).collect()
    assert 30 < sum(row.contaminated for row in rows) < len(rows) == 80
    for row in rows:
        best_matches = [
            (item_id, *reference_match(item, texts[row.doc_id]))
            for item_id, item in enumerate(items)
        ]
        assert row.matches == [
            match for match in best_matches if match[1] <= len(items[match[0]]) // 5
        ]


def test_matching_ignores_case_and_punctuation_and_does_not_flag_edge_cases(spark):
    items = [
        (1, "Où est l'été, mon ami?"),
        (1, "Où est l'été, mon ami?"),
        (None, "水在零度结冰"),
        (3, None),
        (4, " ?! "),
    ]
    docs = make_corpus(
        spark,
        EDGE_CASE_TEXTS,
        (None, "so: OÙ\u00a0EST L’ÉTÉ —\nmon  ami"),
        (None, "他说水在零度会结冰。"),
    )
    rows = find_contamination(
        with_conflicting_columns(docs, "matches item_id"),
        create_literal_df(spark, items, ITEMS_SCHEMA),
    ).collect()
    assert [row.matches for row in rows] == [[]] * len(EDGE_CASE_TEXTS) + [
        [(1, 0, 7)],
        [(None, 1, 9)],
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        not find_contamination(
            make_corpus(spark, ["a"]), create_literal_df(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .contaminated
    )
    assert find_contamination(
        make_corpus(spark, []), create_literal_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    def read_normalized_texts(table):
        rows = spark.read.parquet(f"{medium_data}/{table}").collect()
        return [(row[0], " ".join(row.text.lower().split())) for row in rows]

    items = [text for _, text in read_normalized_texts("benchmark.parquet")]
    exact_match_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents.parquet")
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, medium_data)
        .filter("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids - exact_match_ids) <= 2
    )
