import random
from itertools import pairwise, product

import numpy as np
import pytest

from keyloom.llm import queries
from keyloom.llm.crf import forward_backward
from keyloom.llm.language_id import fit_language_tagger, tag_languages
from keyloom.sources.scratch import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_words,
    with_conflicting_columns,
)

SYLLABLES = {"xx": "ba ke li mo nu", "yy": "stro pfl ach ung ß", "zz": "да не ко ли му"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " so ".join(random_words(rng, 30, SYLLABLES[lang])), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    ]
    edge_case_rows = [
        (None, "no id", "xx"),
        (90, "no label", None),
        (91, None, "yy"),
        (92, "123", "digits"),
        rows[0],
        rows[0],
    ]
    return fit_language_tagger(
        with_conflicting_columns(
            create_literal_df(spark, rows + edge_case_rows, LABELLED_SCHEMA),
            "label rank",
        ),
        steps=120,
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(3)
    bounds = np.array([0, 1, 1, 5, 8])
    emissions = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = list(product(range(3), repeat=end - start))
        weights = np.exp(
            [
                sum(emissions[step] for step in enumerate(path, start))
                + sum(transitions[transition] for transition in pairwise(path))
                for path in paths
            ]
        )
        for path, weight in zip(paths, weights / weights.sum()):
            for step in enumerate(path, start):
                marginals[step] += weight
            for transition in pairwise(path):
                transition_counts[transition] += weight
    posterior = forward_backward(emissions, transitions, bounds)
    assert np.allclose(posterior.marginals(), marginals) and np.allclose(
        posterior.expected_moves(), transition_counts
    )


def test_segments_split_on_language_switch_but_not_on_shared_word(spark, tagger):
    rng = random.Random(4)
    word_counts = {"xx": 4, "zz": 9, "yy": 3}
    text = " ".join(
        " so ".join(random_words(rng, count, SYLLABLES[lang]))
        for lang, count in word_counts.items()
    )
    (row,) = tag_languages(
        make_corpus(spark, [text.upper().replace("SS", "ß")]), tagger
    ).collect()
    assert row.segments == [(0, 7, "xx"), (7, 17, "zz"), (24, 5, "yy")]
    assert (row.lang_pred, row.score) == ("zz", pytest.approx(17 / 29, abs=0.05))


def test_only_texts_without_letters_are_undetermined(spark, tagger):
    docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_TEXTS, (None, "bake"), (None, "bake")),
        "score lang",
    )
    rows = tag_languages(docs, tagger).collect()
    assert tagger.languages == list(SYLLABLES) and len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert (
                row.lang_pred in SYLLABLES
                and 0 < row.score <= 1
                and row.lang == "extra"
            )
        else:
            assert (row.lang_pred, row.score, row.segments) == ("und", 0, [])


def test_tagger_fitted_on_empty_data_predicts_undetermined(spark):
    empty_tagger = fit_language_tagger(create_literal_df(spark, [], LABELLED_SCHEMA))
    assert (
        tag_languages(make_corpus(spark, ["word"]), empty_tagger).first().lang_pred
        == "und"
    )
    assert tag_languages(make_corpus(spark, []), empty_tagger).isEmpty()


def test_predicts_language_of_held_out_documents(spark, medium_data):
    ground_truth_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    rows = (
        queries.document_languages(spark, medium_data)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 100 and np.mean([row.lang == row.lang_pred for row in rows]) >= 0.98
    )
