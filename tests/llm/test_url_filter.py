"""All URLs in this module are synthetic test data."""

import random
import re

import pytest

from keyloom.llm import queries
from keyloom.llm.url_filter import fit_url_model, classify_urls
from keyloom.sources.scratch import create_literal_df
from tests.llm.support import random_words, with_conflicting_columns
from tests.support import use_cluster_settings, plans_run, sorted_rows

LABELLED_SCHEMA = "url string, label int"

CASES = [
    (None, "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    (
        "http://Example.COM/en/a?x=/b#c",
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    (
        "https://www.example.com/en/",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://awww.example.com/en/1",
        "awww.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("https://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
    ("x://net/es/\n", "net", "/es/\n", "net/es/", "block"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    (
        "http://É.Net/fr/" + "x" * 50_000,
        "É.net",
        "/fr/" + "x" * 50_000,
        "net/fr/",
        "block",
    ),
]


@pytest.fixture(scope="module")
def no_model(spark):
    return fit_url_model(create_literal_df(spark, [], LABELLED_SCHEMA))


def test_longest_matching_rule_takes_precedence(spark, no_model):
    urls = with_conflicting_columns(
        create_literal_df(spark, [case[:1] for case in CASES * 2], "url string"),
        "host rule suffix features",
    )
    classified_df = classify_urls(urls, no_model, queries.URL_RULES)
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == CASES * 2
    )
    assert sorted_rows(
        classified_df.select("suffix", "features", "`odd.name`").distinct()
    ) == [("extra",) * 3]
    assert classify_urls(urls.limit(0), no_model).isEmpty()


def test_tree_model_blocks_unseen_urls_by_lexical_features(spark):
    rng = random.Random(8)

    def make_url(should_block):
        name, *path = random_words(rng, rng.randint(2, 4))
        if not should_block:
            return f"https://{name}.{rng.choice(['org', 'net'])}/{'/'.join(path)}"
        return rng.choice(
            [
                f"http://{name}{rng.getrandbits(30)}.net/{path[0]}",
                f"https://{name}.zip/{path[0]}",
                f"https://{name}.org/{path[0]}?{'&'.join(f'{word}=1' for word in random_words(rng, 5))}",
            ]
        )

    rows = [(make_url(i % 4 == 0), int(i % 4 == 0)) for i in range(900)]
    model = fit_url_model(
        create_literal_df(
            spark,
            [*rows[:600], rows[0], (None, 1), ("http://a.org", None)],
            LABELLED_SCHEMA,
        ),
        400,
    )
    with use_cluster_settings(spark):
        predictions = classify_urls(
            create_literal_df(spark, rows[600:], LABELLED_SCHEMA), model
        ).collect()
    assert (
        len(predictions) == 300
        and sum((row.verdict == "block") != row.label for row in predictions) <= 3
    )


def test_query_classifies_all_pages_without_python_udfs(spark, medium_data):
    with plans_run(spark) as plans:
        rows = queries.url_verdicts(spark, medium_data).collect()
    assert len(rows) == spark.read.parquet(f"{medium_data}/pages.parquet").count()
    assert all(
        row.verdict == "allow" for row in rows if not row.rule and "-" not in row.host
    )
    assert plans and not re.search("Python|Pandas|InArrow", "".join(plans))
