"""Check approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keyloom import jobs
from keyloom.expected import with_common_views
from keyloom.plans.estimates.layout import check_key_filter, save_key_filter
from keyloom.sources.table import Table
from tests.support import to_multiset, read_published, sorted_rows, run_sql
from tests.tables import make_document, key


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(folder: str, sql: str) -> list[tuple]:
    return list(to_multiset(run_sql(folder, with_common_views(sql))).elements())


def is_close(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_index_cardinality(spark, data):
    exact_counts = query_exact_rows(
        data,
        """
        SELECT attriname, count(*), count(DISTINCT phonenum), count(DISTINCT (attriname, attrivalue))
        FROM index_store GROUP BY ROLLUP (attriname)
    """,
    )
    estimates = {
        row[0]: row[1:] for row in jobs.approx_index_cardinality(spark, data).collect()
    }
    assert len(estimates) == len(exact_counts)
    for label, document_count, key_count, value_count in exact_counts:
        assert estimates[label][0] == document_count
        assert is_close(estimates[label][1], key_count) and is_close(
            estimates[label][2], value_count
        )


def test_incremental_loads_merge_with_saved_sketches(spark, make_source, out):
    for load_name, key_numbers in (
        ("first", range(60_000)),
        ("second", range(30_000, 90_000)),
    ):
        source = make_source(
            index_store=[make_document(key(n), "qq", "") for n in key_numbers]
        )
        total = (
            jobs.approx_index_cardinality(spark, source, out, load_name)
            .filter("attriname IS NULL")
            .first()
        )
    assert (total.document_count, total.value_estimate) == (120_000, 1) and is_close(
        total.key_estimate, 90_000
    )
    assert (
        read_published(spark, out, "index_sketches")
        .agg(F.max(F.length("keys")))
        .first()[0]
        < 17_000
    )


def test_rolling_keys(spark, data):
    daily_keys = defaultdict(list)
    for table, day, row_key in query_exact_rows(
        data, "SELECT source_table, day, row_key FROM sightings"
    ):
        if len(day) == 8 and day != "20180230":
            daily_keys[table, date.fromisoformat(day)].append(row_key)
    estimates = jobs.approx_rolling_keys(spark, data).collect()
    assert len(estimates) == len(daily_keys)
    for table, day, row_count, day_estimate, week_estimate in estimates:
        week_keys = [
            daily_keys.get((table, date.fromisoformat(day) - timedelta(lag)), [])
            for lag in range(7)
        ]
        assert row_count == len(week_keys[0])
        assert is_close(day_estimate, len(set(week_keys[0]))) and is_close(
            week_estimate, len(set().union(*week_keys))
        )


def test_incremental_rolling_keys_match_full_recompute(spark, small_data, out):
    for day in ("20180521", "20180522", "20180522"):
        incremental_df = jobs.approx_rolling_keys(spark, small_data, out, day)
    assert sorted_rows(incremental_df) == sorted_rows(
        jobs.approx_rolling_keys(spark, small_data).filter("day <= '20180522'")
    )


def assert_frequent_values(spark, folder: str) -> None:
    values_sql = "SELECT attriname, trim(raw, $PADDING) FROM feed_fields JOIN index_labels USING (field)"
    value_counts = Counter(query_exact_rows(folder, values_sql))
    totals = Counter(label for label, _ in value_counts.elements())
    estimates = sorted_rows(jobs.approx_frequent_values(spark, folder))
    result_counts = Counter(row[:2] for row in estimates)
    assert all(
        result_counts[value] == 1
        for value, count in value_counts.items()
        if count >= 0.005 * totals[value[0]]
    )
    for label, value, estimate, total in estimates:
        assert total == totals[label]
        assert (
            value_counts[label, value]
            >= 0.0025 * total
            >= abs(estimate - value_counts[label, value])
        )


def test_frequent_values(spark, data):
    assert_frequent_values(spark, data)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark, make_source):
    values = (
        ["just"] * 500
        + ["rare"] * 249
        + [""] * 30_000
        + [str(i) for i in range(69_251)]
    )
    assert_frequent_values(
        spark, make_source(daily_vid=[{"qq": value, "day": "1"} for value in values])
    )


def test_profile_sizes(spark, data):
    sizes = defaultdict(list)
    sizes_sql = "SELECT family, sum(strlen(qualifier || value))::BIGINT FROM cell_store GROUP BY row_key, 1"
    for family, size in query_exact_rows(data, sizes_sql):
        sizes[family].append(size)
    report = jobs.approx_profile_sizes(spark, data).collect()
    assert len(report) == len(sizes)
    for family, count, max_size, *quantiles in report:
        sorted_sizes = sorted(sizes[family])
        assert (count, max_size) == (len(sorted_sizes), sorted_sizes[-1])
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            assert size in sorted_sizes
            assert (
                bisect_left(sorted_sizes, size) / count - 0.005
                <= probability
                <= bisect_right(sorted_sizes, size) / count + 0.005
            )


def test_prefilter_has_no_false_negatives(spark, data):
    counts_sql = "SELECT row_key, count(*), row_key IN (SELECT row_key FROM cell_store) FROM sightings GROUP BY 1"
    expected = query_exact_rows(data, counts_sql)
    actual = sorted_rows(jobs.new_key_prefilter(spark, data))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    mismatches = set(actual) - set(expected)
    assert (
        all(maybe_stored for *_, maybe_stored in mismatches) and len(mismatches) <= 10
    )


def test_large_key_filter_is_compact_with_low_false_positive_rate(spark, out):
    def make_keys(start: int, end: int):
        return spark.range(start, end).select(
            F.col("id").cast("string").alias("row_key")
        )

    table = Table(spark, out)
    save_key_filter(make_keys(0, 1_000_000), table)
    assert sum(path.stat().st_size for path in Path(out).rglob("*")) < 4 * 1_000_000
    assert (
        check_key_filter(make_keys(0, 1_000_000), table)
        .filter("NOT maybe_stored")
        .isEmpty()
    )
    assert (
        check_key_filter(make_keys(1_000_000, 1_200_000), table)
        .filter("maybe_stored")
        .count()
        < 0.006 * 200_000
    )
