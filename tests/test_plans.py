"""Test physical plan properties that affect cluster performance but are not visible in job results."""

import re

import pytest

from keyloom import jobs
from keyloom.model import DAILY_FEEDS, HISTORY
from tests.support import use_cluster_settings, plans_run


def capture_plans(spark, job, source: str) -> list[str]:
    with plans_run(spark) as plans:
        job(spark, source).write.format("noop").mode("append").save()
    return plans


def capture_plan_text(spark, job, source: str) -> str:
    return "\n".join(capture_plans(spark, job, source))


def find_table_scans(plans: list[str], table: str) -> list[str]:
    """Return the description of each executed scan of a table, excluding reused or optimized-out scans."""
    scans = []
    for plan in plans:
        final_tree = plan.split("\n\n")[0].split("== Initial Plan ==")[0]
        for node_id in re.findall(r"Scan parquet +\((\d+)\)", final_tree):
            scans += re.findall(rf"(?s)\n\({node_id}\) Scan parquet.*?\n\n", plan)
    return [scan for scan in scans if f"/{table}.parquet]" in scan]


def test_index_load_scans_feed_once_with_predicate_pushdown_and_column_pruning(
    spark, small_data
):
    (scan,) = find_table_scans(
        capture_plans(spark, jobs.daily_index_load, small_data), "daily_hardware"
    )
    assert "EqualTo(day,20180528)" in scan
    assert (
        "ReadSchema: struct<phonenum:string,imei:string,imsi:string,time:bigint,day:string>"
        in scan
    )


def test_catch_up_pushes_down_day_filter(spark, small_data):
    assert "EqualTo(day,20180523)" in capture_plan_text(
        spark, jobs.daily_catch_up_restart, small_data
    )


def test_index_export_does_not_shuffle_documents(spark, small_data):
    assert "hashpartitioning" not in capture_plan_text(
        spark, jobs.index_export_batches, small_data
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.reverse_lookup,
        jobs.cell_store_compaction,
        jobs.linked_key_pairs,
        jobs.hot_keys,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_data, job):
    with use_cluster_settings(spark):
        assert re.search(
            r"row_number\(\), \d+, Partial", capture_plan_text(spark, job, odd_data)
        )


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.backfill_account_load, "raw_usernames"),
        (jobs.account_device_as_of, "daily_hardware"),
        (jobs.device_history, "daily_hardware"),
        (jobs.hot_keys, "daily_vid"),
    ],
)
def test_large_inputs_are_scanned_once(spark, small_data, job, table):
    with use_cluster_settings(spark):
        assert len(find_table_scans(capture_plans(spark, job, small_data), table)) == 1


@pytest.mark.parametrize(
    "job, tables, most",
    [
        (jobs.daily_profile_load, [feed.table for feed in DAILY_FEEDS], 1),
        (jobs.daily_run, [feed.table for feed in DAILY_FEEDS], 3),
        (jobs.backfill_run, [feed.table for feed in HISTORY], 3),
        (jobs.key_erasure, ["index_store", "cell_store"], 3),
        (jobs.row_key_repair, ["cell_store"], 4),
    ],
)
def test_scan_count_is_bounded_with_invalid_numbers_and_hot_keys(
    spark, odd_data, job, tables, most
):
    with use_cluster_settings(spark):
        plans = capture_plans(spark, job, odd_data)
    assert all(1 <= len(find_table_scans(plans, table)) <= most for table in tables)


def test_profile_lookup_semi_joins_cells_before_aggregating(spark, small_data):
    tree = capture_plans(spark, jobs.lookup_with_profile, small_data)[-1].split(
        "== Initial Plan =="
    )[0]
    assert re.search(r"(?s)SortAggregate.*SortAggregate.*Join LeftSemi", tree)


def test_standing_lookups_semi_join_values_before_aggregating(spark, small_data):
    trees = [
        plan.split("\n\n")[0]
        for plan in capture_plans(spark, jobs.stream_standing_lookups, small_data)
    ]
    assert any(
        re.search(r"(?s)HashAggregate.*HashAggregate.*Join LeftSemi", tree)
        for tree in trees
    )
