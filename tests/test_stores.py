"""Tests for jobs that run in sequence against the same stores."""

import json
import shutil
from itertools import groupby, pairwise
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from keyloom import jobs
from keyloom.cli import main
from keyloom.model import DAILY_VID
from keyloom.plans.loads.catch_up import catch_up_stores
from keyloom.plans.upkeep import reshaping
from keyloom.sources.inputs import Source
from keyloom.sources.outputs import Outputs
from keyloom.sources.registry import SchemaError
from keyloom.sources.table import Table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    overlay_outputs,
    read_published,
    sorted_rows,
    stop_before_publishing,
)
from tests.tables import (
    DAY,
    DAY_START,
    REGISTRY,
    bare,
    make_cell,
    make_document,
    key,
    schema,
)

PREVIOUS_DAY = "20180527"
STORES = ("index_store", "cell_store")


def make_account(
    number: int, qq: str, day: str = DAY, time: int = DAY_START + 5, **fields
) -> dict:
    return {"phonenum": key(number), "qq": qq, "day": day, "time": time, **fields}


def make_request(kind: str, number: int, **fields) -> dict:
    return {
        "term_id": number,
        "request_id": 1,
        "kind": kind,
        "term": bare(number),
        **fields,
    }


def read_index_entries(spark, out: str) -> list[tuple]:
    return sorted_rows(
        read_published(spark, out, "index_store").select("phonenum", "attrivalue")
    )


def read_account_cells(spark, out: str) -> list[tuple]:
    return sorted_rows(
        read_published(spark, out, "cell_store")
        .filter("qualifier IN ('qq', 'wx')")
        .select("row_key", "value")
    )


@pytest.mark.parametrize(
    "layout", ["{}.parquet", "{}/part-0.parquet"], ids=["file", "folder"]
)
def test_loads_preserve_rows_in_existing_plain_parquet_stores(
    spark, make_source, out, layout
):
    source = make_source(
        index_store=[make_document(key(9), "qq", "kept")],
        cell_store=[make_cell(key(9), "s_vid", "qq", "kept")],
        daily_vid=[make_account(1, "daily")],
        raw_usernames=[{"phonenum": bare(2), "qq": "old"}],
    )
    for name in STORES:
        (store_path := Path(out, layout.format(name))).parent.mkdir(
            parents=True, exist_ok=True
        )
        shutil.copy(f"{source}/{name}.parquet", store_path)
    jobs.stream_index_load(spark, source, out)
    jobs.daily_run(spark, source, out)
    jobs.backfill_run(spark, source, out)
    assert read_account_cells(spark, out) == [
        (key(1), "daily"),
        (key(2), "old"),
        (key(9), "kept"),
    ]
    assert read_index_entries(spark, out) == [
        (key(1), "daily"),
        *read_account_cells(spark, out),
    ]
    assert (
        jobs.feed_key_coverage(spark, overlay_outputs(source, out, *STORES)).count()
        == 3
    )


@pytest.mark.parametrize(
    "rewrites",
    [
        (jobs.index_retention, jobs.cell_store_compaction),
        (jobs.index_compaction, jobs.profile_schema_migration),
    ],
    ids=["expiry", "reshaping"],
)
def test_corrected_rerun_after_rewrites_is_idempotent(
    spark, make_source, out, rewrites
):
    bad_source = make_source(
        daily_vid=[make_account(1, "wrong", wx="bogus"), make_account(2, "a")],
        store_requests=[make_request("erase", 2)],
    )
    corrected_source = make_source(
        daily_vid=[
            make_account(1, "right"),
            make_account(2, "a"),
            make_account(3, "new"),
        ]
    )
    jobs.daily_run(spark, bad_source, out)
    for job in (jobs.key_erasure, *rewrites):
        job(spark, overlay_outputs(bad_source, out, *STORES), out)
    for _ in range(2):
        counts_df = jobs.daily_run(spark, corrected_source, out).filter(
            "source_table = 'daily_vid'"
        )
        assert sorted_rows(counts_df.drop("source_table")) == [
            ("index", 2, 2),
            ("profile", 2, 2),
        ]
        assert (
            read_index_entries(spark, out)
            == read_account_cells(spark, out)
            == [(key(1), "right"), (key(3), "new")]
        )


def test_rerun_after_id_migration_adds_and_reports_only_missing_documents(
    spark, make_source, out
):
    jobs.daily_index_load(spark, make_source(daily_vid=[make_account(1, "a")]), out)
    jobs.index_value_id_migration(spark, out, out)
    for _ in range(2):
        assert (
            jobs.daily_index_load(
                spark,
                make_source(daily_vid=[make_account(1, "a"), make_account(2, "b")]),
                out,
            ).count()
            == 1
        )
        assert read_index_entries(spark, out) == [(key(1), "a"), (key(2), "b")]
    assert read_published(spark, out, "index_store").columns == [
        "phonenum",
        "attriname",
        "attrivalue",
        "id",
        "date",
    ]


def test_loads_do_not_restore_erased_subscriber(spark, make_source, out):
    source = make_source(
        daily_vid=[make_account(1, "a"), make_account(2, "a")],
        raw_usernames=[{"phonenum": bare(2), "qq": "a"}],
        store_requests=[make_request("erase", 2)],
    )
    jobs.key_erasure(spark, source, out)
    for job in (
        jobs.index_full_rebuild,
        jobs.versioned_profile_load,
        jobs.backfill_run,
        jobs.stream_index_load,
    ):
        job(spark, source, out)
        assert set(read_index_entries(spark, out) + read_account_cells(spark, out)) == {
            (key(1), "a")
        }


@pytest.mark.parametrize(
    "job", [jobs.index_retention, jobs.index_compaction, jobs.index_value_id_migration]
)
def test_rewrite_fails_on_concurrent_load(spark, make_source, out, job):
    source = make_source(
        daily_vid=[make_account(1, "a", PREVIOUS_DAY), make_account(2, "b")]
    )
    original_stage = Table.stage
    jobs.daily_index_load(spark, source, out, PREVIOUS_DAY)

    def stage_after_concurrent_load(*args, **kwargs):
        with patch.object(Table, "stage", original_stage):
            jobs.daily_index_load(spark, source, out, DAY)
        return original_stage(*args, **kwargs)

    with patch.object(Table, "stage", stage_after_concurrent_load), pytest.raises(
        FileExistsError
    ):
        job(spark, out, out)
    assert read_index_entries(spark, out) == [(key(1), "a"), (key(2), "b")]


def test_daily_loads_retain_versions_for_as_of_fetch_and_rollback(
    spark, make_source, out
):
    source = make_source(
        daily_vid=[
            make_account(1, "good", PREVIOUS_DAY, DAY_START - 9),
            make_account(1, "bad"),
        ],
        store_requests=[make_request("key", 1, as_of=DAY_START - 1)],
    )
    for day in (PREVIOUS_DAY, DAY):
        jobs.daily_profile_load(spark, source, out, day)
    fetched_df = jobs.profile_fetch(
        spark, overlay_outputs(source, out, "cell_store")
    ).filter("qualifier = 'qq'")
    assert sorted_rows(fetched_df.select("value")) == [("good",)]
    jobs.profile_rollback(spark, out, out, DAY, days_back=0)
    assert read_account_cells(spark, out) == [(key(1), "good")]


def test_compaction_sorts_files_and_preserves_documents(
    spark, odd_data, out, monkeypatch
):
    monkeypatch.setattr(reshaping, "_USUAL_PER_FILE", 300)
    compacted_df = jobs.index_compaction(spark, odd_data, out)
    input_rows = to_multiset(spark.read.parquet(f"{odd_data}/index_store.parquet"))
    assert to_multiset(compacted_df.drop("file_id", "file_offset")) == input_rows
    ordered_rows = sorted_rows(
        compacted_df.select("file_id", "file_offset", "attriname", "attrivalue")
    )
    rows_by_file = [
        list(rows) for _, rows in groupby(ordered_rows, key=lambda row: row[0])
    ]
    assert len(rows_by_file) > 3 and all(
        [row[1] for row in rows] == list(range(len(rows))) for rows in rows_by_file
    )
    assert all(
        previous[2:] <= current[2:] for previous, current in pairwise(ordered_rows)
    )
    with stop_before_publishing("index_store"):
        jobs.index_compaction(spark, out, out)
    assert (
        to_multiset(
            jobs.index_compaction(spark, out, out).drop("file_id", "file_offset")
        )
        == input_rows
    )


def test_resumed_catch_up_matches_uninterrupted_run(spark, make_source, out):
    source = make_source(
        index_store=[make_document(key(number), "qq", "kept") for number in (2, 9)],
        cell_store=[make_cell(key(9), "s_vid", "qq", "kept")],
        daily_vid=[
            make_account(number, day, day)
            for day in ("20180526", PREVIOUS_DAY, DAY)
            for number in (1, 2)
        ],
        store_requests=[make_request("erase", 2)],
    )
    with stop_before_publishing("cell_store", after=2):
        catch_up_stores(spark, source, out)
    assert catch_up_stores(spark, source, out) == [PREVIOUS_DAY, DAY]
    assert main(["catch-up", "--source", source, "--out", out]) == 0
    assert_matches_sql(
        jobs.stores_catch_up(spark, source, out), jobs.stores_catch_up, source
    )
    assert sorted_rows(read_published(spark, out, "catch_up_report")) == [
        (day, 1, 3, 0) for day in ("20180526", PREVIOUS_DAY, DAY)
    ]


def test_versioned_loads_are_independent_of_day_order(spark, make_source, tmp_path):
    source = make_source(
        daily_vid=[
            make_account(1, "b", PREVIOUS_DAY, 5),
            make_account(1, "a", DAY, 5),
            make_account(1, "late", DAY, 2),
        ],
        daily_profile=[{"phonenum": key(1), "age": "x", "day": DAY}] * 2,
        cell_store=[make_cell(key(1), "s_vid", "qq", "z", 5)],
    )
    for days in ((PREVIOUS_DAY, DAY), (DAY, PREVIOUS_DAY, DAY)):
        out = str(tmp_path / days[0])
        for day in days:
            jobs.versioned_profile_load(spark, source, out, day)
        assert read_account_cells(spark, out) == [(key(1), "b"), (key(1), "late")]
        assert sorted_rows(
            read_published(spark, out, "profile_quarantine").select("age", "copies")
        ) == [("x", 2)]
    merged_df = jobs.versioned_cell_merge(spark, source, feed=DAILY_VID)
    assert sorted_rows(merged_df.select("value", "is_current")) == [
        ("b", True),
        ("late", False),
    ]


def test_schema_migration_quarantines_invalid_numbers_and_is_idempotent(
    spark, make_source, out
):
    age_cells = [
        make_cell(key(1), "s_profile", "age", age, ts)
        for ts, age in enumerate([" +07", "null", "x", "8"])
    ]
    source = make_source(
        cell_store=[*age_cells, make_cell(key(1), "other", "age", " x")]
    )
    changes_df = jobs.profile_schema_migration(spark, source, out).select(
        "ts", "new_value", "action"
    )
    assert sorted_rows(changes_df) == [
        (0, "7", "changed"),
        (1, None, "dropped"),
        (2, None, "rejected"),
    ]
    assert jobs.profile_schema_migration(
        spark, overlay_outputs(source, out, "cell_store"), out
    ).isEmpty()
    assert sorted_rows(read_published(spark, out, "cell_store").select("value")) == [
        (" x",),
        ("7",),
        ("8",),
    ]
    assert sorted_rows(read_published(spark, out, "migration_quarantine")) == [
        tuple(age_cells[2].values())
    ]

    nested_type_registry = [
        *REGISTRY,
        schema("s_vid", 9, qq={"type": "map", "values": "int"}),
    ]
    with pytest.raises(SchemaError):
        jobs.profile_schema_migration(
            spark, make_source(schema_versions=nested_type_registry), f"{out}-unused"
        )
    assert not Path(f"{out}-unused").exists()


def test_daily_and_backfill_runs_read_published_catalog_tables(
    spark, small_data, make_source, out
):
    jobs.catalog_source_publish(spark, small_data, out, "days", "past")
    registry = {"schema_versions": f"{small_data}/schema_versions.parquet"}
    assert_matches_sql(
        jobs.daily_run(spark, Source("catalog:days", registry)),
        jobs.daily_run,
        small_data,
    )
    assert_matches_sql(
        jobs.backfill_run(spark, Source("catalog:past", registry)),
        jobs.backfill_run,
        small_data,
    )

    other_day_rows = to_multiset(
        spark.table("days.daily_vid").filter(f"day != '{DAY}'")
    )
    corrected_source = make_source(
        daily_vid=[make_account(1, "a"), make_account(2, "b", "x")]
    )
    jobs.catalog_source_publish(spark, corrected_source, out, "days", "past")
    assert (
        to_multiset(spark.table("days.daily_vid").filter(f"day != '{DAY}'"))
        == other_day_rows
    )
    assert sorted_rows(
        spark.table("days.daily_vid").filter(f"day = '{DAY}'").select("qq")
    ) == [("a",)]
    assert sorted_rows(
        read_published(spark, out, "malformed_days").select("qq", "day")
    ) == [("b", "x")]


def test_configured_sender_receives_all_items_on_rerun_after_failure(
    spark, make_source, out, tmp_path, monkeypatch
):
    def send(target: str, batch: list[dict]) -> None:
        (tmp_path / target / uuid4().hex).write_text(json.dumps(batch))

    monkeypatch.setattr(json, "send_for_test", send, raising=False)
    registry = [*REGISTRY, schema("short", 1, "attrivalue")]
    source = make_source(
        daily_vid=[make_account(number, "a") for number in range(3)],
        schema_versions=registry,
    )
    (config_path := tmp_path / "run.conf").write_text(f"""
        source = {source}
        output = {out}
        sender = json:send_for_test
        catalog.hive = true
        index.enabled = true
        index.subject = short
        index.table = search_index
        profile.enabled = true
        profile.target = wide
        profile.batch_size = 2
    """)
    (tmp_path / "reverse_index").mkdir()
    with patch.object(
        SparkSession.Builder,
        "enableHiveSupport",
        autospec=True,
        side_effect=lambda self: self,
    ) as mock_hive:
        with pytest.raises(Exception, match="No such file"):
            main(["daily", DAY, str(config_path)])
        (tmp_path / "wide").mkdir()
        assert main(["daily", DAY, str(config_path)]) == 0
    assert mock_hive.called and Outputs(spark, out).index(
        "search_index"
    ).read().columns == ["phonenum", "attrivalue"]
    assert sorted(
        len(json.loads(path.read_text())) for path in (tmp_path / "wide").iterdir()
    ) == [1, 2]
    assert sorted_rows(read_published(spark, out, "delivery_counts").drop("run")) == [
        ("reverse_index", 3, 1),
        ("wide", 3, 2),
    ]
