from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keyloom import jobs
from keyloom.config import IndexOptions, ProfileOptions
from keyloom.operators.records import RejectedRecordError
from keyloom.sources.inputs import Source
from keyloom.sources.outputs import Outputs
from keyloom.sources.registry import SchemaError
from tests.support import to_multiset, overlay_outputs, read_published, sorted_rows
from tests.tables import DAY, REGISTRY, bare, make_cell, key, schema

PREVIOUS_DAY = "20180527"


def make_feed_row(number: int, time: int | None = 5, day: str = DAY, **fields) -> dict:
    return {"phonenum": key(number), "time": time, "day": day, **fields}


def test_rows_are_deduplicated_before_cleaning(spark, make_source):
    rows = [
        make_feed_row(1, qq="a"),
        make_feed_row(1, qq="a"),
        make_feed_row(1, qq=" a"),
        make_feed_row(1, None, wx=" "),
    ]
    source = make_source(daily_vid=rows)
    documents_df = jobs.daily_index_load(spark, source).select(
        "attriname", "attrivalue", "date"
    )
    assert sorted_rows(documents_df) == [
        ("qq", "a", 5),
        ("qq", "a", 5),
        ("weixinNick", "", 0),
    ]
    assert (
        jobs.daily_index_load(
            spark, source, options=IndexOptions(drop_repeats=True)
        ).count()
        == 2
    )


def test_distinct_values_share_document_id_unless_id_basis_is_value(spark, make_source):
    source = make_source(daily_vid=[make_feed_row(1, qq="a"), make_feed_row(1, qq="b")])
    for basis, expected_count in (("label", 1), ("value", 2)):
        documents_df = jobs.daily_index_load(
            spark, source, options=IndexOptions(id_basis=basis)
        )
        assert documents_df.select("id").distinct().count() == expected_count


def test_index_loads_are_idempotent_and_preserve_other_loads(spark, small_data, out):
    loads = [
        lambda: jobs.daily_index_load(spark, small_data, out, PREVIOUS_DAY),
        lambda: jobs.backfill_index_load(spark, small_data, out),
        lambda: jobs.daily_index_load(spark, small_data, out, DAY),
    ]
    first, second, third = (to_multiset(load()) for load in loads)
    loads[0]()
    loads[1]()
    assert (
        to_multiset(read_published(spark, out, "index_store")) == first + second + third
    )
    load_reports = Outputs(spark, out).index().version().loads
    row_counts = [
        load_reports[name]["rows"]
        for name in (f"daily-{PREVIOUS_DAY}", "backfill", f"daily-{DAY}")
    ]
    assert row_counts == [first.total(), second.total(), third.total()]


def test_documents_are_written_in_batches_using_latest_schema(spark, make_source, out):
    tags_type = {
        "type": "array",
        "items": {
            "type": "record",
            "name": "tag",
            "fields": [{"name": "n", "type": "int"}],
        },
    }
    registry = [
        *REGISTRY,
        schema("reverse_index", 3, "id source", tags=["null", tags_type]),
    ]
    source = make_source(
        daily_vid=[make_feed_row(i, qq="a") for i in range(25)],
        schema_versions=registry,
    )
    documents_df = jobs.daily_index_load(
        spark, source, out, options=IndexOptions(batch_size=10)
    )
    string_dtypes = [(name, "string") for name in ("phonenum", "id", "source")]
    assert documents_df.dtypes == [*string_dtypes, ("tags", "array<struct<n:int>>")]
    assert sorted(
        pq.read_metadata(path).num_rows for path in Path(out).rglob("*.parquet")
    ) == [5, 10, 10]


def test_write_error_fails_load(spark, small_data, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Exception, match="file"):
        jobs.daily_index_load(spark, small_data, str(tmp_path / "file"))


def test_daily_load_prunes_other_day_partitions(spark, small_data, tmp_path):
    folder = tmp_path / "daily_vid"
    spark.read.parquet(f"{small_data}/daily_vid.parquet").write.partitionBy(
        "day"
    ).parquet(str(folder))
    for path in (folder / "day=20180530").glob("*.parquet"):
        path.write_text("deliberately corrupted for this test")
    source = Source(small_data, {"daily_vid": str(folder)})
    assert to_multiset(jobs.daily_index_load(spark, source)) == to_multiset(
        jobs.daily_index_load(spark, small_data)
    )


def test_reads_tables_from_catalog_database(spark, small_data):
    spark.sql("CREATE DATABASE history")
    for name in ("raw_usernames", "raw_usernames2"):
        spark.read.parquet(f"{small_data}/{name}.parquet").write.saveAsTable(
            f"history.{name}"
        )
    catalog_df = jobs.backfill_account_load(spark, "catalog:history")
    assert to_multiset(catalog_df) == to_multiset(
        jobs.backfill_account_load(spark, small_data)
    )


def test_later_loads_overwrite_only_matching_cells(spark, make_source, out):
    source = make_source(
        daily_vid=[
            make_feed_row(1, 9, PREVIOUS_DAY, qq="old", wx="stays"),
            make_feed_row(1, 5, DAY, qq="new"),
        ],
        raw_profile=[
            {
                "phonenum": bare(1),
                "name": " As Sent ",
                "updatetime": datetime.fromtimestamp(3, UTC),
            }
        ],
    )
    for _ in range(2):
        jobs.backfill_profile_load(spark, source, out)
        jobs.daily_profile_load(spark, source, out, PREVIOUS_DAY)
        jobs.daily_profile_load(spark, source, out, DAY)
        assert sorted_rows(
            read_published(spark, out, "cell_store").drop("row_key")
        ) == [
            ("s_profile", "name", " As Sent ", 3),
            ("s_profile", "phonenum", key(1), 3),
            ("s_profile", "time", "3", 3),
            ("s_vid", "phonenum", key(1), 5),
            ("s_vid", "qq", "new", 5),
            ("s_vid", "time", "5", 5),
            ("s_vid", "wx", "stays", 9),
        ]
    report = Outputs(spark, out).profiles().version().parts[-1].report
    assert (
        report["s_vid_rows"],
        report["s_vid_sample_key"],
        report["s_passwd_rows"],
    ) == (1, key(1), 0)


@pytest.mark.parametrize(
    "registry, message",
    [
        ([row for row in REGISTRY if row["subject"] != "s_vid"], "no schema"),
        ([*REGISTRY, schema("s_vid", 9, "gone")], "no column 'gone'"),
        (
            [
                *REGISTRY,
                schema("s_vid", 9, qq=["null", {"type": "map", "values": "int"}]),
            ],
            "unsupported type map",
        ),
    ],
)
def test_missing_or_invalid_schema_fails_before_writing(
    spark, make_source, out, registry, message
):
    source = make_source(
        daily_hardware=[make_feed_row(1, imei="1")], schema_versions=registry
    )
    with pytest.raises(SchemaError, match=message):
        jobs.daily_profile_load(spark, source, out)
    assert not Path(out).exists()


def test_union_type_falls_back_to_string_for_blanks_but_not_invalid_numbers(
    spark, make_source
):
    registry = [*REGISTRY, schema("s_profile", 9, age=["null", "int", "string"])]
    rows = [make_feed_row(i, age=age) for i, age in enumerate(["+07", "null", "seven"])]
    cells_df = jobs.daily_profile_load(
        spark, make_source(daily_profile=rows, schema_versions=registry)
    )
    assert sorted_rows(
        cells_df.filter("qualifier = 'age'").select("row_key", "value")
    ) == [(key(0), "7"), (key(1), "null")]


def test_invalid_or_oversize_field_quarantines_entire_record(spark, make_source, out):
    source = make_source(
        daily_profile=[
            make_feed_row(1, age="x", salary="y", name="n"),
            make_feed_row(2, age="7"),
        ],
        daily_vid=[
            make_feed_row(3, qq="é" * 10 + " "),
            make_feed_row(4, qq="é" * 10 + "x"),
        ],
        raw_usernames=[
            {"phonenum": bare(5), "webstite": "x" * 21},
            {"phonenum": bare(6), "qq": "x" * 20},
        ],
    )
    options = ProfileOptions(max_cell_bytes=20)
    jobs.daily_profile_load(spark, source, out, options=options)
    jobs.backfill_account_load(spark, source, out, options)
    assert sorted_rows(
        read_published(spark, out, "cell_store").select("row_key").distinct()
    ) == [(key(n),) for n in (2, 3, 6)]
    quarantine_df = read_published(spark, out, "profile_quarantine")
    assert sorted_rows(
        quarantine_df.select("source_table", "phonenum", "name", "bad_fields")
    ) == [
        ("daily_profile", key(1), "n", ("age", "salary")),
        ("daily_vid", key(4), None, ("qq",)),
        ("raw_usernames", bare(5), None, ("website",)),
    ]


def test_rerun_with_corrected_rows_clears_quarantine(spark, make_source, out):
    for age, rejected_count in (("x", 1), ("7", 0)):
        cells_df = jobs.daily_profile_load(
            spark, make_source(daily_profile=[make_feed_row(1, age=age)]), out
        )
        assert (
            read_published(spark, out, "profile_quarantine").count() == rejected_count
        )
        assert cells_df.isEmpty() == bool(rejected_count)


def test_default_cell_size_limit_is_20_mib(spark, make_source):
    rows = [{"phonenum": bare(i), "address": "x" * (20_971_520 + i)} for i in (0, 1)]
    cells_df = jobs.backfill_profile_load(spark, make_source(raw_profile=rows))
    assert sorted_rows(cells_df.select("row_key").distinct()) == [(key(0),)]


def test_strict_mode_raises_on_invalid_records(spark, make_source, out):
    source = make_source(daily_profile=[make_feed_row(1, age="x")])
    with pytest.raises(RejectedRecordError, match="age"):
        jobs.daily_profile_load(spark, source, out, options=ProfileOptions(strict=True))
    with pytest.raises(RejectedRecordError, match="age"):
        jobs.typed_profile_records(spark, source, out, strict=True)
    assert not Path(out).exists()


@pytest.mark.parametrize(
    "job, store",
    [
        (jobs.index_store_upsert, "index_store"),
        (jobs.profile_store_upsert, "cell_store"),
    ],
)
def test_daily_upsert_is_idempotent(spark, small_data, out, job, store):
    first_run_rows = to_multiset(job(spark, small_data, out).drop("action"))
    rerun_df = job(spark, overlay_outputs(small_data, out, store), out)
    assert to_multiset(rerun_df.drop("action")) == first_run_rows
    assert rerun_df.filter("action IN ('inserted', 'updated')").isEmpty()


def test_gap_fill_preserves_existing_rows_and_is_idempotent(spark, small_data, out):
    added_rows = to_multiset(jobs.backfill_gap_fill(spark, small_data, out))
    existing_rows = to_multiset(spark.read.parquet(f"{small_data}/cell_store.parquet"))
    assert (
        to_multiset(read_published(spark, out, "cell_store"))
        == existing_rows + added_rows
    )
    assert jobs.backfill_gap_fill(
        spark, overlay_outputs(small_data, out, "cell_store"), out
    ).isEmpty()


@pytest.mark.parametrize("days", [(PREVIOUS_DAY, DAY), (DAY, PREVIOUS_DAY)])
def test_versioned_merge_is_independent_of_load_order(spark, make_source, out, days):
    source = make_source(
        daily_hardware=[
            make_feed_row(1, 5, PREVIOUS_DAY, imei="b"),
            make_feed_row(1, 5, imei="a"),
            make_feed_row(1, 2, imei="late"),
        ],
        cell_store=[
            make_cell(key(1), "s_hardware", "imei", "z", 5),
            make_cell(key(1), "s_vid", "qq", "q", 1),
        ],
    )
    jobs.versioned_cell_merge(spark, source, out, days[0])
    jobs.versioned_cell_merge(
        spark, overlay_outputs(source, out, "cell_store"), out, days[1]
    )
    assert sorted_rows(
        read_published(spark, out, "cell_store").select("value", "ts")
    ) == [("b", 5), ("late", 2), ("q", 1)]


def test_rebuilt_stores_can_be_queried(spark, small_data, out):
    jobs.index_full_rebuild(spark, small_data, out)
    jobs.profile_full_rebuild(spark, small_data, out)
    assert sorted_rows(
        read_published(spark, out, "cell_store").select("family").distinct()
    ) == [("s_profile",), ("s_vid",)]
    matches_df = jobs.lookup_with_profile(
        spark, overlay_outputs(small_data, out, "index_store", "cell_store")
    )
    assert matches_df.dropna(subset="name").count()
