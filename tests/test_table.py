from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keyloom.sources import files, scratch
from keyloom.sources.scratch import create_literal_df
from keyloom.sources.table import Table, batch_name
from keyloom.streaming import runner
from tests.support import sorted_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, "k string, v int")


def test_rerun_overwrites_only_the_named_load(spark, out, rows):
    table = Table(spark, out)
    table.put(rows(("a", 1)), "first")
    table.put(rows(("b", 2)), "second")
    table.put(rows(("a", 3)), "first")
    assert sorted_rows(table.read()) == [("a", 3), ("b", 2)]
    assert table.loads() == {"first", "second"}


def test_later_load_takes_precedence_over_rerun_of_earlier_load(spark, out, rows):
    table = Table(spark, out, key=["k"])
    table.put(rows(("a", 9), ("b", 9)), "first")
    table.put(rows(("a", 2)), "second")
    table.put(rows(("a", 9), ("b", 9)), "first")
    assert sorted_rows(Table(spark, out).read()) == [("a", 2), ("b", 9)]


@pytest.mark.parametrize("later_loads", [1, 40])
def test_corrected_rerun_is_independent_of_later_load_count(
    spark, out, rows, later_loads
):
    table = Table(spark, out, key=["k"])
    table.put(rows(("uncovered", 1)), "earlier")
    table.put(
        rows(("corrected", 0), ("bogus", 0), ("uncovered", 0), ("overwritten", 0)),
        "day",
    )
    for i in range(later_loads):
        table.put(rows(("overwritten", 3)), f"later{i}")
    table.put(rows(("corrected", 2), ("overwritten", 2)), "day")
    assert sorted_rows(table.read()) == [
        ("corrected", 2),
        ("overwritten", 3),
        ("uncovered", 1),
    ]


def test_rerun_overwrites_its_rows_after_compaction(spark, out, rows):
    table = Table(spark, out)
    table.put(rows(("a", 1), ("same", 1)), "first")
    table.put(rows(("same", 1)), "second")
    for value in (2, 3):
        table.merge()
        table.put(rows(("a", value)), "first")
        assert sorted_rows(table.read()) == [("a", value), ("same", 1)]


@pytest.mark.parametrize("key", [(), ("k",)], ids=["appends", "upserts"])
def test_compaction_bounds_part_count_across_micro_batches(
    spark, out, rows, monkeypatch, key
):
    monkeypatch.setattr(runner, "_MOST_PARTS", 4)
    table = Table(spark, out, key)
    batches = [(f"k{batch_id % 7}", batch_id) for batch_id in range(20)]
    for batch_id, row in enumerate(batches):
        for _ in range(2 if batch_id % 4 == 0 else 1):
            table.put(rows(row), "" if key else batch_name("stream", batch_id))
            runner.compact_small_parts(table)
    assert len(table.version().parts) <= 4 and len(table.loads()) <= 1
    assert sorted_rows(table.read()) == sorted(
        dict(batches).items() if key else batches
    )


def test_timestamped_upsert_preserves_earlier_versions(spark, out, rows):
    table = Table(spark, out, key=["k"], time="v")
    table.replace(rows(("a", 1), ("a", 5), ("a", 9)))
    table.put(rows(("a", 5)))
    assert sorted_rows(table.read()) == [("a", 1), ("a", 5)]


@pytest.mark.parametrize(
    "place, partition_by", [("", []), ("", ["k"]), (".parquet", [])]
)
def test_plain_parquet_at_table_path_becomes_first_part(
    spark, out, rows, place, partition_by
):
    rows(("a", 1)).write.partitionBy(*partition_by).parquet(out + place)
    table = Table(spark, out)
    table.put(rows(("b", 2)), "load")
    assert sorted_rows(table.read().select("k", "v")) == [("a", 1), ("b", 2)]
    assert table.unused_folders() == []
    table.replace(table.read())
    assert [
        folder
        for folder in table.unused_folders()
        if "/_data/" not in folder and folder != out
    ]


def test_upsert_preserves_all_versions_of_other_keys(spark, out, rows):
    table = Table(spark, out, key=["k"])
    table.replace(rows(("a", 1), ("a", 2), ("b", 1), ("b", 2)))
    table.put(rows(("a", 0), ("c", 0)))
    assert sorted_rows(table.read()) == [("a", 0), ("b", 1), ("b", 2), ("c", 0)]


def test_failed_write_raises_and_leaves_table_unchanged(spark, out, rows):
    table = Table(spark, out)
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(100).select(
                F.when(F.col("id") == 99, F.raise_error("disk full")).otherwise(1)
            )
        )
    assert sorted_rows(table.read()) == [("a", 1)]


def test_table_can_be_overwritten_by_query_that_reads_it(spark, out, rows):
    table = Table(spark, out)
    snapshot_df = table.replace(rows(("a", 1)))
    (old_folder,) = table.folders()
    table.replace(snapshot_df.withColumn("v", F.col("v") + 1))
    assert sorted_rows(table.read()) == [("a", 2)]
    assert sorted_rows(snapshot_df) == [("a", 1)]
    assert table.unused_folders() == [old_folder]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_partition_values_round_trip(spark, out, rows, file_format):
    pairs = [("", 1), ("007", 2), ("a/b=c", 3)]
    assert (
        sorted_rows(
            Table(spark, out).replace(
                rows(*pairs), partition_by=["k"], file_format=file_format
            )
        )
        == pairs
    )


def test_reading_unpublished_table_fails(spark, out, rows):
    Table(spark, out).stage(rows(("a", 1)))
    with pytest.raises(FileNotFoundError):
        Table(spark, out).read()


def test_second_write_to_same_version_is_rejected(spark, out):
    files.create_text(spark, out, "1.json", "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, out, "1.json", "second")
    assert files.read_text(spark, f"{out}/1.json") == "first"


def test_staged_rewrite_does_not_discard_concurrent_load(spark, out, rows):
    staged_rewrite = Table(spark, out).stage(rows(("a", 1)))
    Table(spark, out).put(rows(("b", 2)), "meanwhile")
    with pytest.raises(FileExistsError):
        Table(spark, out).publish(staged_rewrite)
    assert sorted_rows(Table(spark, out).read()) == [("b", 2)]


def test_rewrite_from_stale_snapshot_fails(spark, out, rows):
    table = Table(spark, out)
    table.put(rows(("a", 1)))
    snapshot_df = table.read()
    table.put(rows(("b", 2)), "meanwhile")
    with pytest.raises(FileExistsError):
        table.replace(snapshot_df)
    assert sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_intermediate_tables_are_materialized_in_checkpoint_dir(spark, rows):
    materialized_df, count = scratch.materialize_counted(
        rows(("a", 1), ("b", 2)), F.col("v") > 1
    )
    assert count == 1
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(path.startswith(checkpoint_uri) for path in materialized_df.inputFiles())
