import hashlib
import json
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from keyloom import jobs
from keyloom.sources.outputs import Outputs
from tests.support import (
    use_cluster_settings,
    to_multiset,
    plans_run,
    read_published,
    sorted_rows,
)
from tests.tables import DAY, bare, make_cell, key


def current_data_folder(spark, output_dir: str, name: str) -> Path:
    (folder,) = Outputs(spark, output_dir).table(name).folders()
    return Path(folder)


def test_index_export_fills_batches_and_writes_one_file_each(spark, odd_data, out):
    jobs.index_export_batches(spark, odd_data, out, batch_size=7)
    exported_df = jobs.index_export_batches(spark, odd_data, out, batch_size=100)
    documents = to_multiset(spark.read.parquet(f"{odd_data}/index_store.parquet"))
    assert (
        to_multiset(exported_df.drop("batch_id"))
        == to_multiset(read_published(spark, out, "index_export").drop("batch_id"))
        == documents
    )
    paths = list(current_data_folder(spark, out, "index_export").rglob("*.parquet"))
    batch_sizes = {
        path.parent.name.removeprefix("batch_id="): pq.read_metadata(path).num_rows
        for path in paths
    }
    assert len(batch_sizes) == len(paths)
    assert batch_sizes == dict(exported_df.groupBy("batch_id").count().collect())
    assert sorted(batch_sizes.values()) == [documents.total() % 100] + [100] * (
        documents.total() // 100
    )


def test_batch_count_is_bounded_with_many_small_input_files(spark, odd_data, tmp_path):
    spark.read.parquet(f"{odd_data}/index_store.parquet").repartition(
        300
    ).write.parquet(str(tmp_path / "index_store"))
    spark.conf.set("spark.sql.files.minPartitionNum", 1000)
    try:
        assert (
            jobs.index_export_batches(spark, str(tmp_path))
            .select("batch_id")
            .distinct()
            .count()
            <= 256
        )
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_empty_index_exports_no_batches(spark, empty_data, out):
    jobs.index_export_batches(spark, empty_data, out)
    assert not list(Path(out).rglob("*.parquet"))


def test_cell_batches_are_contiguous_sorted_and_do_not_split_records(
    spark, odd_data, out
):
    with use_cluster_settings(spark):
        records = sorted_rows(
            jobs.cell_bulk_load_batches(spark, odd_data, out, batch_size=25)
        )
    assert [record[2:4] for record in records] == [
        divmod(i, 25) for i in range(len(records))
    ]
    cells = []
    batch_by_record = {record[:2]: record[2] for record in records}
    for batch_no in range(records[-1][2] + 1):
        (path,) = (
            current_data_folder(spark, out, "cell_batches") / f"batch_no={batch_no}"
        ).glob("*.parquet")
        batch = [
            (row["row_key"], row["family"], row["qualifier"])
            for row in pq.ParquetFile(path).read().to_pylist()
        ]
        assert {batch_by_record[cell_key[:2]] for cell_key in batch} == {batch_no}
        cells += batch
    assert cells == sorted(set(cells))
    assert len(cells) == sum(record[4] for record in records)


def test_output_tables_have_expected_partitions(spark, odd_data, out):
    for job, table, partition in [
        (jobs.index_posting_lists, "posting_lists", "attriname=imei"),
        (jobs.daily_change_feed, "profile_changes", f"day={DAY}"),
        (
            jobs.daily_key_quarantine,
            "key_quarantine",
            f"source_table=daily_vid/day={DAY}",
        ),
    ]:
        job(spark, odd_data, out)
        assert (
            job(spark, odd_data, out).count()
            == read_published(spark, out, table).count()
        )
        assert (current_data_folder(spark, out, table) / partition).is_dir()
    assert {"qq", "slots", "digest", "idcard"} < set(
        read_published(spark, out, "key_quarantine").columns
    )


def test_typed_and_quarantined_records_are_written_to_separate_tables(
    spark, make_source, out
):
    rows = [
        {"phonenum": key(1), "age": " 7", "day": DAY},
        {"phonenum": key(2), "age": "7.5", "day": DAY},
    ]
    jobs.typed_profile_records(spark, make_source(daily_profile=rows), out)
    assert sorted_rows(
        read_published(spark, out, "typed_profiles").select("phonenum", "age")
    ) == [(key(1), 7)]
    quarantine_df = read_published(spark, out, "typed_profiles_quarantine")
    assert sorted_rows(
        quarantine_df.selectExpr("phonenum", "age", "as_sent.age AS sent")
    ) == [(key(2), None, "7.5")]


def test_cell_size_check_quarantines_entire_rows(spark, make_source, out):
    rows = [
        {"phonenum": "bad key", "qq": "q", "webstite": "é" * 3},
        {"phonenum": bare(1), "webstite": "x" * 5},
    ]
    report_df = jobs.cell_size_check(
        spark, make_source(raw_usernames=rows), out, max_cell_bytes=5
    )
    assert sorted_rows(report_df.filter("oversize_count > 0")) == [
        ("raw_usernames", "webstite", 2, 11, 6, 0, 1)
    ]
    assert sorted_rows(
        read_published(spark, out, "oversize_quarantine").select("phonenum", "qq")
    ) == [("bad key", "q")]


def test_device_documents_support_custom_target_schema(spark, make_source, out):
    source = make_source(
        daily_hardware=[
            {"phonenum": key(1), "slots": [{"slot": 2, "state": "ready"}], "day": DAY}
        ]
    )
    jobs.nested_device_documents(
        spark, source, out, "slots array<struct<state: string>>, day string", "json"
    )
    (path,) = current_data_folder(spark, out, "device_documents").glob("*.json")
    assert json.loads(path.read_text()) == {"slots": [{"state": "ready"}], "day": DAY}


def test_wide_profiles_contain_latest_cell_for_each_schema_field(spark, odd_data):
    latest_cells = defaultdict(dict)
    for row in sorted(
        pq.read_table(f"{odd_data}/cell_store.parquet").to_pylist(),
        key=lambda row: row["ts"],
    ):
        latest_cells[row["row_key"]].setdefault(row["family"], {})[row["qualifier"]] = (
            row["value"]
        )
    profiles = jobs.wide_profiles(spark, odd_data).toArrow().to_pylist()
    assert Counter(profile["row_key"] for profile in profiles) == Counter(
        list(latest_cells)
    )
    for profile in profiles:
        families = latest_cells[profile.pop("row_key")]
        for family, fields in profile.items():
            assert fields == (
                {name: families[family].get(name) for name in fields}
                if family in families
                else None
            )
    assert "dualSim" in next(
        profile["s_hardware"] for profile in profiles if profile["s_hardware"]
    )


def test_masked_export_does_not_leak_keys_or_secret(spark, make_source, out):
    secret = "made-up-for-this-test"
    source = make_source(
        cell_store=[
            make_cell(key(1), "s_profile", name, key(1))
            for name in ("phonenum", "idcard")
        ]
    )
    with plans_run(spark) as plans:
        exported_df = jobs.masked_profile_export(spark, source, out, secret)
    assert (
        exported_df.first().pseudonym
        == hashlib.sha256(f"{secret}{key(1)}".encode()).hexdigest()
    )
    assert bare(1) not in str(exported_df.collect())
    assert "sha2" in "".join(plans) and secret not in "".join(plans)
    assert not any(
        secret.encode() in path.read_bytes()
        for path in Path(out).rglob("*")
        if path.is_file()
    )
