"""Tests that streaming results match a full batch run after incremental input, a failure and a replay."""

import random
from pathlib import Path

import pytest

from keyloom import jobs
from keyloom.expected import get_expected_sql
from keyloom.model import DAILY_FEEDS
from keyloom.sources.inputs import Source
from keyloom.streaming.runner import Pace
from tests import tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_published,
    sorted_rows,
    run_sql,
    stop_before_publishing,
)
from tests.tables import DAY, key

STREAMS = {
    jobs.stream_index_load: "index_store",
    jobs.stream_new_values: "new_values",
    jobs.stream_standing_lookups: "standing_hits",
    jobs.stream_profile_upsert: "account_profiles",
    jobs.stream_sim_changes: "latest_sims",
    jobs.stream_feed_match: "feed_matches",
    jobs.stream_hourly_feed_health: "feed_health",
}


class FeedSimulator:
    """Write edge-case rows in random order to initially empty feed directories, one file at a time."""

    def __init__(self, folder: Path, base_source: str):
        self.folder = folder
        self.rows = {
            feed.table: tables.generate_edge_case_rows()[feed.table]
            for feed in DAILY_FEEDS
        }
        for name, rows in self.rows.items():
            (folder / name).mkdir()
            random.Random(name).shuffle(rows)
        self.source = Source(
            base_source, {name: str(folder / name) for name in self.rows}
        )

    def deliver(self, file_index: int, of: int) -> None:
        for name, rows in self.rows.items():
            tables.write_file(
                self.folder / name / f"{file_index}.parquet", name, rows[file_index::of]
            )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_output_is_exactly_once_across_failures_and_replays(
    spark, odd_data, tmp_path, out, job
):
    simulator = FeedSimulator(tmp_path, odd_data)
    assert job(spark, simulator.source, out).isEmpty()
    simulator.deliver(0, of=4)
    assert not job(spark, simulator.source, out).isEmpty()

    # Fail one micro-batch twice: before publishing, then after publishing but before the checkpoint commit.
    simulator.deliver(1, of=4)
    with stop_before_publishing(STREAMS[job]):
        job(spark, simulator.source, out)
    with stop_before_publishing(STREAMS[job], publish=True):
        job(spark, simulator.source, out)

    simulator.deliver(2, of=4)
    simulator.deliver(3, of=4)
    result_df = job(spark, simulator.source, out, Pace(files_per_batch=1))
    if job is jobs.stream_new_values:
        # Ignore the date, since the observation it comes from depends on arrival order.
        assert to_multiset(result_df.drop("date")) == to_multiset(
            run_sql(odd_data, get_expected_sql(job)).drop_columns("date")
        )
    else:
        assert_matches_sql(result_df, job, odd_data)


def test_micro_batch_writes_only_changed_keys(spark, tmp_path, out):
    def ingest_batch(file_index: int, *rows: dict) -> None:
        tables.write_file(
            tmp_path / "daily_vid" / f"{file_index}.parquet",
            "daily_vid",
            [row | {"day": DAY} for row in rows],
        )
        jobs.stream_profile_upsert(spark, str(tmp_path), out)

    ingest_batch(
        0,
        {"phonenum": key(1), "qq": "new", "time": 9},
        {"phonenum": key(2), "qq": "other", "time": 1},
    )
    ingest_batch(1, {"phonenum": key(1), "qq": "late", "wx": "first", "time": 5})
    assert sorted_rows(
        read_published(spark, out, "account_profiles").select(
            "row_key", "qq", "wx", "last_time"
        )
    ) == [(key(1), "new", "first", 9), (key(2), "other", None, 1)]
    assert spark.read.parquet(f"{out}/account_profiles/_data/*").count() == 3


def test_streamed_documents_are_appended_to_batch_loaded_index(spark, small_data, out):
    original_conf = spark.conf.getAll
    batch_rows = to_multiset(jobs.backfill_index_load(spark, small_data, out))
    streamed_rows = to_multiset(
        jobs.stream_index_load(spark, small_data, out).drop("day")
    )
    assert (
        to_multiset(read_published(spark, out, "index_store"))
        == batch_rows + streamed_rows
    )
    assert spark.conf.getAll == original_conf


def test_new_values_stream_excludes_index_from_state(spark, small_data, out):
    jobs.stream_new_values(spark, small_data, out)
    (source_log_dir,) = Path(out, "_streams/new-values/sources").iterdir()
    assert "daily_vid" in (source_log_dir / "0").read_text()
