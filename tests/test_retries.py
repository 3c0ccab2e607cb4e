"""Test that results are unchanged when tasks fail midway and are retried, as on executor loss."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from keyloom import jobs
from keyloom.sources.inputs import Source
from keyloom.sources.outputs import Outputs
from tests.support import use_cluster_settings, assert_matches_sql, to_multiset


@pytest.fixture
def failing_once(spark, odd_data, tmp_path):
    """Yield a factory for edge-case sources with injected task failures.

    On its first attempt, every task that reads the given table emits its rows and then fails.
    """
    marker_path = str(tmp_path / "failed")

    def read_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            Path(marker_path).touch()
            raise OSError("stopped by the test")

    def make_failing_source(table: str) -> Source:
        df = spark.read.parquet(f"{odd_data}/{table}.parquet")
        df.mapInArrow(read_then_fail, df.schema).createOrReplaceTempView("failing")
        return Source(odd_data, {table: "catalog:failing"})

    yield make_failing_source
    assert Path(marker_path).exists()


def test_export_writes_and_counts_each_document_exactly_once(
    spark, odd_data, failing_once, out
):
    exported_df = jobs.index_export_batches(
        spark, failing_once("index_store"), out, batch_size=500
    )
    documents = to_multiset(spark.read.parquet(f"{odd_data}/index_store.parquet"))
    assert to_multiset(exported_df.drop("batch_id")) == documents
    (part,) = Outputs(spark, out).table("index_export").version().parts
    assert part.report["rows"] == documents.total()


@pytest.mark.parametrize(
    "job, table",
    [(jobs.backfill_run, "raw_usernames"), (jobs.reverse_lookup, "index_store")],
)
def test_counts_and_salted_joins_are_unaffected_by_retries(
    spark, odd_data, failing_once, job, table
):
    with use_cluster_settings(spark):
        assert_matches_sql(job(spark, failing_once(table)), job, odd_data)
