"""Shared test helpers for comparing rows and running a job's reference SQL in DuckDB."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from keyloom.expected import get_expected_sql
from keyloom.sources import files
from keyloom.sources.inputs import Source
from keyloom.sources.table import Table

TABLES = (
    "daily_hardware",
    "daily_passwd",
    "daily_profile",
    "daily_vid",
    "raw_profile",
    "raw_usernames",
    "raw_usernames2",
    "index_store",
    "cell_store",
    "schema_versions",
    "store_requests",
    "owner_labels",
)

# Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return pa.table(connection.sql(sql))


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(_normalize_value(row) for row in _as_arrow(data).to_pylist())


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        to_multiset(df).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return Table(spark, f"{output_dir}/{name}").read()


def overlay_outputs(source: str, output_dir: str, *table_names: str) -> Source:
    """Return a Source that reads the named tables from `output_dir` and all others from `source`."""
    return Source(source, {name: f"{output_dir}/{name}" for name in table_names})


def assert_matches_sql(
    result: DataFrame | pa.Table, job: Callable, folder: Path | str
) -> int:
    """Assert that the result's columns, types and rows match the job's reference SQL, and return the row count."""
    actual = _as_arrow(result)
    expected = run_sql(folder, get_expected_sql(job))
    assert _normalize_fields(actual.schema) == _normalize_fields(expected.schema)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra: {_format_sample(actual_rows - expected_rows)}, missing: {_format_sample(expected_rows - actual_rows)}"
    return actual.num_rows


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def use_cluster_settings(spark: SparkSession):
    return settings(spark, CLUSTER_SETTINGS)


@contextmanager
def stop_before_publishing(
    table: str, after: int = 0, publish: bool = False
) -> Iterator[None]:
    """Inject a failure between writing a table's files and committing them, and assert that the job raises.

    The first `after` commits to the table succeed. With `publish`, the job fails just after the commit instead.
    """
    create_text, attempts = files.create_text, count()

    def failing_create_text(
        spark: SparkSession, folder: str, name: str, text: str
    ) -> None:
        should_fail = folder.endswith(f"/{table}/_versions") and next(attempts) >= after
        if publish or not should_fail:
            create_text(spark, folder, name, text)
        if should_fail:
            raise OSError("stopped by the test")

    with patch.object(files, "create_text", failing_create_text), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with each query's physical plan, as Spark's event log would record it."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 50), 50
        )
        return [executions.apply(i) for i in range(executions.size())]

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    plans = []
    with settings(spark, {"spark.sql.ui.explainMode": "formatted"}):
        yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_id
    ]


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _format_sample(rows: Counter) -> str:
    return f"{rows.total()} {str(list(rows)[:3])[:600]}"


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return value.timestamp() if isinstance(value, datetime) else value


def _normalize_fields(fields) -> list:
    return [(field.name, _normalize_type(field.type)) for field in fields]


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_struct(data_type):
        return _normalize_fields(data_type)
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return [_normalize_type(data_type.value_type)]
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )
