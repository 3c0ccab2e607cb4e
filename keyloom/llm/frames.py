"""DataFrame utilities shared by the operators: size-bounded Arrow batches, staging tables, and joins."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.llm.words import to_bytes
from keyloom.sources import files
from keyloom.sources.scratch import new_scratch_path, materialize_counted

# Maximum text bytes and rows that a task processes at a time. A longer text gets its own chunk and is never split.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12

# Operations that deduplicate within a chunk benefit from larger chunks.
WIDE_CHUNK_BYTES = 1 << 22

_MAX_BROADCAST_ROWS = 1 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep row groups small: one row may hold a whole chunk of texts, and a reader buffers a whole row group.
_WORKSPACE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 1 << 24,
    "parquet.page.size.row.check.min": 1,
}


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(F.col(col_name).cast("string"), F.lit(""))
    ).alias(col_name)


def generate_temp_name() -> str:
    return f"_{uuid4().hex[:12]}"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size to fit in `WIDE_CHUNK_BYTES`, unless a size is already configured.

    Spark's default is 64 MB, and a task holds several copies of each batch outside the JVM heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, WIDE_CHUNK_BYTES - CHUNK_BYTES // 4)
    return df


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    _, bounds = to_bytes(texts)
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + CHUNK_ROWS)
        yield slice(start, end)
        start = end


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their `text` column."""
    for batch in batches:
        for chunk in chunks(batch["text"], max_bytes):
            yield batch[chunk]


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is wrapped in `explode` to block predicate pushdown. Spark would otherwise inline its whole
    expression into any filter on the new columns and evaluate it again.
    """
    temp_col = generate_temp_name()
    struct_df = rows.withColumn(temp_col, F.explode(F.array(struct)))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *extra_cols: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns of `schema` by applying `compute` to each chunk of `text` and any `extra_cols`.

    Only those input columns leave the JVM, and nothing is shuffled.
    """
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for chunk in chunks(columns[0], max_bytes):
            values = compute(*(column[chunk] for column in columns))
            arrays = [
                pa.array(value, field.type)
                for value, field in zip(values, fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    return expand_struct(
        limit_arrow_batch_size(docs),
        F.arrow_udf(compute_batch, schema)(sanitize_text(), *extra_cols),
    )


def checkpoint_and_count(
    rows: DataFrame, row_weight: Column | int = 1
) -> tuple[DataFrame, int]:
    """Write `rows` to the shared checkpoint directory, and return the reloaded DataFrame and the sum of `row_weight`.

    The checkpoint survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize_counted(rows, row_weight)


def stage(rows: DataFrame) -> DataFrame:
    return checkpoint_and_count(rows)[0]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like `stage` that also accepts partition columns. Its tables are deleted on exit."""
    workspace_dir = new_scratch_path(spark, "workspace")

    def stage_temp_table(rows: DataFrame, *partition_by: str) -> DataFrame:
        path = f"{workspace_dir}/{uuid4().hex}"
        with _enable_shuffle_cleanup(spark):
            rows.write.options(**_WORKSPACE_OPTIONS).parquet(
                path, partitionBy=list(partition_by)
            )
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield stage_temp_table
    finally:
        files.remove_now(spark, workspace_dir)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def fits_broadcast(narrow: DataFrame, most_rows: int) -> bool:
    """Return whether broadcasting is enabled and a table of up to `most_rows` rows is small enough for it.

    Assumes that `narrow` has only a few numeric columns.
    """
    is_disabled = narrow.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not is_disabled and most_rows <= _MAX_BROADCAST_ROWS


def broadcast_if_few(narrow: DataFrame, most_rows: int) -> DataFrame:
    """Add a broadcast hint if the table fits, to avoid shuffling the texts or sets on the other side of the join."""
    return F.broadcast(narrow) if fits_broadcast(narrow, most_rows) else narrow


def skew_join_aggregate(
    rows: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a per-key aggregate on an integer join key that may be skewed.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. Joining on
    the bitwise complement of the key forces a separate shuffle after the aggregation.
    """
    temp_col = generate_temp_name()
    return rows.join(
        agg_df.withColumnRenamed(join_key, temp_col),
        F.bitwise_not(join_key) == F.bitwise_not(temp_col),
        how,
    ).drop(temp_col)
