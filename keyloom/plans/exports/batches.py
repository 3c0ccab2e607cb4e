"""Exports in bounded-size batches, for bulk loaders and serving stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.numbers import row_index_in_partition, integer_divide
from keyloom.model import BATCH_SIZE, CELL_KEY_COLUMNS, ENTRY_COLUMNS, VALUE_COLUMNS
from keyloom.operators.cells import get_current_cells
from keyloom.operators.ordering import with_offset, with_position
from keyloom.operators.skew import collect_top_n_per_group, lookup_join
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs
from keyloom.sources.scratch import materialize, materialize_counted

POSTING_CHUNK_SIZE = 256

# Posting lists longer than this use a distributed sort, regardless of the chunk size.
_MAX_COLLECTED_LENGTH = 256

# Each write task leaves one partial batch. Allow this many, or one in twenty batches if that is more.
_SHORT_BATCHES = 256
_BATCHES_PER_SHORT_BATCH = 20


def index_export_batches(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    batch_size: int = BATCH_SIZE,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the index partitioned by `batch_id`, with one file per batch of documents.

    No shuffle is needed: each task splits its documents into full batches and a final partial batch.
    """
    documents = Inputs(spark, source).index()
    max_tasks = max(
        _SHORT_BATCHES, documents.count() // (batch_size * _BATCHES_PER_SHORT_BATCH)
    )
    batch_id = F.concat_ws(
        "-",
        F.spark_partition_id(),
        integer_divide(row_index_in_partition(), batch_size),
    )
    batched = documents.coalesce(max_tasks).withColumn("batch_id", batch_id)
    table = Outputs(spark, out).table("index_export")
    return table.replace(batched, partition_by=["batch_id"], file_format=file_format)


def cell_bulk_load_batches(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split the current cells into consecutive batches of whole records, in key order, for a sorted store.

    A record consists of the cells of one row key and family. Writes one directory of sorted cells per
    batch and returns each record's batch number, offset within the batch and size.
    """
    record_key = ["row_key", "family"]
    cells = materialize(get_current_cells(Inputs(spark, source).cells()))
    record_sizes = cells.groupBy(*record_key).agg(
        F.count("*").alias("cell_count"),
        F.sum(F.octet_length("value")).alias("value_bytes"),
    )
    records = with_position(record_sizes, record_key).select(
        *record_key,
        integer_divide(F.col("position"), batch_size).alias("batch_no"),
        (F.col("position") % batch_size).cast("int").alias("batch_offset"),
        "cell_count",
        "value_bytes",
    )
    # Old versions have already been dropped, so a record has at most one cell per field in its family.
    batched = cells.join(records.select(*record_key, "batch_no"), record_key)
    sorted_cells = batched.repartition("batch_no").sortWithinPartitions(
        "batch_no", *CELL_KEY_COLUMNS
    )
    Outputs(spark, out).table("cell_batches").replace(
        sorted_cells, partition_by=["batch_no"]
    )
    return records


def index_posting_lists(
    spark: SparkSession,
    source: Source | str,
    out: str | None = None,
    chunk_size: int = POSTING_CHUNK_SIZE,
) -> DataFrame:
    """Write the sorted keys of each indexed value in bounded-size chunks, partitioned by label.

    `key_count` is the value's total number of keys across all chunks. Nearly all values fit in one
    chunk, which is collected directly; only the longer posting lists need a distributed sort.
    """
    documents = Inputs(spark, source).index().select(*ENTRY_COLUMNS)
    list_size = F.size("phonenums")
    collect_limit = min(chunk_size, _MAX_COLLECTED_LENGTH)
    top_keys = collect_top_n_per_group(
        documents.distinct(),
        VALUE_COLUMNS,
        ["phonenum"],
        collect_limit + 1,
        phonenums="phonenum",
    )
    top_keys, long_list_count = materialize_counted(top_keys, list_size > collect_limit)
    chunks = top_keys.filter(list_size <= collect_limit).select(
        *VALUE_COLUMNS,
        F.lit(0).alias("chunk_no"),
        "phonenums",
        list_size.cast("bigint").alias("key_count"),
    )
    if long_list_count:
        frequent_values = materialize(
            top_keys.filter(list_size > collect_limit).select(*VALUE_COLUMNS)
        )
        postings = lookup_join(
            documents, frequent_values, VALUE_COLUMNS, "left_semi"
        ).distinct()
        chunks = chunks.unionByName(_sorted_chunks(postings, chunk_size))
    table = Outputs(spark, out).table("posting_lists")
    return table.replace(
        chunks.sortWithinPartitions(*VALUE_COLUMNS, "chunk_no"),
        partition_by=["attriname"],
    )


def _sorted_chunks(postings: DataFrame, chunk_size: int) -> DataFrame:
    numbered = with_offset(postings, ["phonenum"], within=VALUE_COLUMNS)
    return numbered.groupBy(
        *VALUE_COLUMNS,
        integer_divide(F.col("offset"), chunk_size).cast("int").alias("chunk_no"),
    ).agg(
        F.sort_array(F.collect_list("phonenum")).alias("phonenums"),
        F.max("total").alias("key_count"),
    )
