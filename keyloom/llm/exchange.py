"""A packed shuffle for small records, of which a corpus has about one per word.

With one Spark row per record, row overhead would far exceed the actual work. Instead, all records from one
chunk of text that fall in the same hash bucket are shuffled as a single row. Each field is packed into a
binary column, which Spark copies in bulk instead of element by element.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import run_bounds, scale_to_range
from keyloom.llm.frames import WIDE_CHUNK_BYTES, iter_chunks, limit_arrow_batch_size
from keyloom.llm.words import from_bytes, to_bytes

# Sorted, distinct hashes, plus one array per field with a value for each hash.
Records = tuple[np.ndarray, Sequence[np.ndarray]]

_RECORDS_PER_BUCKET = 1 << 20
_MOST_RECORDS_HELD = 2 * _RECORDS_PER_BUCKET
_BUCKETS_PER_PARTITION = 4
_NUMPY_DTYPES = {"long": np.int64, "int": np.int32, "boolean": np.bool_}


def to_binary(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.BinaryArray:
    """Pack `values` into an Arrow binary column, with one row per range in `bounds`, or a single row by default."""
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    return from_bytes(
        np.ascontiguousarray(values).view(np.uint8),
        bounds * values.itemsize,
        pa.binary(),
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column created by `to_binary` into flat values of dtype `kind` and their row bounds."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    data, bounds = to_bytes(column.cast(pa.binary()))
    return data.view(kind), bounds // np.dtype(kind).itemsize


def reduce_by_hash(
    docs: DataFrame,
    fields: Mapping[str, str],
    emit: Callable[[pa.RecordBatch], Records],
    merge: Callable[..., Records],
    report: Callable[..., pa.RecordBatch],
    schema: str,
    expected_records: float,
    reports_early: bool = False,
) -> DataFrame:
    """Map each chunk of `docs` to records with `emit`, shuffle them by hash, and reduce each bucket.

    `report` receives the `fields` of one bucket, about a million records, and returns rows of `schema`. A hot
    key contributes one record per chunk. Even those may not fit in memory, so a task whose buffer overflows
    compacts it with `merge`; with `reports_early`, it calls `report` on the buffer first.

    A DataFrame without a `text` column is assumed to hold packed records already, and each batch is one chunk.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        _BUCKETS_PER_PARTITION * num_partitions,
        math.ceil(expected_records / _RECORDS_PER_BUCKET),
    )
    dtypes = {name: _NUMPY_DTYPES[sql_type] for name, sql_type in fields.items()}
    has_text = "text" in docs.columns

    def pack_records(batches):
        for chunk in iter_chunks(batches, WIDE_CHUNK_BYTES) if has_text else batches:
            hashes, columns = emit(chunk)
            bucket_ids = scale_to_range(hashes, num_buckets)
            bucket_bounds = run_bounds(bucket_ids)
            typed_columns = (
                column.astype(dtype, copy=False)
                for column, dtype in zip(columns, dtypes.values(), strict=True)
            )
            packed_columns = [
                to_binary(column, bucket_bounds) for column in typed_columns
            ]
            yield pa.record_batch(
                [bucket_ids[bucket_bounds[:-1]], *packed_columns], ["bucket", *dtypes]
            )

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, records_since_merge = [], 0
        for batch in batches:
            buffer.append(
                [from_binary(batch[name], dtype)[0] for name, dtype in dtypes.items()]
            )
            records_since_merge += len(buffer[-1][0])
            if records_since_merge > _MOST_RECORDS_HELD:
                columns = [np.concatenate(parts) for parts in zip(*buffer)]
                if reports_early:
                    yield report(*columns)
                buffer, records_since_merge = [merge(*columns)[1]], 0
        yield report(*(np.concatenate(parts) for parts in zip(*buffer)))

    shuffle_schema = ", ".join(["bucket long", *(f"{name} binary" for name in fields)])
    return (
        limit_arrow_batch_size(docs)
        .mapInArrow(pack_records, shuffle_schema)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )


def estimate_word_count(docs: DataFrame) -> float:
    """Estimate the total number of words in the `text` column from its size in bytes."""
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / 6
