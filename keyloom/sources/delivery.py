"""Batched delivery of a run's outputs to external stores that have no Spark connector."""

from collections.abc import Callable
from functools import partial
from itertools import islice
from pkgutil import resolve_name
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.model import BATCH_SIZE
from keyloom.sources.outputs import Outputs

# The name of the built-in sender.
FILES = "files"


class DeliveryResult(NamedTuple):
    items: int
    batches: int


def deliver(
    rows: DataFrame, send: Callable[[list[dict]], object], batch_size: int = BATCH_SIZE
) -> DeliveryResult:
    """Call `send` on the executors with batches of at most `batch_size` rows and return the row and batch counts.

    Each task buffers one batch at a time and never sends an empty one. An error in `send` fails the task.
    Spark's retry resends that task's batches, so the store must upsert by id or key.
    """
    if batch_size < 1:
        raise ValueError(f"the batch size must be positive, got {batch_size}")

    def send_partition(arrow_batches):
        records = (
            record
            for arrow_batch in arrow_batches
            for record in arrow_batch.to_pylist()
        )
        while batch := list(islice(records, batch_size)):
            send(batch)
            yield pa.record_batch({"sent": [len(batch)]})

    row_count, batch_count = (
        rows.mapInArrow(send_partition, "sent bigint")
        .agg(F.sum("sent"), F.count("*"))
        .first()
    )
    return DeliveryResult(row_count or 0, batch_count)


class FileSender:
    """Writes each batch as one Parquet file in the `outbox/<target>` table. A rerun replaces that run's batches."""

    def __init__(self, outputs: Outputs, run: str):
        self._outputs, self._run = outputs, run

    def __call__(self, target: str, rows: DataFrame, batch_size: int) -> DeliveryResult:
        outbox = self._outputs.table(f"outbox/{target}")
        part = outbox.put(rows, self._run, rows_per_file=batch_size)
        return DeliveryResult(
            part.report["rows"], self.sent(target).select("batch_id").distinct().count()
        )

    def sent(self, target: str) -> DataFrame:
        """Read back the rows written by this run, each with its `batch_id`."""
        outbox = self._outputs.table(f"outbox/{target}")
        (part,) = (part for part in outbox.version().parts if part.name == self._run)
        return outbox.read_part(part).withColumn(
            "batch_id", F.col("_metadata.file_name")
        )


def resolve_sender(
    name: str, outputs: Outputs, run: str
) -> Callable[[str, DataFrame, int], DeliveryResult]:
    """Return the sender for `name`, which is either `files` or a `module:function` reference.

    A referenced function takes (target, batch) and must raise if its store rejects the batch.
    """
    if name == FILES:
        return FileSender(outputs, run)
    send = resolve_name(name)
    return lambda target, rows, batch_size: deliver(
        rows, partial(send, target), batch_size
    )
