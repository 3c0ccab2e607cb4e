"""Output tables that jobs write to."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.model import (
    CELL_KEY_COLUMNS,
    ERASURE_RECEIPTS,
    INDEX_TABLE,
    NUMBER,
    PROFILE_TABLE,
)
from keyloom.sources import files
from keyloom.sources.inputs import CATALOG, Inputs, Source
from keyloom.sources.scratch import new_scratch_path
from keyloom.sources.table import LOAD, Part, Table


class Outputs:
    """A directory of published tables that downstream jobs can use as their source.

    If `folder` is omitted, a new directory under `spark.checkpoint.dir` is used, which allows a dry run
    without modifying live tables.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, key: Sequence[str] = (), precedence: str = LOAD
    ) -> Table:
        return Table(self.spark, self.path(name), key, precedence)

    def index(self, name: str = INDEX_TABLE) -> Table:
        """Return the reverse index table, which holds the documents from all loads."""
        return self.table(name)

    def profiles(self, name: str = PROFILE_TABLE) -> Table:
        """Return the profile table. A newly loaded cell becomes current; versions with earlier timestamps are kept."""
        return Table(self.spark, self.path(name), CELL_KEY_COLUMNS, time="ts")

    def inputs(self, source: Source | str) -> Inputs:
        """Return the inputs for a load into this directory, with its erased subscribers filtered out of the feeds."""
        return Inputs(self.spark, source, self.erased())

    def erased(self) -> DataFrame | None:
        """Return the phone numbers of subscribers erased from these tables, or None if no erasure has run."""
        receipts = self.table(ERASURE_RECEIPTS)
        return receipts.read().select(NUMBER) if receipts.exists() else None

    def continued(self, source: Source | str) -> Source:
        """Return `source` with its index and profile tables overridden by any that exist in this directory."""
        source = Source.of(source)
        overrides = {
            name: self.path(name)
            for name in (INDEX_TABLE, PROFILE_TABLE)
            if self.table(name).exists()
        }
        return Source(source.default, {**source.tables, **overrides})


class Rewrite:
    """A table that a job reads from its source and republishes.

    Publishing fails if a concurrent load commits to the output after this object is created. `rows` includes
    the metadata columns: if the job preserves `LOAD`, a later rerun of a load can still identify its rows.
    """

    def __init__(self, inputs: Inputs, outputs: Outputs, name: str):
        self.table = outputs.table(name)
        self.table.begin()
        location = inputs.location(name)
        self.in_place = not location.startswith(CATALOG) and files.is_same_path(
            inputs.spark, location.removesuffix(".parquet"), self.table.path
        )
        if self.in_place:
            self.rows = self.table.read(bookkeeping=True)
        else:
            self.rows = inputs.table(name, bookkeeping=True).withColumn(
                LOAD, F.lit(0).cast("long")
            )

    def replace(self, rows: DataFrame, **write_options) -> DataFrame:
        """Overwrite the table and return the new rows. Each row with a `LOAD` must derive from one stored row."""
        return self.table.replace(
            rows, self.in_place and LOAD in rows.columns, **write_options
        )

    def publish(self, *parts: Part) -> None:
        """Publish staged parts whose rows retain their original `LOAD`."""
        self.table.publish(*parts, keeps_loads=self.in_place)

    def extend(self, rows: DataFrame) -> DataFrame:
        """Publish the table with `rows` appended and return them. An in-place rewrite writes only the new rows."""
        new_part = self.table.stage(rows)
        if self.in_place:
            self.table.add(new_part)
        else:
            self.table.publish(self.table.stage(self.rows), new_part)
        return self.table.read_part(new_part)
