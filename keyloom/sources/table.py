"""Versioned output tables with atomic commits.

A table is a directory. Spark writes each new *part* to its own subdirectory of `_data`, and the part
becomes visible only when a numbered manifest in `_versions` references it. Readers therefore never see
a partial load, a job can read the table it is overwriting, and a rerun replaces only its own rows.
Any plain Parquet data already at the table's location is treated as its first part.
Files are never overwritten or deleted; `unused_folders` lists the paths that can be cleaned up.
"""

import json
import logging
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from keyloom.operators.frames import drop_overwritten, union_all
from keyloom.sources import files

log = logging.getLogger(__name__)

DATA = "_data"

# Metadata column holding the ID of the load that wrote a row, or 0 if the row belongs to no load.
LOAD = "_load"

# Disable dictionary encoding for high-cardinality columns; Parquet would build dictionaries only to discard them.
_PARQUET_OPTIONS = {"compression": "zstd"} | {
    f"parquet.enable.dictionary#{column}": False
    for column in ("phonenum", "attrivalue", "id", "date")
}


@dataclass(frozen=True)
class Part:
    """The output of a single write, located at the table path with `folder` appended.

    `report` holds the row count under "rows" and any metrics the job requested. `begun_at` is the table
    version when the write started. Table reads exclude the columns listed in `notes` and the rows of the
    `withdrawn` loads, which were rerun after being compacted into this part.
    """

    folder: str
    schema: str
    name: str = ""
    load: int = 0
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    report: Mapping[str, object] = field(default_factory=dict)
    begun_at: int = 0
    notes: Sequence[str] = ()
    withdrawn: Sequence[int] = ()


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's parts and load history.

    `loads` maps each load name to its report, with the load ID under "load". Loads up to `blended_until` were
    in the table when a rewrite discarded per-load lineage. `upsert` holds the arguments for `drop_overwritten`.
    """

    number: int = 0
    parts: Sequence[Part] = ()
    loads: Mapping[str, Mapping] = field(default_factory=dict)
    blended_until: int = 0
    upsert: Mapping[str, object] | None = None


def batch_name(stream_name: str, batch_id: int) -> str:
    """Return a micro-batch's load name. Tables track only a stream's latest batch, as no other can be replayed."""
    return f"{stream_name}#{batch_id}"


class Table:
    """A published table that supports one writer at a time.

    Loads are appended. If `key` is set, it must be unique within a load, and reads skip rows superseded by a
    higher `precedence`. If a `time` column is also set, earlier versions of each key are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        precedence: str = LOAD,
        time: str | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._upsert = (
            {"key": list(key), "precedence": precedence, "time": time} if key else None
        )
        self._read_at: int | None = None

    def version(self) -> TableVersion:
        """Return the latest version, or version 0 if nothing has been published yet."""
        upper_bound = 1
        while files.exists(self.spark, self._list(upper_bound)):
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not files.exists(self.spark, self._list(n)),
        )
        if not number:
            datasets = [
                (suffix, self.spark.read.parquet(self.path + suffix))
                for suffix in self._plain_places()[:1]
            ]
            return TableVersion(
                parts=[Part(suffix, df.schema.json()) for suffix, df in datasets]
            )
        manifest = json.loads(files.read_text(self.spark, self._list(number)))
        return TableVersion(
            **{**manifest, "parts": [Part(**part) for part in manifest["parts"]]}
        )

    def exists(self) -> bool:
        return bool(self.version().parts)

    def loads(self) -> set[str]:
        """Return the names of the table's committed loads, which are the durable record of completed work."""
        return set(self.version().loads)

    def begin(self) -> TableVersion:
        """Record the latest version as the base version for the next `publish`. Also called by `read`."""
        version = self.version()
        self._read_at = version.number
        return version

    def read(
        self, keys: DataFrame | None = None, bookkeeping: bool = False
    ) -> DataFrame:
        """Read the latest snapshot, optionally filtered to `keys`. The result stays valid after later writes.

        Set `bookkeeping` to include underscore-prefixed metadata columns such as `LOAD`.
        """
        version = self.begin()
        if not version.parts:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        df = self._rows(version.parts)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        load_ids = [part.load for part in version.parts if part.load]
        if version.upsert and load_ids and len(version.parts) > 1:
            df = drop_overwritten(
                df, df.filter(F.col(LOAD) >= min(load_ids)), **version.upsert
            )
        return (
            df
            if bookkeeping
            else df.drop(*(name for name in df.columns if name.startswith("_")))
        )

    def read_part(self, *parts: Part) -> DataFrame:
        """Read one or more staged or published parts as written. All parts must have the same layout."""
        first_part = parts[0]
        schema = StructType.fromJson(json.loads(first_part.schema))
        reader = self.spark.read.format(first_part.file_format).schema(schema)
        df = reader.load([self.path + part.folder for part in parts])
        if not first_part.partition_by:
            return df
        # Partition columns are never null, but Spark reads empty-string partition values back as null.
        string_columns = [
            name
            for name in first_part.partition_by
            if isinstance(schema[name].dataType, StringType)
        ]
        return df.withColumns(
            {name: F.coalesce(name, F.lit("")) for name in string_columns}
        ).select(*schema.names)

    def stage(
        self,
        rows: DataFrame,
        name: str = "",
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
        file_format: str = "parquet",
        metrics: Sequence[Column] = (),
        notes: Sequence[str] = (),
    ) -> Part:
        """Write rows as an uncommitted part. A failed write raises and leaves the table unchanged."""
        version = self.version()
        observation = Observation()
        load_id = (
            version.loads[name]["load"] if name in version.loads else version.number + 1
        )
        folder = f"/{DATA}/{load_id}-{uuid4().hex}"
        writer = rows.observe(
            observation, F.count(F.lit(1)).alias("rows"), *metrics
        ).write.format(file_format)
        if file_format == "parquet":
            writer = writer.options(**_PARQUET_OPTIONS)
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path + folder)
        layout = (file_format, list(partition_by))
        return Part(
            folder,
            rows.schema.json(),
            name,
            load_id,
            *layout,
            observation.get,
            version.number,
            list(notes),
        )

    def stage_unless(
        self,
        rows: DataFrame,
        error_column: str,
        name: str = "",
        metrics: Sequence[Column] = (),
    ) -> tuple[Part, DataFrame | None]:
        """Stage rows with a null `error_column`. Also return any rejected rows' errors, saved by the same write."""
        is_rejected = F.col(error_column).isNotNull()
        staged_part = self.stage(
            rows.withColumn("refused", is_rejected),
            name,
            ["refused"],
            metrics=[*metrics, F.count_if(is_rejected).alias("refused")],
        )
        report = {
            **staged_part.report,
            "rows": staged_part.report["rows"] - staged_part.report["refused"],
        }
        valid_part, rejected_part = (
            replace(
                staged_part,
                folder=f"{staged_part.folder}/refused={flag}",
                schema=df.schema.json(),
                partition_by=[],
            )
            for flag, df in (
                ("false", rows.drop(error_column)),
                ("true", rows.select(error_column)),
            )
        )
        files.make_folder(self.spark, self.path + valid_part.folder)
        return replace(valid_part, report=report), (
            self.read_part(rejected_part) if report["refused"] else None
        )

    def add(self, part: Part) -> None:
        """Commit a staged load. It replaces any earlier load with the same name and inherits its precedence."""
        version = self.version()
        parts, loads = version.parts, version.loads
        if part.name in loads:
            parts = [
                (
                    existing
                    if existing.name
                    else replace(
                        existing, withdrawn=sorted({*existing.withdrawn, part.load})
                    )
                )
                for existing in parts
                if existing.name != part.name
            ]
        upsert = self._upsert or version.upsert
        self._commit(
            replace(
                version,
                parts=[*parts, part],
                loads=_with_load(loads, part),
                upsert=upsert,
            ),
            part,
        )

    def publish(self, *parts: Part, keeps_loads: bool = False) -> None:
        """Replace the table's contents with the given staged parts.

        Set `keeps_loads` only if `LOAD` still identifies each load's rows. To prevent lost updates, raises
        `FileExistsError` if the table changed since it was read or, if it was not read, since staging started.
        """
        read_version, self._read_at = self._read_at, None
        version = self.version()
        for part in parts:
            version = replace(version, loads=_with_load(version.loads, part))
        self._commit(
            replace(
                version,
                number=(
                    min(part.begun_at for part in parts)
                    if read_version is None
                    else read_version
                ),
                parts=[replace(part, load=0) for part in parts],
                blended_until=version.blended_until if keeps_loads else version.number,
            ),
            *parts,
        )

    def replace(
        self, rows: DataFrame, keeps_loads: bool = False, **write_options
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them as read back from storage."""
        part = self.stage(rows, **write_options)
        self.publish(part, keeps_loads=keeps_loads)
        return self.read_part(part).drop(LOAD)

    def put(self, rows: DataFrame, name: str = "", **write_options) -> Part:
        """Stage and commit a load."""
        part = self.stage(rows, name, **write_options)
        self.add(part)
        return part

    def merge(
        self,
        num_parts: int | None = None,
        arrange: Callable | None = None,
        **write_options,
    ) -> Part:
        """Compact the latest `num_parts` parts (all by default) into one, optionally sorted by `arrange`.

        Rows retain their load ID, so reruns are unaffected.
        """
        version = self.version()
        split_index = len(version.parts) - (num_parts or len(version.parts))
        old_parts = version.parts[split_index:]
        df = self._rows(old_parts)
        if version.upsert:
            if version.loads or not all(part.load for part in old_parts):
                raise ValueError(
                    "only upserts without a name can be merged, since the overwritten rows are dropped"
                )
            df = drop_overwritten(df, df, **version.upsert)
        part = replace(
            self.stage(arrange(df) if arrange else df, **write_options),
            load=min(p.load for p in old_parts),
        )
        self._commit(replace(version, parts=[*version.parts[:split_index], part]), part)
        return part

    def folders(self) -> list[str]:
        """Return the data directories of the latest version."""
        return [self.path + part.folder for part in self.version().parts]

    def unused_folders(self) -> list[str]:
        """Return paths left by earlier versions and failed writes. They are safe to delete once no job is running."""
        used = {"/".join(part.folder.split("/")[:3]) for part in self.version().parts}
        data_dirs = [
            f"/{DATA}/{name}"
            for name in files.matching_names(self.spark, f"{self.path}/{DATA}/*")
        ]
        unused = {*data_dirs, *self._plain_places()} - used
        if "" in unused:
            unused |= {f"/{name}" for name in self._plain_names()}
        return sorted(self.path + suffix for suffix in unused if suffix)

    def _list(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:012d}.json"

    def _plain_names(self) -> list[str]:
        return files.matching_names(self.spark, f"{self.path}/[!_.]*")

    def _plain_places(self) -> list[str]:
        """Return the path suffixes of externally written Parquet, in the table directory or a `.parquet` sibling."""
        candidates = {
            "": self._plain_names(),
            ".parquet": files.exists(self.spark, f"{self.path}.parquet"),
        }
        return [suffix for suffix, exists in candidates.items() if exists]

    def _commit(self, version: TableVersion, *new_parts: Part) -> None:
        version = replace(version, number=version.number + 1)
        files.create_text(
            self.spark,
            *self._list(version.number).rsplit("/", 1),
            json.dumps(asdict(version)),
        )
        for part in new_parts:
            log.info("published %s %s: %s", self.path, part.name, part.report)

    def _rows(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts with their `LOAD` column. All loads with the same layout share a single scan."""
        scan_groups = defaultdict(list)
        for part in parts:
            shares_scan = part.load and not part.partition_by
            scan_groups[
                part.file_format,
                part.schema,
                *part.withdrawn,
                "" if shares_scan else part.folder,
            ].append(part)

        def read_group(group: list[Part]) -> DataFrame:
            df, first_part = self.read_part(*group), group[0]
            if LOAD not in df.columns:
                relative_path = F.substring_index(
                    "_metadata.file_path", f"/{DATA}/", -1
                )
                load_id = (
                    F.substring_index(relative_path, "-", 1)
                    if first_part.load
                    else F.lit(0)
                )
                df = df.withColumn(LOAD, load_id.cast("long"))
            elif first_part.withdrawn:
                df = df.filter(~F.col(LOAD).isin(list(first_part.withdrawn)))
            return df.drop(*first_part.notes)

        return union_all(map(read_group, scan_groups.values()), pad=True)


def _with_load(loads: Mapping[str, Mapping], part: Part) -> Mapping[str, Mapping]:
    if not part.name:
        return loads
    other_loads = {
        name: load
        for name, load in loads.items()
        if name.partition("#")[0] != part.name.partition("#")[0]
    }
    return other_loads | {part.name: {**part.report, "load": part.load}}
