"""Intermediate tables stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.sources import files


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path nobody has used, under the folder named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/keyloom-{purpose}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, freezes any values that depend on partitioning, and gives the optimizer
    accurate size statistics for downstream joins.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path)
    files.remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_counted(
    df: DataFrame, increment: Column | int = 1
) -> tuple[DataFrame, int]:
    """Materialize `df` and sum `increment` over its rows during the write. A boolean counts as 1 when true."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.sum(F.lit(increment).cast("bigint")).alias("total"))
    )
    return materialized_df, observation.get["total"] or 0


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of parameters or metadata that is embedded in the query plan, so Spark knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
