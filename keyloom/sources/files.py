"""File system helpers for operations that Spark's readers and writers do not cover.

They use the Hadoop FileSystem API, so paths resolve the same way as in Spark.
"""

from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession | SparkContext, path: str):
    sc = spark if isinstance(spark, SparkContext) else spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession | SparkContext, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    return qualify_path(spark, path) == qualify_path(spark, other)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last of `matching_names` without fetching the others from the JVM."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession | SparkContext, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a text file atomically, raising `FileExistsError` if it already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.draft-{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(f"{folder}/{name} was created by another writer")


def remove_now(spark: SparkSession, own_folder: str) -> None:
    """Remove a scratch folder that this application created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    file_system.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    """Mark a scratch folder that this application created for deletion on exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    file_system.deleteOnExit(hadoop_path)
