"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import exchange
from keyloom.sources.scratch import create_literal_df
from tests.support import settings

# Edge cases: null, blank, unusual whitespace, non-ASCII text, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "One",
    "two words",
    "a\u00a0b\u2003c\x1cd\x85e",
    "É é İ ß ẞ",
    "😀 😀x 张三 李四",
    "123 456 !!!",
    "nul\x00byte nul\x00",
    "same\nsame\n\n\n \n \nsame\r\nsame ",
    "x" * 70_000,
    "again " * 3000,
]

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def random_words(
    rng: random.Random, count: int, syllables: str = "ba ke li mo nu ra se ti vo zu"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Create a corpus from `texts` with sequential IDs, followed by any extra (doc_id, text) rows."""
    return create_literal_df(
        spark, [*enumerate(texts), *extra_rows], "doc_id long, text string"
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*column_names.split(), "odd.name"]}
    )


@contextmanager
def overflowing_buckets(spark: SparkSession) -> Iterator[None]:
    """Shrink Arrow batches and bucket limits to force tasks to merge records incrementally."""
    with patch.object(exchange, "_MOST_RECORDS_HELD", 5), settings(
        spark, {_BATCH_ROWS: 8}
    ):
        yield


def run_reference_sql(query: Callable, documents: DataFrame) -> pa.Table:
    """Run a query's reference SQL against `documents` in DuckDB and return the result."""
    with duckdb.connect() as connection:
        connection.register("documents", documents.toArrow())
        return pa.table(
            connection.sql(
                Path(exchange.__file__).with_name(f"{query.__name__}.sql").read_text()
            )
        )
