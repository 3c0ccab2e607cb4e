"""Compaction and schema migration jobs, which change a store's layout or format but not its meaning."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.conversion import (
    NUMBER_TYPES,
    PRIMITIVE_TYPES,
    preserves_blanks,
    get_primary_type,
    parse,
    format_value,
)
from keyloom.functions.text import is_blank, trim
from keyloom.model import (
    CELL_KEY_COLUMNS,
    DOCUMENT_COLUMNS,
    INDEX_TABLE,
    INDEX_SUBJECT,
    PROFILE_TABLE,
    VALUE_COLUMNS,
)
from keyloom.sources.inputs import Inputs, Source
from keyloom.sources.outputs import Outputs, Rewrite
from keyloom.sources.scratch import create_literal_df

MIGRATION_CHANGES = "migration_changes"
MIGRATION_QUARANTINE = "migration_quarantine"

# Documents per compacted file: the minimum that justifies a separate file, the target and the maximum.
_LEAST_PER_FILE = 250_000
_USUAL_PER_FILE = 4_000_000
_MOST_PER_FILE = 10_000_000


def index_compaction(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Compact all index parts into large files with non-overlapping ranges, sorted by label and value.

    Lookups can then skip most files using file statistics. Documents are unchanged, and rerunning a load
    still replaces exactly that load's documents. Returns every document with its `file_id` and `file_offset`.
    """
    store = Rewrite(Inputs(spark, source), Outputs(spark, out), INDEX_TABLE)
    row_count = store.rows.count()
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        math.ceil(row_count / _USUAL_PER_FILE),
        min(parallelism, row_count // _LEAST_PER_FILE),
    )

    def repartition_and_sort(documents_df: DataFrame) -> DataFrame:
        # Salt the range key so that a skewed value, or duplicates of one document, can span multiple files.
        salt = F.xxhash64("phonenum", "date", F.spark_partition_id())
        partitioned_df = documents_df.withColumn("_spread", salt).repartitionByRange(
            num_partitions, *VALUE_COLUMNS, "_spread"
        )
        return partitioned_df.drop("_spread").sortWithinPartitions(*VALUE_COLUMNS)

    if store.in_place:
        part = store.table.merge(
            arrange=repartition_and_sort, rows_per_file=_MOST_PER_FILE
        )
    else:
        store.publish(
            part := store.table.stage(
                repartition_and_sort(store.rows), rows_per_file=_MOST_PER_FILE
            )
        )
    return store.table.read_part(part).select(
        *DOCUMENT_COLUMNS,
        F.col("_metadata.file_name").alias("file_id"),
        F.col("_metadata.row_index").alias("file_offset"),
    )


def profile_schema_migration(
    spark: SparkSession, source: Source | str, out: str | None = None
) -> DataFrame:
    """Apply the daily load's current conversion rules to every cell version and return the versions that change.

    Backfills and older schemas leave values untrimmed and unconverted. `action` is "changed", "dropped"
    (blank value) or "rejected" (invalid number); rejected versions are written to the
    `migration_quarantine` table. Cells that are not in their family's latest schema are left unchanged.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, out)
    schemas = [
        inputs.registry.latest(subject) for subject in inputs.registry.subjects()
    ]
    for schema in schemas:
        # Skip the index document schema: it may be nested and does not describe a column family.
        if schema.subject != INDEX_SUBJECT:
            schema.check_loadable([field.column for field in schema.fields])
    conversion_rules = {
        (schema.subject, field.name): (
            get_primary_type(field.types),
            preserves_blanks(field.types),
        )
        for schema in schemas
        for field in schema.fields
        if get_primary_type(field.types) in PRIMITIVE_TYPES
    }
    rules_schema = "family string, qualifier string, type string, blanks boolean"
    rules_df = create_literal_df(
        spark,
        [field_key + rule for field_key, rule in conversion_rules.items()],
        rules_schema,
    )

    store = Rewrite(inputs, outputs, PROFILE_TABLE)
    text = F.col("_text")
    field_type = F.col("type")
    new_value = F.col("new_value")
    converted = F.when(field_type.isNull(), F.col("value")).when(
        is_blank(text), F.when(F.col("blanks"), text)
    )
    for name in sorted({name for name, _ in conversion_rules.values()}):
        converted = converted.when(
            field_type == name, format_value(parse(text, name), name)
        )
    converted_df = store.rows.join(
        F.broadcast(rules_df), ["family", "qualifier"], "left"
    ).withColumn("_text", trim("value"))
    converted_df = converted_df.withColumn("new_value", converted)
    is_unchanged = new_value.eqNullSafe(F.col("value"))
    action = F.when(new_value.isNotNull(), "changed").when(
        field_type.isin(*NUMBER_TYPES) & ~is_blank(text), "rejected"
    )

    # Write the audit log first, since a rerun cannot recompute the changes from the migrated table.
    audit_table, name = (
        outputs.table(MIGRATION_CHANGES),
        f"version-{store.table.version().number if store.in_place else 0}",
    )
    changes_df = converted_df.filter(~is_unchanged).select(
        *CELL_KEY_COLUMNS,
        "ts",
        F.col("value").alias("old_value"),
        new_value,
        action.otherwise("dropped").alias("action"),
    )
    changes_df = audit_table.read_part(audit_table.put(changes_df, name))
    rejected_df = changes_df.filter("action = 'rejected'").select(
        *CELL_KEY_COLUMNS, F.col("old_value").alias("value"), "ts"
    )
    outputs.table(MIGRATION_QUARANTINE).put(rejected_df, name)
    migrated_df = converted_df.filter(
        new_value.isNotNull() | F.isnull("value")
    ).withColumn("value", new_value)
    store.replace(migrated_df.select(*store.rows.columns))
    return changes_df
