"""Pipeline that turns raw documents into the token ids of packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. `sf_dir` is the
directory that also contains `labels` and `benchmark`. Every stage except the last preserves the columns of
`docs`, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.decontamination import find_contamination
from keyloom.llm.frames import stage
from keyloom.llm.near_dedup import drop_near_duplicates
from keyloom.llm.packing import pack_pieces
from keyloom.llm.pii import default_detector, redact_pii
from keyloom.llm.quality_classifier import score_quality
from keyloom.llm.queries import SEQUENCE_TOKENS, train_quality_model, build_token_pieces
from keyloom.sources.inputs import Inputs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with no words."""
    scored_df = score_quality(
        _select_text_and_document(docs), train_quality_model(spark, docs, sf_dir)
    )
    return scored_df.filter("predicted = 1").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and one copy of identical rows.

    Documents match at a similarity of at least 0.8 over five-word shingles. Those with no words or no id are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty text is never considered contaminated."""
    flagged_df = find_contamination(
        _select_text_and_document(docs), Inputs(spark, sf_dir).table("benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for redacted documents. No rows are dropped."""
    redacted_df = redact_pii(_select_text_and_document(docs), default_detector(spark))
    redacted_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.size("pii_spans") > 0, redacted_doc).otherwise(
        F.col("document")
    )
    return redacted_df.select(F.inline(F.array(document)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's token pieces to training sequences. Null or empty text yields a single end token.

    Pieces include their `ids` because the redacted text is not retained after the run. Use `assemble_sequences`
    to concatenate them.
    """
    return pack_pieces(build_token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written as Parquet under `spark.checkpoint.dir` and reread."""
    docs = Inputs(spark, sf_dir).table("documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def _select_text_and_document(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a `document` struct so operators cannot overwrite its columns."""
    return docs.select("text", F.struct("*").alias("document"))
