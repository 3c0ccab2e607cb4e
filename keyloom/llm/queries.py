"""Queries that run the corpus operators on a source's tables with production settings.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark` (item_id, text) and
`pages` (page_id, url). Every query scans its full table. Queries that hold out a fold from training flag
those documents, so the output can also be used to evaluate the model.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.decontamination import find_contamination
from keyloom.llm.language_id import fit_language_tagger, tag_languages
from keyloom.llm.language_model import fit_language_model, score_documents
from keyloom.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from keyloom.llm.packing import pack_pieces
from keyloom.llm.pii import CERTAIN_KINDS, default_detector, find_pii
from keyloom.llm.quality_classifier import (
    QualityClassifier,
    fit_quality_classifier,
    score_quality,
)
from keyloom.llm.quality_rules import apply_quality_rules, fit_ngram_classifier
from keyloom.llm.substring_dedup import remove_repeated_passages
from keyloom.llm.tokens import tokenize_into_pieces
from keyloom.llm.url_filter import (
    Rule,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from keyloom.sources.inputs import Inputs, Source

__all__ = [
    "language_model_scores",
    "document_languages",
    "quality_verdicts",
    "quality_scores",
    "repeated_passages",
    "near_duplicates",
    "url_verdicts",
    "packed_pieces",
    "benchmark_leaks",
    "personal_data",
]

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096


def language_model_scores(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 90% of the corpus."""
    docs = Inputs(spark, source).table("documents")
    is_held_out = _in_fold(0, of=10)
    model = fit_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each document's primary language and segment count, using a tagger trained on 80% of the labels."""
    docs = Inputs(spark, source).table("documents")
    is_held_out = _in_fold(0, of=5)
    tagged_docs = tag_languages(docs, fit_language_tagger(docs.filter(~is_held_out)))
    return tagged_docs.select(
        "doc_id",
        is_held_out,
        "lang_pred",
        "score",
        F.size("segments").alias("n_segments"),
    )


def quality_verdicts(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each document's counts and whether it passes the quality heuristics and the n-gram classifier."""
    inputs = Inputs(spark, source)
    docs = inputs.table("documents")
    return apply_quality_rules(
        docs, fit_ngram_classifier(docs, _load_quality_labels(inputs))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
    )


def quality_scores(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each document's probability of being high quality, using a model trained on 75% of the labels."""
    docs = Inputs(spark, source).table("documents")
    scored_docs = score_quality(docs, train_quality_model(spark, docs, source))
    return scored_docs.select("doc_id", _in_fold(2, of=4), "score", "predicted")


def repeated_passages(spark: SparkSession, source: Source | str) -> DataFrame:
    """Deduplicate 35-word windows and return each document's removed word count and a hash of the remaining text."""
    deduplicated_docs = remove_repeated_passages(
        Inputs(spark, source).table("documents"), window=35
    )
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each document's near-duplicate group, using a similarity threshold of 0.85 on three-word shingles."""
    return find_near_duplicate_groups(
        Inputs(spark, source).table("documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def url_verdicts(spark: SparkSession, source: Source | str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to a model trained on hosts labelled by blocked keywords."""
    pages = Inputs(spark, source).table("pages").select("page_id", "url")
    classified_pages = classify_urls(
        pages, fit_url_model(label_by_host_words(pages)), URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def packed_pieces(spark: SparkSession, source: Source | str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position."""
    return pack_pieces(
        build_token_pieces(Inputs(spark, source).table("documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def benchmark_leaks(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word-level edit distance."""
    inputs = Inputs(spark, source)
    return find_contamination(
        inputs.table("documents"), inputs.table("benchmark")
    ).select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        F.array_min("matches.distance").alias("min_distance"),
        F.array_join("matches.item_id", ",").alias("items"),
    )


def personal_data(spark: SparkSession, source: Source | str) -> DataFrame:
    """Summarise each document's PII: per-kind counts and a hash of the `certain` spans, plus a list of all spans."""

    def format_spans(spans):
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_certain_spans(kind):
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("pii_spans", lambda span: span.certain)
    return find_pii(
        Inputs(spark, source).table("documents"), default_detector(spark)
    ).select(
        "doc_id",
        *map(count_certain_spans, CERTAIN_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, source: Source | str
) -> QualityClassifier:
    """Train a quality classifier on `docs` using the source's labels, excluding the 25% holdout."""
    return fit_quality_classifier(
        docs, _load_quality_labels(Inputs(spark, source)).filter(~_in_fold(2, of=4))
    )


def build_token_pieces(
    docs: DataFrame, tokenizer_file: str | Path | None = None
) -> DataFrame:
    """Return (doc_id, piece, start, length, ids, ids_crc32) rows for packing. The default tokenizer is in TOKENIZER_DIR."""
    tokenizer_file = (
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` modulo `of` equals `fold`; false for a null ID."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _load_quality_labels(inputs: Inputs) -> DataFrame:
    return inputs.table("labels").select("doc_id", F.col("quality").alias("label"))
