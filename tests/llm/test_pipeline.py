"""The injected documents and the email addresses they contain are synthetic test data."""

import os
import random
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from keyloom.llm.frames import stage
from keyloom.llm.packing import assemble_sequences
from keyloom.llm.queries import END_OF_DOCUMENT, TOKENIZER_NAME
from keyloom.sources.scratch import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns, words_of


def test_each_stage_handles_injected_documents_and_preserves_clean_ones(
    spark, medium_data
):
    source_table = pq.read_table(f"{medium_data}/documents.parquet")
    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
        if row["quality"]
    }
    lines = [
        line
        for row in source_table.to_pylist()
        if row["doc_id"] in high_quality_ids
        for line in row["text"].split("\n")
    ]
    vocabulary = [
        word for line in lines for word in words_of(line) if word.rstrip(".,").isalpha()
    ]
    rng = random.Random(13)

    def make_clean_text():
        return "\n".join(" ".join(rng.choices(vocabulary, k=50)) for _ in range(6))

    original = make_clean_text()
    benchmark_item = pq.read_table(f"{medium_data}/benchmark.parquet")["text"][
        0
    ].as_py()
    injected_texts = {
        "original": original,
        "copy": original,
        "near": f"{original} more",
        "junk": make_clean_text().replace(" ", "### "),
        "leak": f"{make_clean_text()} {benchmark_item} {make_clean_text()}",
        "private": f"{make_clean_text()} jo@mail.example.com {make_clean_text()}",
        "twice": make_clean_text(),
    }
    rows = [
        {"doc_id": -100 + i, "text": text, "source": name}
        for i, (name, text) in enumerate(injected_texts.items())
    ]
    rows += [rows[-1], {"text": make_clean_text(), "source": "no id"}, {}]
    rows += [
        {"doc_id": -50 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    table = pa.concat_tables(
        [source_table, pa.Table.from_pylist(rows, source_table.schema)]
    )
    docs = with_conflicting_columns(
        spark.createDataFrame(table), "score kept matches pii_spans document length"
    )

    expected_dtypes = docs.dtypes
    expected_sources = sorted([*injected_texts, "twice", "no id"])
    for (_, apply_stage), dropped_sources in zip(
        corpus_pipeline.STAGES, (["junk"], ["copy", "near", "twice"], ["leak"], [])
    ):
        docs = stage(apply_stage(spark, docs, medium_data))
        for name in dropped_sources:
            expected_sources.remove(name)
        assert docs.dtypes == expected_dtypes
        assert (
            sorted(
                row.source for row in docs.filter("source NOT LIKE 'src%'").collect()
            )
            == expected_sources
        )

    texts = {
        row.source: (row.text, row.n_chars, row.score)
        for row in docs.filter("doc_id < -50").collect()
    }
    redacted = injected_texts["private"].replace("jo@mail.example.com", "[EMAIL]")
    assert texts["private"] == (redacted, len(redacted), "extra") and texts[
        "original"
    ] == (original, None, "extra")
    packed = stage(corpus_pipeline.pack_sequences(spark, docs, medium_data))
    assert packed.filter("piece = 0").count() == docs.count()

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    pieces = (
        packed.join(docs.filter("source = 'private'"), "doc_id", "left_semi")
        .orderBy("piece")
        .collect()
    )
    unpacked_ids = np.concatenate(
        [
            sequences[row.sequence_id][row.offset : row.offset + row.length]
            for row in pieces
        ]
    )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    assert unpacked_ids.tolist() == [
        *tokenizer.encode(redacted, add_special_tokens=False).ids,
        END_OF_DOCUMENT,
    ]


def test_downstream_stages_keep_rows_with_null_or_empty_text(spark, small_data):
    docs = create_literal_df(
        spark,
        [(1, None, 0), (1, None, 0), (None, "", 0)],
        "doc_id long, text string, n_chars long",
    )
    for _, apply_stage in corpus_pipeline.STAGES[1:]:
        docs = stage(apply_stage(spark, docs, small_data))
    assert [row.length for row in docs.collect()] == [1, 1, 1]


def test_empty_corpus_returns_no_pieces(spark, small_data, tmp_path):
    pq.write_table(
        pq.read_table(f"{small_data}/documents.parquet")[:0],
        tmp_path / "documents.parquet",
    )
    for name in ("labels", "benchmark"):
        shutil.copy(f"{small_data}/{name}.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
