import os
import random
import zlib
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keyloom.llm import packing, queries, tokens
from keyloom.llm.packing import GeneticSearchConfig, assemble_sequences, pack_pieces
from keyloom.sources.scratch import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import sorted_rows

TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "it's  'll\n's ΟΔΟΣ e\u0301 \u0301x",
    "a<|endoftext|> <|endoftext|>b 12.5%",
]


def tokenizer_file(name: str = queries.TOKENIZER_NAME) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def get_validated_sequences(rows: list, capacity: int) -> list[list]:
    """Group rows by sequence, asserting that each sequence is contiguous and within capacity."""
    ordered_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(pieces)
        for _, pieces in groupby(ordered_rows, key=lambda row: row.sequence_id)
    ]
    for pieces in sequences:
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= capacity
    return sequences


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_IDS", 60)
    encoder = tokens.Encoder(tokenizer_file(name).read_text())
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    rng = random.Random(0)
    symbols = [*"aJIsStT'.,=<-_1é İΣ語\n\u030c\u0307\u0338\u00a0\x1c", "ll", "re"]
    random_texts = ["".join(rng.choices(symbols, k=30)) for _ in range(3000)]
    for texts in (
        TOKENIZER_EDGE_CASES[1:3],
        TOKENIZER_EDGE_CASES[3:8],
        TOKENIZER_EDGE_CASES[1:],
        TOKENIZER_EDGE_CASES[-2:0:-1],
        random_texts,
        ["<|EndOfText|>"],
    ):
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, TOKENIZER_EDGE_CASES), "ids length piece"
    )
    packed = pack_pieces(
        tokens.tokenize_into_pieces(docs, tokenizer_file(), end_id=1, max_tokens=64), 64
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    unpacked_ids = [[] for _ in TOKENIZER_EDGE_CASES]
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == 64 * row.piece == len(unpacked_ids[row.doc_id])
        unpacked_ids[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert unpacked_ids == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in TOKENIZER_EDGE_CASES
    ]


def test_genetic_search_outperforms_best_fit_decreasing_on_exact_fit_triplets(spark):
    rng, lengths = random.Random(9), []
    for _ in range(60):
        first = rng.randint(38, 49)
        second = rng.randint(25, (100 - first) // 2)
        lengths += [first, second, 100 - first - second]
    greedy_sequence_count = (
        packing._GeneticOperators(np.array(lengths), 100, np.random.default_rng(0))
        .founder(noise=0)
        .sequences
    )
    rows = pack_pieces(
        create_literal_df(spark, zip(lengths), "length long"),
        100,
        GeneticSearchConfig(generations=400),
    ).collect()
    assert (
        len(rows) == 180
        and len(get_validated_sequences(rows, 100)) <= 63 < 67 <= greedy_sequence_count
    )


def test_best_packing_migrates_to_next_island():
    list_type = pa.list_(pa.int32())
    initial_state = {
        "lengths": pa.array([[40] * 9 + [35] * 9], list_type),
        "bins": pa.array([None], list_type),
    }
    island = pa.table({"shard": [0], "island": [2], **initial_state})
    *population, migrant = packing._run_epoch(
        100, GeneticSearchConfig(), 0, island
    ).to_pylist()
    assert {row["island"] for row in population} == {2} and (
        migrant["island"],
        migrant["bins"],
    ) == (0, population[0]["bins"])


def test_packs_every_duplicate_row_across_multiple_shards(spark):
    pieces = create_literal_df(spark, zip([3] * 200 + [10, None, 0, 11]), "length int")
    rows = pack_pieces(
        with_conflicting_columns(pieces, "offset shard row"),
        10,
        GeneticSearchConfig(shard_pieces=50, epochs=2),
    ).collect()
    assert {row.length for row in rows if row.sequence_id is None} == {
        None,
        0,
        11,
    } and len(rows) == 204
    assert (
        68
        <= len(
            get_validated_sequences(
                [row for row in rows if row.sequence_id is not None], 10
            )
        )
        <= 71
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        queries.build_token_pieces(make_corpus(spark, [])), queries.SEQUENCE_TOKENS
    ).isEmpty()


def test_query_packs_all_tokens_near_optimally(spark, small_data):
    packed = queries.packed_pieces(spark, small_data).cache()
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = []
    for row in spark.read.parquet(f"{small_data}/documents.parquet").collect():
        ids = np.array(
            tokenizer.encode(row.text, add_special_tokens=False).ids + [1], "<u4"
        )
        for piece, part in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (row.doc_id, piece, 4096 * piece, len(part), zlib.crc32(part.tobytes()))
            )
    assert sorted_rows(packed.drop("sequence_id", "offset")) == sorted(expected)
    assert (
        len(get_validated_sequences(packed.collect(), 4096))
        <= sum(row[3] for row in expected) / 4096 + 2
    )
