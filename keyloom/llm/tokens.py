"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from keyloom.llm.arrays import (
    lengths_to_bounds,
    from_list_array,
    lookup_sorted,
    get_parent_indices,
    expand_ranges,
    segment_sum,
    to_list_array,
    unique_index_and_inverse,
)
from keyloom.llm.frames import (
    CHUNK_BYTES,
    chunks,
    iter_chunks,
    limit_arrow_batch_size,
    sanitize_text,
)
from keyloom.llm.words import Words, from_bytes, is_one_of, split_words, to_bytes

# A task clears its word cache once the number of cached token ids exceeds this limit.
_MAX_REMEMBERED_IDS = 1 << 23

# Detects whether a tokenizer is sensitive to whitespace, case, or context across word boundaries.
_PROBE_TEXT = " It's  a\tTest,\n\nOF 12 345 \v words\f- é\r\n's 語 . " + "of".join(
    string.punctuation
)

_WORDS_PER_LINE = 256


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_file: str | Path, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize (doc_id, text) rows and return one (doc_id, piece, start, length, ids) row per piece.

    Each document is encoded without special tokens, then `end_id` is appended. Only documents longer than
    `max_tokens` are split, into full pieces and a remainder. `start` is the piece's token offset in the document,
    and `ids` holds its token ids as little-endian uint32 values. `tokenizer_file` is a `tokenizers` library file
    and only needs to exist on the driver.

    A null or empty text produces one piece containing the end id. Null and duplicate document ids are passed
    through, and other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("a piece has at least one token")
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(batches):
        encoder = Encoder(tokenizer_broadcast.value)
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            ids, bounds = encoder.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            doc_lengths = np.diff(bounds) + 1
            piece_bounds = lengths_to_bounds(-(-doc_lengths // max_tokens))
            doc_indices = get_parent_indices(piece_bounds)
            piece_indices = np.arange(len(doc_indices)) - piece_bounds[doc_indices]
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": piece_lengths,
                    "ids": from_bytes(
                        ids, 4 * lengths_to_bounds(piece_lengths), pa.binary()
                    ),
                }
            )

    schema = f"doc_id {dict(docs_df.dtypes)['doc_id']}, piece int, start long, length long, ids binary"
    return (
        limit_arrow_batch_size(docs_df)
        .select("doc_id", sanitize_text())
        .mapInArrow(tokenize_partition, schema)
    )


class Encoder:
    """A per-task tokenizer wrapper that caches the token ids of each distinct word when possible.

    Caching requires a tokenizer that drops whitespace, ignores case, and splits words before punctuation.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content.lower().encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._works_by_word = np.array_equal(
            self._encode_whole(probe)[0], self._encode_by_word(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's bounds within them."""
        return (
            self._encode_by_word(texts)
            if self._works_by_word
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def encode_chunk(chunk_slice):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk_slice].to_pylist(), add_special_tokens=False
            )
            return [encoding.ids for encoding in encodings]

        list_type = pa.list_(pa.uint32())
        return from_list_array(
            pa.chunked_array(
                [
                    pa.array(encode_chunk(chunk_slice), list_type)
                    for chunk_slice in chunks(texts, 1 << 14)
                ],
                list_type,
            )
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) > _MAX_REMEMBERED_IDS:
            self._forget()
        words = self._words(texts)
        hashes = words.hashes()
        unique_indices, inverse = unique_index_and_inverse(hashes)
        cache_misses = unique_indices[
            lookup_sorted(self._hashes, self._entries, hashes[unique_indices]) == 0
        ]
        is_alpha = pc.utf8_is_alpha(words.strings(cache_misses)).to_numpy(
            zero_copy_only=False
        )
        self._remember(
            hashes[cache_misses[is_alpha]],
            *self._encode_in_lines(words.strings(cache_misses[is_alpha])),
        )
        self._remember(
            hashes[cache_misses[~is_alpha]],
            *self._encode_whole(words.strings(cache_misses[~is_alpha])),
        )

        entries = lookup_sorted(self._hashes, self._entries, hashes[unique_indices])
        starts = self._bounds[entries - 1][inverse]
        ends = self._bounds[entries][inverse]
        return self._ids[expand_ranges(starts, ends - starts)], lengths_to_bounds(
            segment_sum(ends - starts, words.bounds)
        )

    def _words(self, texts: pa.Array) -> Words:
        """Split texts into lowercase words, separating trailing punctuation, to greatly reduce word cardinality."""
        data, bounds = to_bytes(texts)
        lowercase_bytes = data.tobytes().lower()
        if any(token in lowercase_bytes for token in self._added):
            # Special tokens must be preserved verbatim.
            return split_words(texts)
        # Preserve case before a non-ASCII byte: a combining accent may compose differently with the lowercase letter.
        preserve_case = np.roll(data, -1) >= 0x80
        normalized_texts = from_bytes(
            np.where(preserve_case, data, np.frombuffer(lowercase_bytes, np.uint8)),
            bounds,
        )
        follows_letter = np.roll(is_one_of(data, string.ascii_letters.encode()), 1)
        return split_words(
            normalized_texts,
            cuts=np.flatnonzero(
                follows_letter & is_one_of(data, string.punctuation.encode())
            ),
        )

    def _encode_in_lines(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in space-joined batches if the tokens mark word ends, or individually otherwise."""
        if self._ends_word.any():
            lines = to_list_array(
                words, np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
            )
            ids, _ = self._encode_whole(pc.binary_join(lines, " "))
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(words):
                return ids, np.append(0, ends)
        return self._encode_whole(words)

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._entries = np.insert(
            self._entries, insert_positions, len(self._bounds) + np.arange(len(hashes))
        )
        self._bounds = np.concatenate([self._bounds, len(self._ids) + bounds[1:]])
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        """Reset the word cache.

        Sorted word hashes map to 1-based entry indices. The token ids of entry n end at `_bounds[n]`.
        """
        self._hashes, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)
