"""Remove duplicate passages from a corpus using difference-cover sampling.

A difference cover is a set of residues whose pairwise differences yield every residue modulo a period.
For any two positions, there is therefore a common offset, smaller than the period, that puts both in the
cover. Only the short windows starting at cover positions (anchors) are hashed and shuffled for the whole
corpus, yet two copies of a full window always contain a matching anchor at the same offset.

Each duplicate anchor is then expanded to the full windows that contain it, and only those candidates
are compared. Both stages count hashes instead of generating pairs of occurrences, so a passage shared
by a third of the corpus costs no more per copy than any other.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    ranges_to_mask,
    frequencies,
    from_list_array,
    grouped,
    segment_sum,
    to_list_array,
    window_hashes,
)
from keyloom.llm.exchange import estimate_word_count, reduce_by_hash
from keyloom.llm.frames import (
    checkpoint_and_count,
    generate_temp_name,
    sanitize_text,
    with_computed_columns,
)
from keyloom.llm.words import Words, split_words

# Perfect difference sets, keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_RESULT_SCHEMA = "n_words long, n_removed long, kept_text string, removed_spans array<struct<start: long, end: long>>"


class _DifferenceCover(NamedTuple):
    window: int
    period: int

    @property
    def density(self) -> float:
        return len(DIFFERENCE_COVERS[self.period]) / self.period

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, words: Words) -> np.ndarray:
        """Return the word indices at which anchors start."""
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            words.places() % self.period
        ]
        return np.flatnonzero(in_cover & (words.remaining() >= self.anchor_words))

    def windows_around(self, words: Words, anchor_positions: pa.Array) -> np.ndarray:
        """Return a mask of the words that start a full window containing one of the given anchors."""
        anchors, positions = _to_chunk_word_indices(words, anchor_positions)
        is_candidate = ranges_to_mask(
            anchors - np.minimum(positions, self.period - 1),
            anchors + 1,
            len(words.starts),
        )
        return is_candidate & (words.remaining() >= self.window)


def remove_repeated_passages(docs_df: DataFrame, window: int = 50) -> DataFrame:
    """Add `n_words`, `n_removed`, `kept_text` and `removed_spans` to (doc_id, text) rows.

    A word is removed if it is part of a sequence of `window` words that also occurs at another position, in
    the same text or a different one. All copies are removed, so no tie-breaking is needed. Texts are split on
    ASCII whitespace without normalization. `kept_text` is the remaining words joined by single spaces, and
    spans are half-open ranges of word positions.

    Null and empty texts have no words, and nothing is removed from a text shorter than the window. Duplicate
    rows count as copies of each other. Ids may be null or non-unique, since rows are keyed by both id and text.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    # Anchors span at least a third of the window, to keep chance matches rare.
    cover = _DifferenceCover(
        window,
        max(
            period
            for period in DIFFERENCE_COVERS
            if 3 * (window - period + 1) >= window
        ),
    )
    row_hash = F.xxhash64("doc_id", "text")
    texts_df = docs_df.select(row_hash.alias("row"), sanitize_text())

    def hash_anchors(words, _):
        starts = cover.anchors(words)
        return starts, window_hashes(words.hashes(), cover.anchor_words)[starts]

    def hash_candidate_windows(words, chunk):
        starts = np.flatnonzero(cover.windows_around(words, chunk["places"]))
        return starts, window_hashes(words.hashes(), window)[starts]

    def remove_duplicate_windows(chunk, anchor_positions, unique_positions):
        words = split_words(chunk)
        is_duplicate = cover.windows_around(words, anchor_positions)
        is_duplicate[_to_chunk_word_indices(words, unique_positions)[0]] = False
        starts = np.flatnonzero(is_duplicate)
        return _remove_words(
            words, ranges_to_mask(starts, starts + window, len(is_duplicate))
        )

    # Sort so that a retried task produces the same chunks and salts the same duplicates.
    sorted_df = texts_df.sortWithinPartitions("row")
    anchors_df, anchor_count = _find_window_positions(
        sorted_df,
        hash_anchors,
        estimate_word_count(texts_df) * cover.density,
        repeated=True,
    )
    # Most windows containing a duplicate anchor are duplicates too, so list the unique ones instead.
    unique_windows_df, _ = _find_window_positions(
        texts_df.join(anchors_df, "row"),
        hash_candidate_windows,
        anchor_count / cover.density,
        repeated=False,
    )

    join_key, *position_cols = (generate_temp_name() for _ in range(3))
    positions_df, _ = checkpoint_and_count(
        anchors_df.toDF(join_key, position_cols[0]).join(
            unique_windows_df.toDF(join_key, position_cols[1]), join_key, "left"
        )
    )
    joined_df = docs_df.withColumn(join_key, row_hash).join(
        positions_df, join_key, "left"
    )
    return with_computed_columns(
        joined_df, remove_duplicate_windows, _RESULT_SCHEMA, *position_cols
    ).drop(join_key, *position_cols)


def _find_window_positions(
    texts_df: DataFrame, hash_windows: Callable, expected_count: float, repeated: bool
) -> tuple[DataFrame, int]:
    """Return the positions of the matching windows as (row, places), and their total count.

    A window from `hash_windows` matches if its hash is duplicated in the corpus or, when `repeated` is false,
    if its hash is unique.
    """

    def emit_windows(chunk):
        words = split_words(chunk["text"])
        starts, hashes = hash_windows(words, chunk)
        order, group_bounds = grouped(hashes)
        first_indices = order[group_bounds[:-1]]
        is_duplicate = np.ones(len(hashes), bool)
        is_duplicate[first_indices] = np.diff(group_bounds) > 1
        row_ids = chunk["row"].to_numpy()[words.owners()[starts]]
        positions = words.places()[starts].astype(np.int32)
        emit_indices = first_indices
        if repeated:
            # Additional copies within a chunk are known duplicates. Salt their hashes to avoid hot keys.
            salted_hashes = combine_hashes(combine_hashes(hashes, row_ids), starts)
            salted_hashes[first_indices] = hashes[first_indices]
            hashes = salted_hashes
            emit_indices = np.argsort(salted_hashes)
        return hashes[emit_indices], (
            hashes[emit_indices],
            row_ids[emit_indices],
            positions[emit_indices],
            is_duplicate[emit_indices],
        )

    def merge_duplicates(hashes, row_ids, positions, is_duplicate):
        order, group_bounds = grouped(hashes)
        first_indices = order[group_bounds[:-1]]
        return hashes[first_indices], (
            hashes[first_indices],
            row_ids[first_indices],
            positions[first_indices],
            is_duplicate[first_indices] | (np.diff(group_bounds) > 1),
        )

    def report_matches(hashes, row_ids, positions, is_duplicate):
        is_match = (is_duplicate | (frequencies(hashes) > 1)) == repeated
        return pa.record_batch({"row": row_ids[is_match], "place": positions[is_match]})

    fields = {"hashes": "long", "rows": "long", "places": "int", "is_known": "boolean"}
    matches_df = reduce_by_hash(
        texts_df,
        fields,
        emit_windows,
        merge_duplicates,
        report_matches,
        "row long, place int",
        expected_count,
        reports_early=repeated,
    )
    # Use collect_set because duplicate rows share a row hash and would each add the same positions.
    return checkpoint_and_count(
        matches_df.groupBy("row").agg(F.collect_set("place").alias("places")),
        F.size("places"),
    )


def _to_chunk_word_indices(
    words: Words, positions_by_text: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text lists of word positions into (indices within the chunk, positions within each text)."""
    positions, bounds = from_list_array(positions_by_text)
    return np.repeat(words.bounds[:-1], np.diff(bounds)) + positions, positions


def _remove_words(words: Words, is_removed: np.ndarray) -> tuple:
    """Drop the words flagged by `is_removed` and return the `_RESULT_SCHEMA` columns."""
    n_removed = segment_sum(is_removed, words.bounds)
    positions = words.places()
    kept_words = to_list_array(
        words.strings(np.flatnonzero(~is_removed)),
        lengths_to_bounds(words.counts() - n_removed),
    )
    is_span_start = is_removed & ((positions == 0) | ~np.roll(is_removed, 1))
    is_span_end = is_removed & ((words.remaining() == 1) | ~np.roll(is_removed, -1))
    spans = pa.StructArray.from_arrays(
        [positions[is_span_start], positions[is_span_end] + 1], ["start", "end"]
    )
    return (
        words.counts(),
        n_removed,
        pc.binary_join(kept_words, " "),
        to_list_array(
            spans, lengths_to_bounds(segment_sum(is_span_start, words.bounds))
        ),
    )
