"""Find benchmark items inside documents, allowing for word substitutions, insertions and deletions.

An item with a budget of k word edits is split into k + 1 segments. Any passage within that edit distance
contains at least one segment unchanged, so exact segment hits find every match. Myers' bit-parallel algorithm
(1999) then computes the true distance, only around the hits. The corpus is never shuffled: the benchmark is
broadcast in blocks of bounded size.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import (
    lengths_to_bounds,
    combine_hashes,
    grouped,
    get_parent_indices,
    scale_to_range,
    window_hashes,
)
from keyloom.llm.frames import (
    stage,
    checkpoint_and_count,
    sanitize_text,
    with_computed_columns,
)
from keyloom.llm.words import Words, split_words

_MATCHES_TYPE = "array<struct<item_id: long, distance: int, end_word: long>>"
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_PREFILTER_SLOTS = 1 << 22


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Match each row's `text` against `benchmark` rows (item_id, text), adding `matches` and `contaminated`.

    An item of n words matches a passage within floor(`error_rate` * n) word edits. A word is a case-insensitive
    run of letters and digits, or a single Chinese or Japanese character. `matches` lists each matching item by
    id, with its minimum `distance` and the exclusive end offset, in words, of the first passage at that distance.
    The documents are scanned once for roughly every `block_bytes` of the benchmark.

    Null or empty texts and items without words never match. Duplicate items count once, and an item with a
    null id is reported with a null `item_id`. Document rows are evaluated independently, including duplicates.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text()
    ).distinct()
    items_df, total_bytes = checkpoint_and_count(items_df, F.octet_length("text") + 8)
    num_blocks = math.ceil(total_bytes / block_bytes)

    result_df = docs.withColumn("matches", F.array().cast(_MATCHES_TYPE))
    for block_id in range(num_blocks):
        block_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            tuple(_Index.of(block_items, error_rate))
        )
        result_df = _add_matches(result_df, broadcast_index)
        if block_id < num_blocks - 1:
            result_df = stage(result_df)
            broadcast_index.unpersist()
    return result_df.withColumns(
        {"matches": F.sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


def find_nearest_passage(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any passage of `text`, and the end of the first such passage.

    Bit i of `vert_pos` or `vert_neg` is set where the current column of the edit distance matrix has a
    positive or negative vertical delta at row i.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~((horiz_pos << 1) | diag_zero)) & full_mask
        best = min(best, (distance, end))
    return best


def _split_alphanumeric_words(texts: pa.Array) -> Words:
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return split_words(texts, _ASCII_SEPARATORS)


class _Index(NamedTuple):
    """A search index over one block of items: their word hashes, and their segments sorted by hash (`keys`).

    `sieve` is a prefilter that rejects most keys that are not in the index.
    """

    item_ids: list[int | None]
    words: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    widths: list[int]
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, benchmark: pa.Table, error_rate: float) -> "_Index":
        words = _split_alphanumeric_words(benchmark["text"].combine_chunks())
        hashes = words.hashes()
        word_counts = words.counts()
        budgets = (word_counts * error_rate + 1e-9).astype(np.int64)
        segment_bounds = lengths_to_bounds(np.minimum(budgets + 1, word_counts))
        item_idx = get_parent_indices(segment_bounds)
        segment_idx = np.arange(len(item_idx)) - segment_bounds[item_idx]
        offsets, ends = (
            (segment_idx + step)
            * word_counts[item_idx]
            // np.diff(segment_bounds)[item_idx]
            for step in (0, 1)
        )

        keys = np.zeros(len(item_idx), np.uint64)
        widths = np.unique(ends - offsets).tolist()
        for width in widths:
            has_width = ends - offsets == width
            keys[has_width] = window_hashes(hashes, width)[
                (words.bounds[item_idx] + offsets)[has_width]
            ]
        order = np.argsort(keys)
        prefilter = np.zeros(_PREFILTER_SLOTS, bool)
        prefilter[scale_to_range(keys, _PREFILTER_SLOTS)] = True
        item_ids = benchmark["item_id"].to_pylist()
        return cls(
            item_ids,
            hashes,
            words.bounds,
            budgets,
            widths,
            keys[order],
            item_idx[order],
            offsets[order],
            prefilter,
        )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the (item_id, distance, end_word) matches for each text."""
        words = _split_alphanumeric_words(texts)
        matches = [[] for _ in range(len(texts))]
        hashes = words.hashes()
        for text_idx, hits in self._hits(words, hashes).items():
            hits_by_item = defaultdict(list)
            for segments, positions in hits:
                for item_idx, offset in zip(
                    self.items[segments].tolist(), self.offsets[segments].tolist()
                ):
                    hits_by_item[item_idx].append((positions, offset))
            text_hashes = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            for item_idx, item_hits in hits_by_item.items():
                candidate_starts = np.concatenate(
                    [positions - offset for positions, offset in item_hits]
                )
                distance, end = min(
                    self._verify(item_idx, candidate_starts, text_hashes)
                )
                if distance <= self.budgets[item_idx]:
                    matches[text_idx].append((self.item_ids[item_idx], distance, end))
        return matches

    def _hits(
        self, words: Words, hashes: np.ndarray
    ) -> dict[int, list[tuple[slice, np.ndarray]]]:
        """Find exact segment hits per text, as (index slice of identical segments, word positions) pairs."""
        text_indices = words.owners()
        remaining = words.remaining()
        hits = defaultdict(list)
        for width in self.widths:
            keys = window_hashes(hashes, width)
            positions = np.flatnonzero(
                self.sieve[scale_to_range(keys, _PREFILTER_SLOTS)]
                & (remaining >= width)
            )
            left, right = (
                np.searchsorted(self.keys, keys[positions], side)
                for side in ("left", "right")
            )
            positions, left, right = (
                values[left < right] for values in (positions, left, right)
            )
            order, group_bounds = grouped(
                combine_hashes(keys[positions], text_indices[positions])
            )
            for start, end in pairwise(group_bounds.tolist()):
                first_hit = order[start]
                text_idx = int(text_indices[positions[order[start]]])
                hits[text_idx].append(
                    (
                        slice(left[first_hit], right[first_hit]),
                        positions[order[start:end]] - words.bounds[text_idx],
                    )
                )
        return hits

    def _verify(
        self, item_idx: int, starts: np.ndarray, text_hashes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the best (distance, end) in each candidate window. Overlapping windows are merged to avoid rescanning."""
        pattern = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]].tolist()
        budget = int(self.budgets[item_idx])
        starts = np.sort(starts)
        for window_starts in np.split(
            starts, np.flatnonzero(np.diff(starts) > len(pattern) + 2 * budget) + 1
        ):
            start = max(0, int(window_starts[0]) - budget)
            distance, end = find_nearest_passage(
                pattern,
                text_hashes[start : window_starts[-1] + len(pattern) + budget].tolist(),
            )
            yield distance, start + end


def _add_matches(docs: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    def append_matches(texts, existing_matches):
        new_matches = _Index(*broadcast_index.value).search(texts)
        return [
            [
                [tuple(match.values()) for match in old] + new
                for old, new in zip(existing_matches.to_pylist(), new_matches)
            ]
        ]

    return with_computed_columns(
        docs, append_matches, f"matches {_MATCHES_TYPE}", "matches"
    )
