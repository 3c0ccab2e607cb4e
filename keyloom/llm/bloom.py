"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits per key.

A count c is quantised to its level, 1 + floor(log2 c), and the key is inserted once for each level up to
that. A lookup probes level 1, 2, ... until one is absent. False positives can only overestimate a level,
and rarely by more than one.

The filter is stored as a table of shards, so it can be built and probed at any size. The bits of one probe lie
in one 64-bit word, and the levels of one key in consecutive words, so a lookup costs about one cache miss.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.arrays import mix64, fast_mod, run_bounds, scale_to_range
from keyloom.llm.exchange import from_binary, to_binary
from keyloom.llm.frames import stage

# Keys, bits and levels are packed into binary columns, which Spark copies in bulk instead of element by element.
REQUEST_SCHEMA = "asker long, shard long, keys binary"
# Each row packs many counts; `entries` is the sum of their levels.
COUNTS_SCHEMA = "keys binary, counts binary, entries long"

_BITS_PER_PROBE = 5
_MAX_SHARD_WORDS = 1 << 16
_SHARDS_PER_FETCH = 64
_MAX_LEVEL = 63
_KEYS_IN_CACHE = 1 << 15


def count_to_level(count: Column | str) -> Column:
    return F.length(F.bin(count))


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate the count for each level as the geometric midpoint of its range, or 0 for level 0."""
    upper_bounds = 2.0 ** np.arange(_MAX_LEVEL + 1)
    return np.sqrt(upper_bounds / 2 * (upper_bounds - 1)).take(levels)


def build_counts_row(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Pack keys and their 64-bit counts into a single `COUNTS_SCHEMA` row."""
    entries = pa.array([_quantize_counts(counts).sum()], pa.int64())
    return pa.record_batch(
        {"keys": to_binary(keys), "counts": to_binary(counts), "entries": entries}
    )


def pack_counts(counts_df: DataFrame) -> DataFrame:
    """Pack (key, count) rows into `COUNTS_SCHEMA` rows."""

    def pack_batches(batches):
        for batch in batches:
            yield build_counts_row(batch["key"].to_numpy(), batch["count"].to_numpy())

    return counts_df.select("key", F.col("count").cast("long")).mapInArrow(
        pack_batches, COUNTS_SCHEMA
    )


def count_filter_entries(packed_df: DataFrame) -> int:
    """Count the filter entries needed to store `COUNTS_SCHEMA` rows. Each key needs at least one."""
    return packed_df.agg(F.sum("entries")).first()[0] or 0


def read_levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up the level of each key in a filter given as one row of words per shard."""
    if len(keys) > _KEYS_IN_CACHE:
        key_chunks = np.array_split(keys, math.ceil(len(keys) / _KEYS_IN_CACHE))
        return np.concatenate([read_levels(bits, chunk) for chunk in key_chunks])
    shards, shard_words = bits.shape
    hashes = mix64(keys)
    word_idx = scale_to_range(hashes, shard_words - _MAX_LEVEL)
    if shards > 1:
        word_idx += _get_shard_ids(keys, shards) * shard_words
    levels = np.zeros(len(keys), np.int8)
    active_idx = np.arange(len(keys))
    mask, next_mask = _build_probe_mask(hashes), None
    for level in range(1, _MAX_LEVEL + 1):
        hits = np.flatnonzero(bits.ravel()[level:].take(word_idx) & mask == mask)
        if not len(hits):
            break
        active_idx = active_idx.take(hits)
        word_idx = word_idx.take(hits)
        levels[active_idx] = level
        mask, next_mask = (
            _build_probe_mask(mix64(hashes[active_idx]))
            if level == 1
            else next_mask.take(hits)
        ), mask.take(hits)
    return levels


def build_lookup_requests(
    requester_id: int, keys: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Build the `REQUEST_SCHEMA` rows that look up the levels of `keys`, one row per shard."""
    shard_ids, packed_keys = _partition_by_shard(shards, keys)
    return pa.record_batch(
        {
            "asker": np.full(len(shard_ids), requester_id),
            "shard": shard_ids,
            "keys": packed_keys,
        }
    )


def answered_levels(answers: pa.Table, shards: int, keys: np.ndarray) -> np.ndarray:
    """Unpack responses into one level per key. Pass the keys given to `build_lookup_requests`, in the same order."""
    levels = np.empty(len(keys), np.int8)
    levels[_argsort_by_shard(keys, shards)[0]] = from_binary(
        answers.sort_by("shard")["levels"], np.int8
    )[0]
    return levels


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A sharded log-frequency Bloom filter. `table` has one (shard, bits) row per non-empty shard."""

    table: DataFrame
    shards: int
    shard_words: int

    @classmethod
    def build(cls, counts_df: DataFrame, bits_per_entry: float) -> "LogFrequencyFilter":
        """Build from (key, count) rows with distinct, hashed keys. 12 bits per entry gives a 1% false positive rate."""
        return cls.build_packed(pack_counts(counts_df), bits_per_entry)

    @classmethod
    def build_packed(
        cls, packed_df: DataFrame, bits_per_entry: float
    ) -> "LogFrequencyFilter":
        """Like `build`, but from `COUNTS_SCHEMA` rows. Each input batch shuffles one row per shard."""
        total_words = math.ceil(
            (count_filter_entries(packed_df) or 1) * bits_per_entry / 64
        )
        shards = math.ceil(total_words / _MAX_SHARD_WORDS)
        shard_words = math.ceil(total_words / shards) + _MAX_LEVEL

        def partition_batches(batches):
            for batch in batches:
                keys = from_binary(batch["keys"], np.uint64)[0]
                counts = from_binary(batch["counts"], np.int64)[0]
                yield pa.record_batch(
                    _partition_by_shard(shards, keys, _quantize_counts(counts)),
                    ["shard", "keys", "levels"],
                )

        def build_shard(rows):
            bits = _build_shard_bits(
                from_binary(rows["keys"], np.uint64)[0],
                from_binary(rows["levels"], np.int8)[0],
                shard_words,
            )
            return pa.table({"shard": rows["shard"][:1], "bits": to_binary(bits)})

        by_shard = packed_df.mapInArrow(
            partition_batches, "shard long, keys binary, levels binary"
        ).groupBy("shard")
        return cls(
            stage(by_shard.applyInArrow(build_shard, "shard long, bits binary")),
            shards,
            shard_words,
        )

    @property
    def size_in_bytes(self) -> int:
        return 8 * self.shards * self.shard_words

    def to_array(self) -> np.ndarray:
        """Collect the whole filter to the driver for `read_levels`; check `size_in_bytes` first."""
        bits = np.zeros((self.shards, self.shard_words), np.uint64)
        for first_shard in range(0, self.shards, _SHARDS_PER_FETCH):
            shards_df = self.table.filter(
                F.col("shard").between(first_shard, first_shard + _SHARDS_PER_FETCH - 1)
            )
            for batch in shards_df.toArrow().to_batches():
                words, _ = from_binary(batch["bits"], np.uint64)
                bits[batch["shard"].to_numpy()] = words.reshape(-1, self.shard_words)
        return bits

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return (asker, shard, levels) for each `REQUEST_SCHEMA` row, with one byte per key.

        Each task keeps one shard in memory at a time.
        """

        def probe_shards(batches):
            shard_cache = {}
            empty_bits = np.zeros(_MAX_LEVEL + 1, np.uint64)
            for batch in batches:
                shard_ids = batch["shard"].to_numpy()
                for start, end in pairwise(run_bounds(shard_ids).tolist()):
                    if not batch["asker"][start].is_valid:
                        shard_cache = {
                            shard_ids[start]: from_binary(
                                batch["keys"][start : start + 1], np.uint64
                            )[0]
                        }
                        start += batch["asker"][start:end].null_count
                    requests = batch[start:end]
                    bits = shard_cache.get(shard_ids[end - 1], empty_bits).reshape(
                        1, -1
                    )
                    keys, bounds = from_binary(requests["keys"], np.uint64)
                    levels = to_binary(read_levels(bits, keys), bounds)
                    yield pa.record_batch(
                        {
                            "asker": requests["asker"],
                            "shard": requests["shard"],
                            "levels": levels,
                        }
                    )

        # With fewer shards than partitions, replicate each shard and salt the requests to spread them over the replicas.
        num_replicas = math.ceil(
            int(requests_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            / self.shards
        )
        replicas_df = self.table.selectExpr(
            "shard", "bits AS keys", f"explode(sequence(0, {num_replicas - 1})) AS copy"
        )
        salted_df = requests_df.withColumn(
            "copy", F.pmod(F.xxhash64("asker"), F.lit(num_replicas))
        )
        combined_df = salted_df.unionByName(
            replicas_df, allowMissingColumns=True
        ).repartition("shard", "copy")
        # The row holding a shard's bits has a null `asker`, so it sorts before that shard's requests.
        sorted_df = combined_df.sortWithinPartitions(
            "shard", F.asc_nulls_first("asker")
        )
        return sorted_df.mapInArrow(
            probe_shards, "asker long, shard long, levels binary"
        )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return (np.searchsorted(1 << np.arange(1, _MAX_LEVEL), counts, "right") + 1).astype(
        np.int8
    )


def _get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    return fast_mod(keys.view(np.int64), shards)


def _argsort_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort keys by shard, and the shard id of each key."""
    shard_ids = np.empty(len(keys), np.min_scalar_type(shards))
    for start in range(0, len(keys), _KEYS_IN_CACHE):
        shard_ids[start : start + _KEYS_IN_CACHE] = _get_shard_ids(
            keys[start : start + _KEYS_IN_CACHE], shards
        )
    return np.argsort(shard_ids, kind="stable"), shard_ids


def _partition_by_shard(shards: int, keys: np.ndarray, *fields: np.ndarray) -> list:
    """Return columns of shard ids, packed keys and packed `fields`, with one row per non-empty shard."""
    order, shard_ids = _argsort_by_shard(keys, shards)
    shard_ids = shard_ids.take(order)
    bounds = run_bounds(shard_ids)
    return [
        shard_ids[bounds[:-1]].astype(np.int64),
        *(to_binary(field.take(order), bounds) for field in (keys, *fields)),
    ]


def _build_shard_bits(
    keys: np.ndarray, levels: np.ndarray, shard_words: int
) -> np.ndarray:
    """Build the bit array of one shard. A key's consecutive levels alternate between two masks."""
    hashes = mix64(keys)
    bits = np.zeros(shard_words, np.uint64)
    word_idx = scale_to_range(hashes, shard_words - _MAX_LEVEL)
    masks = (_build_probe_mask(mix64(hashes)), _build_probe_mask(hashes))
    for level in range(1, levels.max() + 1):
        active_idx = np.flatnonzero(levels >= level)
        np.bitwise_or.at(
            bits, word_idx[active_idx] + level, masks[level % 2][active_idx]
        )
    return bits


def _build_probe_mask(hashes: np.ndarray) -> np.ndarray:
    """Build a 64-bit probe mask per hash, taking the bit positions from the low half of the hash."""
    mask = np.zeros(len(hashes), np.uint64)
    for bit in range(_BITS_PER_PROBE):
        mask |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return mask
