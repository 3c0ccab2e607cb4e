"""Bin-pack document pieces into training sequences with a grouping genetic algorithm (Falkenauer, 1996).

Pieces are hash-partitioned into shards of bounded size, each wasting about half a sequence compared with a
global packing. Each shard is searched with an island model: every island is a Spark group with its own population.
Crossover copies whole well-filled sequences from one parent into the other, removes the sequences that would
duplicate a piece, and reinserts the displaced pieces using best fit. Between epochs, a shuffle migrates each
island's best packing to the next island in its shard.

The first island starts from best-fit decreasing and the best packing is always retained (elitism), so no shard
is packed worse than that baseline. An island stops early when it reaches the lower bound on the sequence count.
"""

import math
from bisect import bisect_left, insort
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.arrays import from_list_array
from keyloom.llm.frames import stage, checkpoint_and_count, generate_temp_name

_UNPLACED = -1
_POPULATION_SCHEMA = "shard long, island int, sequences long, slack double, lengths array<int>, bins array<int>"


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Search settings for each shard of about `shard_pieces` pieces. `generations` is per island and epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 6
    epochs: int = 3
    generations: int = 40
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    config: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`, so that no sequence exceeds `capacity`.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive.
    Duplicate rows are packed separately, and pieces of equal length are placed in input order. Rows whose
    length is null, below 1 or above the capacity get null in both columns.
    """
    row_id_col = generate_temp_name()
    length = F.col("length")
    pieces, num_pieces = checkpoint_and_count(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    valid_pieces = pieces.filter(length.between(1, capacity)).select(
        F.col(row_id_col).alias("row"), length.cast("int")
    )
    shard = F.pmod(
        F.xxhash64("row"), F.lit(math.ceil(max(num_pieces, 1) / config.shard_pieces))
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("row", "length")))
    by_shard = valid_pieces.groupBy(shard.alias("shard"))
    shards = stage(
        by_shard.agg(
            sorted_pieces["row"].alias("rows"), sorted_pieces["length"].alias("lengths")
        )
    )

    assignments = shards.join(_find_best_packings(shards, capacity, config), "shard")
    assignments = assignments.select(
        "shard", F.inline(F.arrays_zip("rows", "lengths", "bins"))
    )
    sequence_window = Window.partitionBy("shard", "bins").orderBy("rows")
    positions = assignments.select(
        F.col("rows").alias(row_id_col),
        F.first("rows").over(sequence_window).alias("sequence_id"),
        (F.sum("lengths").over(sequence_window) - F.col("lengths")).alias("offset"),
    )
    return pieces.join(positions, row_id_col, "left").drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training sequences (sequence_id, length, ids, doc_ids, offsets) from packed pieces with `ids`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id")))
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
            pieces["doc_id"].alias("doc_ids"),
            pieces["offset"].alias("offsets"),
        )
    )


def _find_best_packings(
    shards: DataFrame, capacity: int, config: GeneticSearchConfig
) -> DataFrame:
    """Return each shard's best packing as (shard, bins), where `bins` holds each piece's shard-local sequence index."""
    island = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
    population = shards.select(
        "shard",
        island.alias("island"),
        "lengths",
        F.lit(None).cast("array<int>").alias("bins"),
    )
    # There are few rows but each is expensive, so set the partition count to stop Spark from coalescing by size.
    num_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(num_partitions, 4 * config.islands * max(shards.count(), 1))
    for epoch in range(config.epochs):
        population = _evolve_population(
            population.repartition(num_partitions, "shard", "island"),
            capacity,
            config,
            epoch,
        )
    best = F.min(F.struct("sequences", "slack", "bins"))
    return population.groupBy("shard").agg(best["bins"].alias("bins"))


def _evolve_population(
    population: DataFrame, capacity: int, config: GeneticSearchConfig, epoch: int
) -> DataFrame:
    islands = population.groupBy("shard", "island")
    return islands.applyInArrow(
        lambda members: _run_epoch(capacity, config, epoch, members), _POPULATION_SCHEMA
    )


class _Packing(NamedTuple):
    """A solution ranked by fewest `sequences`, then lowest `slack`, which favors a mix of full and near-empty bins."""

    sequences: int
    slack: float
    bins: np.ndarray


def _run_epoch(
    capacity: int, config: GeneticSearchConfig, epoch: int, members: pa.Table
) -> pa.Table:
    """Evolve one island and return its population, plus a copy of the best packing to migrate to the next island."""
    shard = members["shard"][0].as_py()
    island = members["island"][0].as_py()
    lengths = from_list_array(members["lengths"].drop_null()[:1])[0].astype(np.int64)
    operators = _GeneticOperators(
        lengths, capacity, np.random.default_rng([config.seed, shard, island, epoch])
    )

    initial_bins = from_list_array(members["bins"])[0].reshape(-1, len(lengths))
    population = _select_fittest(
        map(operators.rated, initial_bins), config.population
    ) or [operators.founder(noise=0.1 * island)]
    for generation in range(config.generations):
        if population[0].sequences <= operators.least_sequences:
            population = population[:1]
            break
        is_initializing = epoch == 0 and generation < config.population - 1
        candidate = (
            operators.founder(noise=0.3)
            if is_initializing
            else operators.child(population)
        )
        population = _select_fittest([*population, candidate], config.population)

    output_packings = [*population, population[0]]
    return pa.table(
        {
            "shard": [shard] * len(output_packings),
            "island": pa.array(
                [island] * len(population) + [(island + 1) % config.islands], pa.int32()
            ),
            "sequences": [packing.sequences for packing in output_packings],
            "slack": [packing.slack for packing in output_packings],
            # The island's next epoch needs only one copy of the lengths.
            "lengths": pa.array(
                [lengths.astype(np.int32)] + [None] * len(population),
                pa.list_(pa.int32()),
            ),
            "bins": pa.array(
                [packing.bins for packing in output_packings], pa.list_(pa.int32())
            ),
        }
    )


def _select_fittest(packings, count: int) -> list[_Packing]:
    """Return the best `count` packings, deduplicated by fitness. The result is independent of input order."""
    ranked = sorted(
        packings, key=lambda packing: (*packing[:2], packing.bins.tobytes())
    )
    return list({packing[:2]: packing for packing in ranked}.values())[:count]


class _GeneticOperators:
    """Initialization, fitness, crossover and mutation operators for the pieces of one shard."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        self.least_sequences = max(
            -(-lengths.sum() // capacity), (2 * lengths > capacity).sum()
        )

    def rated(self, bins: np.ndarray) -> _Packing:
        bin_loads = np.bincount(bins, self.lengths)
        dense_bin_ids = np.cumsum(bin_loads > 0, dtype=np.int32) - 1
        slack = 1 - np.mean((bin_loads[bin_loads > 0] / self.capacity) ** 2)
        return _Packing(int(dense_bin_ids[-1]) + 1, float(slack), dense_bin_ids[bins])

    def founder(self, noise: float) -> _Packing:
        return self._best_fit(np.full(len(self.lengths), _UNPLACED), noise)

    def child(self, population: list[_Packing]) -> _Packing:
        recipient = population[self.random.integers(len(population), size=2).min()]
        donor = population[self.random.integers(len(population))]
        bin_loads = np.bincount(donor.bins, self.lengths)
        well_filled_bins = np.flatnonzero(bin_loads >= np.median(bin_loads))
        injected_bins = self.random.choice(
            well_filled_bins,
            self.random.integers(1, 2 + math.isqrt(len(well_filled_bins))),
        )
        is_injected = np.isin(donor.bins, injected_bins)

        # Mutation also removes a few random sequences, weighted by their unused capacity.
        weights = self.capacity - np.bincount(recipient.bins, self.lengths) + 1
        mutated_bins = self.random.choice(
            recipient.sequences, self.random.integers(1, 6), p=weights / weights.sum()
        )
        is_displaced = np.isin(
            recipient.bins, np.concatenate([recipient.bins[is_injected], mutated_bins])
        )
        bins = np.where(
            is_injected,
            recipient.sequences + donor.bins,
            np.where(is_displaced, _UNPLACED, recipient.bins),
        )
        return self._best_fit(bins, self.random.choice([0.0, 0.1, 0.5]))

    def _best_fit(self, bins: np.ndarray, noise: float) -> _Packing:
        """Assign unplaced pieces using best-fit decreasing, with the sort order perturbed by `noise`."""
        unplaced = np.flatnonzero(bins == _UNPLACED)
        is_placed = bins != _UNPLACED
        priority = self.lengths[unplaced] * np.exp(
            noise * self.random.standard_normal(len(unplaced))
        )
        unplaced = unplaced[np.argsort(-priority, kind="stable")]
        bin_loads = np.bincount(bins[is_placed], self.lengths[is_placed]).astype(
            np.int64
        )
        open_ids = np.flatnonzero((bin_loads > 0) & (bin_loads < self.capacity))
        open_bins = sorted(
            zip((self.capacity - bin_loads[open_ids]).tolist(), open_ids.tolist())
        )
        next_bin_id = len(bin_loads)
        for piece, length in zip(unplaced.tolist(), self.lengths[unplaced].tolist()):
            best_fit_idx = bisect_left(open_bins, (length,))
            if best_fit_idx < len(open_bins):
                free_space, bin_id = open_bins.pop(best_fit_idx)
            else:
                free_space = self.capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            bins[piece] = bin_id
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return self.rated(bins)
