"""Bin-pack pieces into as few sequences as possible using an island-model genetic algorithm.

Pieces are hash-partitioned into shards of bounded size. Each shard is solved by a ring of islands, each a Spark group
with its own population. After every epoch, each island's best solution migrates to the next island via a shuffle.

The least-filled sequences from each group of shards are then merged into a new shard and repacked, repeating until
one shard remains. This lets pieces from one shard fill unused capacity in another.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellclock.llm.arrays import lengths_to_offsets, to_list_array
from spellclock.llm.packing.genetics import Island
from spellclock.llm.tasks import distribute_library
from spellclock.sources.workspace import (
    materialize,
    materialize_with_metrics,
    repartition_by_keys,
)

# Number of shards whose least-filled sequences are merged into one new shard.
SHARD_MERGE_FACTOR = 4

_INDIVIDUAL_SCHEMA = "shard long, island int, lengths array<int>, bins array<int>, n_bins int, evenness double"


@dataclass(frozen=True)
class EvolutionConfig:
    """Search parameters for the genetic algorithm.

    Attributes:
        shard_pieces: Target number of pieces per shard.
        islands: Number of islands (subpopulations) per shard.
        population: Number of solutions retained per island.
        epochs: Number of rounds of evolution and migration.
        offspring: Number of offspring per island per epoch.
        seed: Random seed, which keeps task retries deterministic.
    """

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 5
    epochs: int = 3
    offspring: int = 60
    seed: int = 0


def pack_sequences(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and an `offset` that is contiguous from 0 and within `capacity`.

    Input columns are preserved, except that existing `sequence_id` and `offset` columns are replaced. The input is
    materialized once to shared storage, so drop unneeded columns first. No shard uses more sequences than best-fit
    decreasing would.

    Duplicate rows and rows of equal length are separate pieces, placed in read order. A null length counts as zero,
    and a length below zero or above `capacity` raises ValueError. Empty input returns an empty DataFrame.
    """
    distribute_library(pieces.sparkSession)
    length = F.coalesce(F.col("length"), F.lit(0)).cast("int").alias("length")
    piece_struct = F.struct("*").alias("piece")
    indexed_df, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("row"), length, piece_struct
        ),
        pieces=F.count("*"),
        misfits=F.count_if(~F.col("length").between(0, capacity)),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have a length outside 0 to {capacity}"
        )

    n_shards = math.ceil(max(metrics["pieces"], 1) / config.shard_pieces)
    assigned_df = indexed_df.join(
        _assign_sequence_ids(indexed_df, n_shards, capacity, config), "row"
    )
    cumulative_window = (
        Window.partitionBy("sequence_id")
        .orderBy("row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return assigned_df.select(
        "piece.*",
        "sequence_id",
        (F.sum("length").over(cumulative_window) - F.col("length")).alias("offset"),
    )


def _assign_sequence_ids(
    df: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the `sequence_id` assigned to each `row`."""
    shard = F.pmod(F.xxhash64("row"), F.lit(n_shards))
    null_sequence_id = F.lit(None).cast("long")
    sharded_df = df.select(
        shard.alias("shard"), "row", "length", null_sequence_id.alias("sequence_id")
    )
    packed_df, finalized_dfs = _pack_shards(sharded_df, n_shards, capacity, config), []

    sequence_length = F.sum("length").over(
        Window.partitionBy("shard").orderBy("sequence_id").rangeBetween(0, 0)
    )
    # All pieces in a sequence share a rank, so a sequence is never partially repacked.
    rank = F.rank().over(Window.partitionBy("shard").orderBy("fill", "sequence_id"))
    should_repack = (F.col("fill") < capacity) & (
        rank <= math.ceil(config.shard_pieces / SHARD_MERGE_FACTOR)
    )
    while n_shards > 1:
        n_shards = math.ceil(n_shards / SHARD_MERGE_FACTOR)
        flagged_df = materialize(
            packed_df.withColumn("fill", sequence_length).withColumn(
                "reopens", should_repack
            )
        )
        finalized_dfs.append(flagged_df.filter(~F.col("reopens")))
        repack_df = flagged_df.filter("reopens").withColumn(
            "shard", F.col("shard") % n_shards
        )
        packed_df = _pack_shards(repack_df, n_shards, capacity, config)
    return reduce(
        DataFrame.unionByName,
        (
            part_df.select("row", "sequence_id")
            for part_df in (*finalized_dfs, packed_df)
        ),
    )


def _pack_shards(
    df: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Pack the rows of each `shard`. Rows that already have a `sequence_id` reuse the shard's existing sequences."""
    items = F.sort_array(
        F.collect_list(F.struct("row", "length", "sequence_id"))
    ).alias("items")
    shards = materialize(
        df.groupBy("shard").agg(
            items, F.sort_array(F.collect_set("sequence_id")).alias("ids")
        )
    )
    islands = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island")
    previous_ids = F.array_compact("items.sequence_id").alias("earlier")
    individuals = shards.select(
        "shard", islands, F.col("items.length").alias("lengths"), previous_ids
    )
    for epoch in range(config.epochs):
        individuals = _evolve_epoch(individuals, epoch, capacity, config)
    best_df = individuals.groupBy("shard").agg(
        F.min(F.struct("n_bins", "evenness", "bins"))["bins"].alias("bins")
    )

    def get_sequence_id(bin_index: Column) -> Column:
        return F.coalesce(
            F.get("ids", bin_index), bin_index.cast("long") * n_shards + F.col("shard")
        )

    return (
        shards.select("shard", "ids", "items.row", "items.length")
        .join(best_df, "shard")
        .withColumn("sequence_id", F.transform("bins", get_sequence_id))
        .select("shard", F.inline(F.arrays_zip("row", "length", "sequence_id")))
    )


def _evolve_epoch(
    individuals: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each island for one epoch and migrate a copy of its best individual to the next island."""

    def evolve_island(group: pa.Table) -> pa.Table:
        shard_id = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, shard_id, island_id, epoch]),
        )
        if epoch == 0:
            population = island.founders(config.population)
            # Seed the population with the previous solution so that repacking never uses more sequences.
            if len(previous_ids := group["earlier"][0].values.to_numpy()):
                population.append(np.unique(previous_ids, return_inverse=True)[1])
        else:
            population = sorted(
                (bins.values.to_numpy() for bins in group["bins"]),
                key=np.ndarray.tobytes,
            )
        population = island.evolve(population, config.population, config.offspring)
        solutions = [population[0], *(population if epoch + 1 < config.epochs else [])]
        offsets = lengths_to_offsets([len(lengths)] * len(solutions))
        costs = [island.cost(bins) for bins in solutions]
        return pa.table(
            {
                "shard": [shard_id] * len(solutions),
                "island": np.int32(
                    [(island_id + 1) % config.islands]
                    + [island_id] * (len(solutions) - 1)
                ),
                "lengths": to_list_array(np.tile(lengths, len(solutions)), offsets),
                "bins": to_list_array(
                    np.concatenate(solutions).astype(np.int32), offsets
                ),
                "n_bins": np.int32([n_bins for n_bins, _ in costs]),
                "evenness": [evenness for _, evenness in costs],
            }
        )

    return (
        repartition_by_keys(individuals, "shard", "island")
        .groupBy("shard", "island")
        .applyInArrow(evolve_island, _INDIVIDUAL_SCHEMA)
    )
