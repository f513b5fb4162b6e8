"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020), safe for nodes of any degree."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.llm.tasks import distribute_library
from spellclock.operators.lookup import Lookup
from spellclock.sources.workspace import materialize, materialize_with_metrics


def merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same `component` label to all members whose labels are connected by `edges` (`component`, `other`).

    Each iteration replaces every label with the minimum-hash label among itself and its neighbours. Hashing
    prevents a long chain from shrinking by only one node per iteration. Adjacency lists are never collected: the
    minimum uses partial aggregation, and relabelling goes through a `Lookup`.
    """
    distribute_library(members.sparkSession)
    while True:
        hashed_edges = edges.select(
            "component", "other", F.xxhash64("component"), F.xxhash64("other")
        )
        edges, metrics = materialize_with_metrics(
            hashed_edges.mapInArrow(_compress_paths, "component long, other long"),
            count=F.count("*"),
        )
        if not metrics["count"]:
            return members
        members, edges = _contract_graph(members, edges)


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress paths before shuffling by linking each node directly to the minimum-hash node reachable in its batch."""
    for batch in batches:
        nodes, hashes = np.array(
            [column.to_numpy() for column in batch.columns]
        ).reshape(2, -1)
        _, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = nodes[first_indices]
        roots = np.arange(len(first_indices))
        endpoints = ranks.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.record_batch({"component": nodes, "other": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _contract_graph(
    members: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    component = F.col("component")
    neighbours = edges.union(_reverse_edges(edges)).union(
        members.select(component, component)
    )
    representatives = neighbours.groupBy("component").agg(
        F.min_by("other", F.xxhash64("other")).alias("name"), F.count("*").alias("uses")
    )
    label_lookup = Lookup(
        representatives, ["component"], "uses", where=F.col("name") != component
    )

    def relabel(df: DataFrame) -> DataFrame:
        return (
            label_lookup.join(df, "left")
            .withColumn("component", F.coalesce("name", "component"))
            .drop("name")
        )

    remaining_edges = relabel(_reverse_edges(relabel(edges))).filter(
        component != F.col("other")
    )
    return materialize(relabel(members)), remaining_edges.distinct()


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.col("other").alias("component"), F.col("component").alias("other")
    )
