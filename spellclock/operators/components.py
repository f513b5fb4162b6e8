"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellclock.sources.workspace import materialize_with_metrics


def connected_components(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Map each node of the undirected edges `(node, other)` to its `root`, the smallest node in its component.

    Roots have no row of their own. The `graph_keys` columns identify independent graphs. The algorithm runs until
    convergence, which takes a number of iterations logarithmic in the length of the longest path. All edges of a
    node are shuffled to one task, so nodes must come from a bounded set, such as the dictionary.
    """
    node, neighbor = F.col("node"), F.col("other")
    min_node = F.least(
        node, F.min(neighbor).over(Window.partitionBy(*graph_keys, "node"))
    )
    prev_metrics = None
    while True:
        symmetric_edges = edges.select(
            *graph_keys, _edges((node, neighbor), (neighbor, node))
        )
        large_star = (
            symmetric_edges.withColumn("smallest", min_node)
            .filter(neighbor > node)
            .select(
                *graph_keys, neighbor.alias("node"), F.col("smallest").alias("other")
            )
        )
        small_star = (
            large_star.withColumn("smallest", min_node)
            .select(
                *graph_keys,
                _edges((node, F.col("smallest")), (neighbor, F.col("smallest")))
            )
            .filter(node != neighbor)
            .distinct()
        )
        edges, metrics = materialize_with_metrics(
            small_star,
            size=F.count("*"),
            digest=F.bit_xor(F.xxhash64(*graph_keys, node, neighbor)),
        )
        if metrics == prev_metrics:
            return edges.withColumnRenamed("other", "root")
        prev_metrics = metrics


def _edges(*pairs: tuple[Column, Column]) -> Column:
    return F.inline(
        F.array(
            *(
                F.struct(node.alias("node"), neighbor.alias("other"))
                for node, neighbor in pairs
            )
        )
    )
