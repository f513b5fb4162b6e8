"""Approximate maximum inner product search with an LSH Forest (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of the vectors' random-hyperplane hashes. A query descends each tree to its longest
matching prefix, then ascends all trees synchronously, collecting candidates under progressively shorter prefixes. It
stops once a vector as close as its kth best would have been found with the target probability (Aumueller et al.,
2019). The recall guarantee therefore holds for any data, and only the search cost depends on how clustered it is.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellclock.llm.arrays import slice_by_size, concat_ranges, run_starts
from spellclock.llm.tasks import distribute_library
from spellclock.operators.lookup import Lookup
from spellclock.sources.workspace import repartition_by_keys

HASH_BITS = 32
MIN_BLOCK_QUERIES = 32
_HASH_BATCH_ROWS = 1024

# These limits bound a search's working memory, regardless of how many vectors share a prefix.
_QUERIES_PER_BATCH = 32
_PRODUCTS_PER_BATCH = 1024 * 1024
_ENTRIES_PER_BATCH = 32 * 1024
_SCORE_BATCH_ROWS = 512


@dataclass(frozen=True)
class ForestConfig:
    """Settings for building and searching the LSH forest.

    Attributes:
        trees: number of trees. More trees let a query stop at longer prefixes, with fewer candidates.
        recall: minimum probability of finding each true neighbour.
        shard_bytes: memory budget for the vectors and trees of one task.
        block_queries: maximum number of queries that one task runs against a shard.
        seed: random seed for the hyperplanes.
    """

    trees: int = 128
    recall: float = 0.95
    shard_bytes: int = 64 * 1024 * 1024
    block_queries: int = 8192
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return the approximate top `k` vectors by inner product for each query, excluding the query's own id.

    Both inputs have `vec_id` and `embedding`. All vectors are hash-partitioned into shards, each with its own forest,
    and the queries run against every shard in blocks. Returns `query_id`, `rank` (1-based), `vec_id` and `score`,
    the exact inner product in double precision. Ties are broken by the smaller id.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    component. A query is compared only with vectors of the same dimension, and returns all of them if there are fewer
    than `k`. Rows are deduplicated by id, keeping the lexicographically greatest vector. Other columns are ignored,
    and an empty input gives an empty result.
    """
    spark = vectors.sparkSession
    distribute_library(spark)
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    partition_plan = _plan_partitions(vectors, queries, settings)
    shards = partition_plan.join(vectors).select(
        *vectors.columns, _assign_partition("shard"), _explode_partitions("block")
    )
    blocks = partition_plan.join(queries).select(
        *queries.columns, _explode_partitions("shard"), _assign_partition("block")
    )
    blocks = blocks.toDF(*(f"query_{name}" for name in blocks.columns))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, settings)

    vector_keys = ["width", "shard", "block"]
    query_keys = [f"query_{name}" for name in vector_keys]
    cogrouped = (
        repartition_by_keys(shards, *vector_keys)
        .groupBy(*vector_keys)
        .cogroup(repartition_by_keys(blocks, *query_keys).groupBy(*query_keys))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    candidates_df = cogrouped.applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class TopKCandidates:
    """Tracks the top `k` candidate rows for each query in a batch. Ties are broken by the smaller id.

    Fetching a vector costs more than multiplying it, so a row is multiplied with all queries when it is first seen.
    The rounding error of these products depends on their position in the matrix, which would break ties arbitrarily.
    They are therefore used only for pruning, and the few remaining candidates are rescored pairwise.

    Args:
        score_bounds: upper bound on each query's score, equal to its norm times the largest vector norm.
        skipped: boolean mask of shape (queries, rows) marking the rows to exclude for each query.

    Attributes:
        owners, rows, scores: parallel arrays with the query index, row index and score of each top-k candidate.
        kth_best: each query's kth best score, or negative infinity while it has fewer than `k` candidates.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        score_bounds: np.ndarray,
        skipped: np.ndarray,
    ) -> None:
        self._vectors = vectors
        self._ids = ids
        self._queries = queries
        self._k = k
        self._rounding = 4 * vectors.shape[1] * np.spacing(score_bounds)
        self._is_skipped = skipped.ravel()
        self._is_offered = np.zeros(skipped.size, bool)
        self._products = np.empty((len(queries), len(vectors)))
        self._columns = np.full(len(vectors), -1)
        self._n_columns = 0
        self.owners = np.empty(0, np.int64)
        self.rows = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.kth_best = np.full(len(queries), -np.inf)

    def offer(self, query_indices: np.ndarray, rows: np.ndarray) -> None:
        """Update the top `k` with candidate (query index, row) pairs. Duplicate pairs are allowed."""
        offsets = query_indices * len(self._vectors)
        pairs = offsets + rows
        products = self._products.take(offsets + self._multiplied(rows))
        is_pruned = products < (self.kth_best - self._rounding).take(query_indices)
        candidates = pairs[~is_pruned]
        new_pairs = np.sort(
            candidates[~(self._is_offered[candidates] | self._is_skipped[candidates])]
        )
        self._is_offered[pairs] = True
        if len(new_pairs):
            self._rank(*np.divmod(new_pairs[run_starts(new_pairs)], len(self._vectors)))

    def offered(self) -> np.ndarray:
        """Return the pairs that were offered and not skipped, as flat indices into the mask."""
        return np.flatnonzero(self._is_offered & ~self._is_skipped)

    def _multiplied(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's column in the inner product cache, computing uncached rows into the next free columns."""
        if self._n_columns < len(self._vectors):
            is_requested = np.zeros(len(self._vectors), bool)
            is_requested[rows] = True
            for chunk in _iter_chunks(
                np.flatnonzero(is_requested & (self._columns < 0))
            ):
                start, self._n_columns = self._n_columns, self._n_columns + len(chunk)
                self._products[:, start : self._n_columns] = (
                    self._queries @ self._vectors.take(chunk, axis=0).T
                )
                self._columns[chunk] = np.arange(start, self._n_columns)
        return self._columns.take(rows)

    def _rank(self, query_indices: np.ndarray, rows: np.ndarray) -> None:
        exact_scores = [
            np.einsum(
                "ij,ij->i",
                self._vectors.take(row_chunk, axis=0),
                self._queries.take(query_chunk, axis=0),
            )
            for query_chunk, row_chunk in zip(
                _iter_chunks(query_indices), _iter_chunks(rows)
            )
        ]
        query_indices, rows = np.append(self.owners, query_indices), np.append(
            self.rows, rows
        )
        scores = np.concatenate([self.scores, *exact_scores])
        order = np.lexsort((self._ids[rows], -scores, query_indices))
        ranks = concat_ranges(1, np.bincount(query_indices))
        top_k = order[ranks <= self._k]
        kth = order[ranks == self._k]
        self.owners, self.rows, self.scores = (
            query_indices[top_k],
            rows[top_k],
            scores[top_k],
        )
        self.kth_best[query_indices[kth]] = scores[kth]


class LshForest:
    """An LSH forest over one shard. Each entry's key is its tree index followed by its hash bits.

    Vectors are augmented with an extra dimension so that they all have the same norm, which reduces maximum inner
    product search to angular search (Neyshabur and Srebro, 2015). `ids` break ties and default to the row indices.
    """

    def __init__(
        self, vectors: np.ndarray, settings: ForestConfig, ids: np.ndarray | None = None
    ) -> None:
        self._vectors, self._settings = vectors, settings
        self._ids = np.arange(len(vectors)) if ids is None else ids
        shape = (vectors.shape[1] + 1, settings.trees * HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        self._roots = np.arange(settings.trees, dtype=np.int64) << HASH_BITS
        norms = np.linalg.norm(vectors, axis=1)
        self._longest = norms.max()
        augmented = np.column_stack(
            [vectors / self._longest, np.sqrt(1 - (norms / self._longest) ** 2)]
        )
        hashes = self._hash_strings(augmented).T
        self._keys = np.empty(hashes.size, np.int64)
        self._rows = np.empty(hashes.size, np.int32)
        for tree, tree_hashes in enumerate(hashes):
            entries = slice(tree * len(tree_hashes), (tree + 1) * len(tree_hashes))
            order = np.argsort(tree_hashes)
            self._keys[entries], self._rows[entries] = (
                self._roots[tree] | tree_hashes[order],
                order,
            )

    def candidates(
        self, queries: np.ndarray, k: int, skipped: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return all candidates visited by the search, and the top `k` as (query indices, rows, scores).

        Accepts one query or a batch. Queries ascend the trees together, and each stops at its own depth. `skipped`
        masks out rows per query. Visited candidates are flat indices into that mask (row indices for a single query).
        """
        queries = np.atleast_2d(queries)
        # Compute each query's norm and hash separately so that rounding does not depend on the rest of the batch.
        norms = np.array([np.linalg.norm(query) for query in queries])
        augmented = np.column_stack([queries / norms[:, None], np.zeros(len(queries))])
        keys = self._roots | np.vstack(
            [self._hash_strings(point[None]) for point in augmented]
        )
        low = high = np.searchsorted(self._keys, keys)
        score_bounds = norms * self._longest
        active = np.arange(len(queries))
        top_k = TopKCandidates(
            self._vectors, self._ids, queries, k, score_bounds, skipped
        )
        for depth in range(self._longest_match(keys, low), -1, -1):
            suffix_bits = HASH_BITS - depth
            min_keys = keys >> suffix_bits << suffix_bits
            new_low = self._places(min_keys, low)
            new_high = self._places(min_keys + (1 << suffix_bits), high)
            starts = np.hstack([new_low, high])
            sizes = np.hstack([low - new_low, new_high - high])
            for query_indices, rows in self._entries(active, starts, sizes):
                top_k.offer(query_indices, rows)
            cosines = (top_k.kth_best / score_bounds)[active].tolist()
            is_active = np.array(
                [
                    cosine == -math.inf or not self._is_enough(cosine, depth)
                    for cosine in cosines
                ]
            )
            active = active[is_active]
            keys = keys[is_active]
            low = new_low[is_active]
            high = new_high[is_active]
            if not len(active):
                break
        return top_k.offered(), (top_k.owners, top_k.rows, top_k.scores)

    def _places(self, keys: np.ndarray, hints: np.ndarray) -> np.ndarray:
        """Return the insertion point of each key, using binary search only where its hint is wrong."""
        before = self._keys.take(hints - 1, mode="clip")
        after = self._keys.take(hints, mode="clip")
        positions = hints.copy()
        needs_search = (before >= keys) | (after < keys)
        positions[needs_search] = np.searchsorted(self._keys, keys[needs_search])
        return positions

    def _entries(
        self, query_indices: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query indices, rows) batches for the entry ranges. `starts` and `sizes` have one row per query."""
        non_empty = np.nonzero(sizes)
        query_indices = query_indices[non_empty[0]]
        starts = starts[non_empty]
        sizes = sizes[non_empty]
        for batch in slice_by_size(sizes, _ENTRIES_PER_BATCH):
            rows = self._rows.take(concat_ranges(starts[batch], sizes[batch]))
            yield np.repeat(query_indices[batch], sizes[batch]), rows.astype(np.int64)

    def _longest_match(self, keys: np.ndarray, positions: np.ndarray) -> int:
        """Return the length of the longest prefix match in any tree. It is always adjacent to an insertion point."""
        adjacent_keys = self._keys[
            np.clip([positions - 1, positions], 0, len(self._keys) - 1)
        ]
        return HASH_BITS - int((adjacent_keys ^ keys).min()).bit_length()

    def _is_enough(self, cosine: float, depth: int) -> bool:
        bit_collision_prob = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return (
            1 - (1 - bit_collision_prob**depth) ** self._settings.trees
            >= self._settings.recall
        )

    def _hash_strings(self, points: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            points.astype(np.float32), math.ceil(len(points) / _HASH_BATCH_ROWS)
        )
        return np.vstack(
            [
                np.packbits(batch @ self._planes > 0, axis=1).view("<u4")
                for batch in batches
            ]
        )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: ForestConfig
) -> pa.Table:
    """Return the top `k` vectors in a shard for each query in a block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        ids = shard["vec_id"].to_numpy()
        query_ids = block["query_vec_id"].to_numpy()
        forest = LshForest(_to_matrix(shard["embedding"]), settings, ids)
        queries = _to_matrix(block["query_embedding"])
        for batch in _iter_chunks(
            np.arange(len(block)),
            min(_QUERIES_PER_BATCH, math.ceil(_PRODUCTS_PER_BATCH / len(shard))),
        ):
            query_indices, rows, scores = forest.candidates(
                queries[batch], k, skipped=ids == query_ids[batch, None]
            )[1]
            results.append((query_ids[batch[query_indices]], ids[rows], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _iter_chunks(
    values: np.ndarray, size: int = _SCORE_BATCH_ROWS
) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    grouped = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.max("embedding").alias("embedding")).withColumn(
        "width", F.array_size("embedding")
    )


def _plan_partitions(
    vectors: DataFrame, queries: DataFrame, settings: ForestConfig
) -> Lookup:
    """Compute the number of vector shards and query blocks for each embedding size."""
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_vectors = F.col("n_vectors")
    n_queries = F.col("n_queries")
    counts_df = vectors.groupBy("width").agg(F.count("*").alias("n_vectors"))
    counts_df = counts_df.join(
        queries.groupBy("width").agg(F.count("*").alias("n_queries")), "width", "left"
    )
    n_shards = F.ceil(
        n_vectors * (8 * F.col("width") + 12 * settings.trees) / settings.shard_bytes
    )
    min_parallel_blocks = F.least(
        F.ceil(n_cores / n_shards), F.ceil(n_queries / MIN_BLOCK_QUERIES)
    )
    n_blocks = F.greatest(
        F.ceil(n_queries / settings.block_queries), min_parallel_blocks
    )
    plan_df = counts_df.select(
        "width", "n_vectors", n_shards.alias("shards"), n_blocks.alias("blocks")
    )
    return Lookup(plan_df, ["width"], "n_vectors", where=F.col("blocks").isNotNull())


def _assign_partition(partition_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(f"{partition_col}s")).alias(partition_col)


def _explode_partitions(partition_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(f"{partition_col}s") - 1)).alias(
        partition_col
    )
