"""Near-duplicate detection by exact Jaccard similarity of word shingles (grouped prefix join, Bouros et al., 2012).

Shingles are sorted by ascending document frequency. Two similar sets must share a shingle within short prefixes in
that order, so documents whose prefix has only unique shingles are pruned. Identical sets are deduplicated into one
*member*, and members with the same size and prefix form a *group*. Candidate group pairs are filtered by size and
position, expanded to member pairs, and verified against the full sets.

A cluster of near duplicates has quadratically many similar pairs, but few are needed to connect it, so groups are
first paired with one pivot per shingle. The final exhaustive join then only pairs members that are still in different
connected components, which misses no link that could change a component.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
    to_list_array,
)
from spellclock.llm.components import merge_components
from spellclock.llm.segments import SEGMENT_BYTES, FrequencyLookup, Probes, Segments
from spellclock.llm.words import Words
from spellclock.operators.lookup import Lookup
from spellclock.sources.workspace import (
    materialize,
    materialize_with_metrics,
    release_shuffles,
    run_concurrently,
    stage_as_parquet,
)

# Target rows per salt bucket (the `lane` column) when joining on a skewed shingle or group key.
LANE_ROWS = 256
# Pivot rounds continue while the remaining candidate pairs per posting exceed this threshold and the previous round
# eliminated more than the MIN_PROGRESS fraction of the pairs.
PAIRS_PER_POSTING = 64
MIN_PROGRESS = 0.25

_PROFILE_SCHEMA = (
    "doc_id long, size long, member long, prefix array<long>, shared array<long>"
)
# A candidate pair: two members, each followed by its component.
_PAIR_COLUMNS = ("member", "component", "partner", "other")


@dataclass(frozen=True)
class NearDuplicates:
    """Result of the similarity join.

    Attributes:
        documents: One row per input row, with `doc_id`, `n_shingles`, `component_id` (the minimum ID in the connected
            component) and `copy_of` (the minimum ID with an identical shingle set).
        links: Verified pairs (`doc_id`, `other_id`) of `copy_of` IDs, with their `similarity`. The links span each
            component. Pairs that were already connected are omitted unless `all_links` is set.
    """

    documents: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    all_links: bool = False,
    segment_bytes: int = SEGMENT_BYTES,
) -> NearDuplicates:
    """Link documents whose shingle sets have a Jaccard similarity of at least `min_percent` percent.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. Shingles and sets are compared by 64-bit hashes. The
    threshold is inclusive. `all_links` verifies and returns every link between distinct sets. Leaving it off yields
    the same components and avoids quadratic cost on large clusters of near duplicates.

    A text shorter than a shingle yields one shingle; a null or blank text yields none and is never linked. Texts are
    never truncated. Rows with a null ID are never linked and have a null component. Duplicate rows count as exact
    copies and each produce an output row. Other columns are ignored, and empty input produces empty results.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the threshold must be from 1 to 100 percent"
        )
    profiler = _ShingleProfiler(shingle_words, min_percent)
    segments = Segments(docs, segment_bytes)
    profiles = stage_as_parquet(
        segments.apply(
            segments.probe(profiler.probes), profiler.profiles, _PROFILE_SCHEMA
        ),
        "shingles",
    )
    group_join = _GroupJoin(profiles, min_percent)
    members, links = group_join.link_all() if all_links else group_join.connect()
    return NearDuplicates(
        _build_document_results(profiles, members),
        _map_links_to_doc_ids(links, members),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum ID in each connected component, preserving all columns.

    Documents with no words or a null ID are never linked and are retained. Rows with the same ID and text are
    deduplicated.
    """
    doc_components = find_near_duplicates(docs, shingle_words, min_percent).documents
    should_keep = F.coalesce(
        F.bool_or(F.col("component_id") == F.col("doc_id")), F.lit(True)
    )
    id_stats = doc_components.groupBy("doc_id").agg(
        should_keep.alias("stays"), F.count("*").alias("rows")
    )
    id_stats, metrics = materialize_with_metrics(
        id_stats.filter(~F.col("stays") | (F.col("rows") > 1)), most=F.max("rows")
    )
    retained_docs = Lookup(id_stats, ["doc_id"], "rows", where=~F.col("stays")).without(
        docs
    )
    return (
        retained_docs.dropDuplicates(["doc_id", "text"])
        if (metrics["most"] or 0) > 1
        else retained_docs
    )


@dataclass(frozen=True)
class _ShingleProfiler:
    """Computes frequency probes and shingle profiles for each corpus segment."""

    width: int
    percent: int

    def probes(self, segment: pa.Table) -> Probes:
        return Probes(self._sets(segment)[0])

    def profiles(
        self, segment: pa.Table, frequency_lookup: FrequencyLookup
    ) -> pa.Table:
        """Return each set's size and, if it can meet the threshold, its hash, prefix and shared shingles."""
        shingles, sizes = self._sets(segment)
        counts = frequency_lookup(shingles)
        doc_indices = lengths_to_parent_indices(sizes)
        offsets = lengths_to_offsets(sizes)
        n_shared = np.diff(lengths_to_offsets(counts > 0)[offsets])
        min_overlap = (self.percent * sizes + 99) // 100
        can_link = (n_shared >= np.maximum(min_overlap, 1)) & segment[
            "doc_id"
        ].is_valid().to_numpy()

        shared_idx = np.flatnonzero((counts > 0) & can_link[doc_indices])
        shared = shingles[
            shared_idx[
                np.argsort(
                    doc_indices[shared_idx] << 32 | counts[shared_idx], kind="stable"
                )
            ]
        ].view(np.int64)
        shared_offsets = lengths_to_offsets(n_shared * can_link)
        prefix_sizes = (n_shared - min_overlap + 1) * can_link
        hash_cumsum = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        return pa.table(
            {
                "doc_id": segment["doc_id"],
                "size": sizes,
                "member": pa.array(
                    np.diff(hash_cumsum[offsets]).view(np.int64), mask=~can_link
                ),
                "prefix": to_list_array(
                    shared[concat_ranges(shared_offsets[:-1], prefix_sizes)],
                    lengths_to_offsets(prefix_sizes),
                ),
                "shared": to_list_array(shared, shared_offsets),
            }
        )

    def _sets(self, segment: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each document's sorted, distinct shingle hashes, and the count per document."""
        words = Words(segment["text"], lower=True)
        widths = np.clip(words.counts, 1, self.width)
        window_counts = words.counts - widths + 1
        shingles = words.fingerprints(
            concat_ranges(words.offsets[:-1], window_counts),
            np.repeat(widths, window_counts),
        )
        offsets = lengths_to_offsets(window_counts).tolist()
        doc_indices = lengths_to_parent_indices(window_counts)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        distinct = run_starts(doc_indices, shingles)
        return shingles[distinct], np.bincount(
            doc_indices[distinct], minlength=len(window_counts)
        )


class _GroupJoin:
    """Similarity self-join over the profiles that can meet the threshold.

    A *posting* is an inverted index entry for a shingle in a group's prefix. Its `reach` is the maximum partner set
    size for which the shingles from that position onward could still provide the required overlap. Two postings are
    size-compatible if each one's `reach` is at least the other's `size`.
    """

    def __init__(self, profiles: DataFrame, min_percent: int) -> None:
        self._profiles = profiles.filter(F.col("member").isNotNull()).withColumn(
            "group", F.xxhash64("size", "prefix")
        )
        self._percent = min_percent

    def link_all(self) -> tuple[DataFrame, DataFrame]:
        """Return the members with their final `component`, and all links between members."""
        members, postings = self._grouped()
        links = self._verified(_all_pairs(postings, members))
        return merge_components(members, links), links

    def connect(self) -> tuple[DataFrame, DataFrame]:
        """Return the members with their final `component`, and the links verified while merging components."""
        members, postings = self._grouped()
        links = self._verified(_pivot_pairs(postings, members))
        members = merge_components(members, links)
        prev_pair_count = math.inf
        while True:
            cross_postings, metrics = _find_cross_component_postings(postings, members)
            if not metrics["pairs"]:
                return members, links
            is_final_round = (
                not PAIRS_PER_POSTING * metrics["postings"]
                < metrics["pairs"]
                < (1 - MIN_PROGRESS) * prev_pair_count
            )
            new_links = self._verified(
                (_cross_component_pairs if is_final_round else _pivot_pairs)(
                    cross_postings, members
                )
            )
            members = merge_components(members, new_links)
            links = links.union(new_links)
            prev_pair_count = metrics["pairs"]
            if is_final_round:
                return members, links

    def _grouped(self) -> list[DataFrame]:
        """Return the members, initialised as singleton components, and the postings of their groups."""
        members = self._profiles.groupBy("member", "group").agg(
            F.min("doc_id").alias("copy_of"), F.count("*").alias("copies")
        )
        group_sizes = members.groupBy("group").agg(
            F.count("*").alias("members"), F.min("member").alias("lead")
        )
        group_lookup = Lookup(
            group_sizes.withColumn("lanes", _salt_count("members")),
            ["group"],
            "members",
        )
        members = group_lookup.join(members).select(
            *members.columns,
            _assign_salt("member", "lanes"),
            F.col("member").alias("component"),
        )
        prefixes = self._profiles.select("group", "size", "prefix").dropDuplicates(
            ["group"]
        )
        max_overlap_sql = (
            f"(array_size(prefix) - place - 1 + ({self._percent} * size + 99) div 100)"
        )
        postings = (
            prefixes.join(group_lookup.table, "group")
            .select("*", F.posexplode("prefix").alias("place", "shingle"))
            .withColumn("previous", F.get("prefix", F.col("place") - 1))
            .withColumn(
                "reach",
                F.expr(
                    f"{100 + self._percent} * {max_overlap_sql} div {self._percent} - size"
                ),
            )
            .withColumns({"component": F.col("lead"), "is_outside": F.lit(True)})
            .drop("prefix", "place")
        )
        return run_concurrently(
            members.sparkSession,
            lambda: materialize(members),
            lambda: _filter_shared_postings(postings),
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (`member`, `partner`) pairs meeting the threshold, with components in `component` and `other`."""
        pairs = materialize(pairs)
        # Free the executor disk space used by texts and fingerprints before shuffling the shingle sets.
        release_shuffles(pairs.sparkSession)
        pair_counts = (
            pairs.select(F.explode(F.array("member", "partner")).alias("member"))
            .groupBy("member")
            .count()
        )
        candidate_lookup = Lookup(
            pair_counts.withColumn("uses", F.col("count")), ["member"], "count"
        )
        distinct_sets = candidate_lookup.join(
            self._profiles.select("member", "size", "shared")
        ).dropDuplicates(["member"])
        set_lookup = Lookup(distinct_sets, ["member"], "uses")
        swapped_pairs = set_lookup.join(pairs).select(
            F.col("partner").alias("member"),
            F.struct("member", "size", "shared").alias("first"),
            "component",
            "other",
        )
        overlap = (
            F.array_size(F.array_intersect("shared", "first.shared"))
            .cast("long")
            .alias("overlap")
        )
        union_size = F.col("size") + F.col("first.size") - F.col("overlap")
        matches = (
            set_lookup.join(swapped_pairs)
            .select("*", overlap)
            .filter(100 * F.col("overlap") >= self._percent * union_size)
        )
        similarity = (F.col("overlap") / union_size).alias("similarity")
        return materialize(
            matches.select(
                "member",
                F.col("first.member").alias("partner"),
                "component",
                "other",
                similarity,
            )
        )


def _filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose shingle is in at least two members' prefixes, and add the salt count `shingle_lanes`."""
    shingle_counts = postings.groupBy("shingle").agg(F.sum("members").alias("total"))
    shingle_stats = shingle_counts.withColumn("shingle_lanes", _salt_count("total"))
    return materialize(
        Lookup(shingle_stats, ["shingle"], "total", where=F.col("total") > 1).join(
            postings
        )
    )


def _join_shingle_stats(postings: DataFrame, shingle_stats: DataFrame) -> DataFrame:
    """Join per-shingle statistics to postings on a salted key, replicating the statistics to every salt bucket."""
    replicated_stats = shingle_stats.select("*", _explode_salts("shingle_lanes")).drop(
        "shingle_lanes"
    )
    return (
        postings.select("*", _assign_salt("lead", "shingle_lanes"))
        .join(replicated_stats, ["shingle", "lane"])
        .drop("lane")
    )


def _find_cross_component_postings(
    postings: DataFrame, members: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Return the postings of shingles that span multiple components, with their groups split by component.

    `is_outside` flags postings outside the shingle's largest component; every remaining candidate pair includes at
    least one. Also returns two metrics: `postings`, the member-level posting count, and `pairs`, an upper bound on the
    number of remaining candidate pairs.
    """
    subgroups = members.groupBy("group", "component").agg(
        F.count("*").alias("members"), F.min("member").alias("lead")
    )
    split_postings = postings.drop("component", "members", "lead", "is_outside").join(
        subgroups, "group"
    )
    shingle_stats = (
        split_postings.groupBy("shingle", "shingle_lanes", "component")
        .agg(
            F.sum("members").alias("members"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle", "shingle_lanes")
        .agg(
            F.max(F.struct("members", "component"))["component"].alias("largest"),
            F.count("*").alias("components"),
            F.sum("members").alias("total"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
    )
    cross_postings = (
        _join_shingle_stats(
            split_postings, shingle_stats.filter(F.col("components") > 1)
        )
        .filter(
            (F.col("reach") >= F.col("least_size"))
            & (F.col("size") <= F.col("most_reach"))
        )
        .select(
            *split_postings.columns,
            "total",
            (F.col("component") != F.col("largest")).alias("is_outside"),
        )
    )
    pairs = F.sum(
        F.when(F.col("is_outside"), F.col("members").cast("double") * F.col("total"))
    )
    return materialize_with_metrics(
        cross_postings, postings=F.sum("members"), pairs=pairs
    )


def _pivot_pairs(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each group's members with one pivot per shingle: the `is_outside` posting with the highest reach/size."""
    pivot_rank = F.struct(
        "is_outside",
        (F.col("reach") / F.col("size")).alias("slack"),
        "size",
        "reach",
        "lead",
        "component",
    )
    pivots = postings.groupBy("shingle", "shingle_lanes").agg(
        F.max(pivot_rank).alias("peer")
    )
    group_pairs = (
        _join_shingle_stats(postings, pivots)
        .filter(_is_size_compatible())
        .select(
            "group",
            "lanes",
            F.col("peer.lead").alias("partner"),
            F.col("peer.component").alias("other"),
        )
        .distinct()
    )
    return (
        _expand_to_members(group_pairs, members, "group")
        .filter(F.col("component") != F.col("other"))
        .select(*_PAIR_COLUMNS)
    )


def _cross_component_pairs(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Return all candidate pairs of members that are in compatible groups but different components."""
    pair_filter = ~F.col("peer.is_outside") | (
        F.col("component") < F.col("peer.component")
    )
    partial_pairs = _expand_to_members(
        _find_compatible_groups(postings, pair_filter), members, "group", "component"
    ).selectExpr("peer.*", "member AS partner", "component AS other")
    return _expand_to_members(partial_pairs, members, "group", "component").select(
        *_PAIR_COLUMNS
    )


def _all_pairs(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Return all candidate pairs of members in compatible groups, including pairs within the same group."""
    group_pairs = _find_compatible_groups(
        postings, F.col("group") <= F.col("peer.group")
    ).drop("component")
    partial_pairs = _expand_to_members(group_pairs, members, "group").selectExpr(
        "peer.group",
        "peer.lanes",
        "member AS partner",
        "component AS other",
        "group = peer.group AS is_inner",
    )
    return (
        _expand_to_members(partial_pairs, members, "group")
        .filter("NOT is_inner OR member < partner")
        .select(*_PAIR_COLUMNS)
    )


def _find_compatible_groups(postings: DataFrame, pair_filter: Column) -> DataFrame:
    """Pair `is_outside` groups with each `peer` that is size-compatible at their first shared shingle.

    Only pairs that satisfy `pair_filter` are returned.
    """
    peer = F.struct(
        "group", "component", "lanes", "size", "reach", "previous", "is_outside"
    ).alias("peer")
    peers = postings.select("shingle", _assign_salt("lead", "shingle_lanes"), peer)
    is_first_match = ~F.coalesce(
        F.col("previous") == F.col("peer.previous"), F.lit(False)
    )
    return (
        postings.filter("is_outside")
        .select("*", _explode_salts("shingle_lanes"))
        .join(peers, ["shingle", "lane"])
        .filter(pair_filter & is_first_match & _is_size_compatible())
        .select(
            "group",
            "component",
            "lanes",
            F.struct("peer.group", "peer.component", "peer.lanes").alias("peer"),
        )
        .distinct()
    )


def _expand_to_members(groups: DataFrame, members: DataFrame, *keys: str) -> DataFrame:
    return groups.select("*", _explode_salts("lanes")).join(members, [*keys, "lane"])


def _is_size_compatible() -> Column:
    return (F.col("size") <= F.col("peer.reach")) & (
        F.col("peer.size") <= F.col("reach")
    )


def _salt_count(rows: str) -> Column:
    return F.ceil(F.col(rows) / LANE_ROWS)


def _assign_salt(id_col: str, salt_count_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.col(salt_count_col)).alias("lane")


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(salt_count_col) - 1)).alias("lane")


def _build_document_results(profiles: DataFrame, members: DataFrame) -> DataFrame:
    component_ids = members.groupBy("component").agg(
        F.min("copy_of").alias("component_id"), F.count("*").alias("members")
    )
    labelled_members = (
        Lookup(component_ids, ["component"], "members")
        .join(members)
        .select("member", "copies", "component_id", "copy_of")
    )
    return (
        Lookup(labelled_members, ["member"], "copies")
        .join(profiles.select("doc_id", "size", "member"), "left")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            *(
                F.coalesce(name, "doc_id").alias(name)
                for name in ("component_id", "copy_of")
            ),
        )
    )


def _map_links_to_doc_ids(links: DataFrame, members: DataFrame) -> DataFrame:
    partners = members.select(
        F.col("member").alias("partner"), F.col("copy_of").alias("partner_id")
    )
    endpoint_cols = ("copy_of", "partner_id")
    return (
        links.join(members.select("member", "copy_of"), "member")
        .join(partners, "partner")
        .select(
            F.least(*endpoint_cols).alias("doc_id"),
            F.greatest(*endpoint_cols).alias("other_id"),
            "similarity",
        )
        .distinct()
    )
