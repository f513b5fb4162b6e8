"""Find duplicate fingerprints across a corpus, at a shuffle cost of four bytes per word.

One row per fingerprint would shuffle several times the corpus size. Instead, documents are hash-partitioned into
segments and fingerprints into buckets, both of bounded size. Each segment pre-aggregates its fingerprint counts and
sends each bucket one packet: a row holding a packed array. The bucket sums the counts and returns the duplicates.
A bucket receives a fingerprint at most once per segment, regardless of how many documents contain it.

A very large corpus has more buckets than a segment has fingerprints, which would leave one fingerprint per packet.
In that case, packets go through relays, an intermediate aggregation stage. With n segments, each segment writes to
sqrt(n) relays, and each relay merges sqrt(n) packets for sqrt(n) buckets.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    run_starts,
    to_binary_array,
)
from spellclock.llm.tasks import ROW_BYTES, distribute_library, select_doc_texts

SEGMENT_BYTES = 4 * 1024 * 1024
MIN_SEGMENT_BYTES = 256 * 1024
# At this bucket count, a segment's packets hold about ten fingerprints each. Above it, packets go through relays.
MAX_DIRECT_BUCKETS = 65_536

_PACKET_SCHEMA = "segment int, bucket int, keys binary, counts binary"
# The low seven bits hold a segment's count. The high bit flags that the segment has indexed the fingerprint.
_MAX_COUNT, _INDEXED = 0x7F, 0x80

FrequencyLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Probes:
    """The fingerprints that a segment looks up in the corpus.

    Attributes:
        fingerprints: one entry per occurrence.
        indexed: the subset that the segment adds to the index, or None for all. A fingerprint that no segment has
            indexed is never reported.
    """

    fingerprints: np.ndarray
    indexed: np.ndarray | None = None


@dataclass(frozen=True)
class Routing:
    """Assigns fingerprints to buckets and encodes them as either full 64-bit keys or their lower 32 bits.

    Truncated keys report about one in 5,000 unique fingerprints as a duplicate, but give no false negatives. If the
    packets are `relayed`, which requires full keys, each bucket is split across `buckets` relays.
    """

    buckets: int
    whole: bool
    relayed: bool = False

    @classmethod
    def among(cls, n_segments: int, whole: bool) -> "Routing":
        """Choose direct or relayed routing based on the segment count, to avoid near-empty packets."""
        if n_segments <= MAX_DIRECT_BUCKETS:
            return cls(n_segments, whole)
        return cls(math.ceil(math.sqrt(n_segments)), whole=True, relayed=True)

    def packets(self, segment: int, probes: Probes) -> pa.Table:
        """Pack a segment's distinct fingerprints and their counts into one row per bucket."""
        routing_keys, counts = np.unique(
            self._addresses(probes.fingerprints), return_counts=True
        )
        counts = np.minimum(counts, _MAX_COUNT).astype(np.uint8)
        indexed_positions = (
            slice(None)
            if probes.indexed is None
            else np.searchsorted(routing_keys, self._addresses(probes.indexed))
        )
        counts[indexed_positions] |= _INDEXED
        return self._addressed(segment, routing_keys, counts)

    def pooled(self, relay_id: int, packets: pa.Table) -> pa.Table:
        """Merge a relay's incoming packets and repack them as if the relay were a single segment."""
        keys, codes = np.unique(
            from_binary_array(packets["keys"], self._key)[0], return_inverse=True
        )
        totals, is_indexed = _aggregate_counts(packets, codes)
        return self._addressed(
            relay_id,
            keys,
            (np.minimum(totals, _MAX_COUNT) + is_indexed * _INDEXED).astype(np.uint8),
        )

    def answers(self, packets: pa.Table) -> pa.Table:
        """Filter a bucket's packets to the indexed duplicate fingerprints, with their corpus-wide counts."""

        def count_duplicates(keys: np.ndarray) -> np.ndarray:
            codes, _ = pd.factorize(keys)
            totals, is_indexed = _aggregate_counts(packets, codes)
            return np.where((totals > 1) & is_indexed, totals, 0)[codes]

        return self.replies(packets, count_duplicates)

    def replies(self, packets: pa.Table, get_counts: FrequencyLookup) -> pa.Table:
        """Build response packets with only the keys that have a non-zero frequency, using that as their count."""
        keys, offsets = from_binary_array(packets["keys"], self._key)
        totals = get_counts(keys)
        is_hit = totals > 0
        hit_counts = np.minimum(totals[is_hit], np.iinfo(np.uint32).max).astype(
            np.uint32
        )
        hit_offsets = lengths_to_offsets(is_hit)[offsets]
        responses = _build_packet_table(
            packets["segment"].to_numpy(),
            packets["bucket"].to_numpy(),
            keys[is_hit],
            hit_counts,
            hit_offsets,
        )
        return responses.filter(np.diff(hit_offsets) > 0)

    def frequencies(self, responses: pa.Table) -> FrequencyLookup:
        """Build a function that looks up each fingerprint's count in a segment's responses, returning 0 for a miss."""
        keys, offsets = from_binary_array(responses["keys"], self._key)
        buckets = np.repeat(
            responses["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        hit_index = pd.Index(keys if self.whole else buckets << 32 | keys)
        counts = np.append(from_binary_array(responses["counts"], np.uint32)[0], 0)
        return lambda fingerprints: counts[
            hit_index.get_indexer(self._addresses(fingerprints))
        ]

    @property
    def _key(self) -> type:
        return np.uint64 if self.whole else np.uint32

    def _addressed(
        self, sender_id: int, routing_keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        buckets = self._buckets(routing_keys) if self.whole else routing_keys >> 32
        bucket_starts = run_starts(buckets)
        keys = routing_keys.astype(self._key)
        offsets = np.append(bucket_starts, len(routing_keys))
        return _build_packet_table(
            np.full(len(bucket_starts), sender_id),
            buckets[bucket_starts],
            keys,
            counts,
            offsets,
        )

    def _buckets(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> 32) * self.buckets >> 32

    def _addresses(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints
            if self.whole
            else self._buckets(fingerprints) << 32 | fingerprints & 0xFFFFFFFF
        )


@dataclass(frozen=True)
class ProbeResults:
    """The response packets for all segments, with the routing needed to decode them."""

    rows: DataFrame
    routing: Routing


class Segments:
    """The `doc_id` and `text` of a corpus, hash-partitioned into segments of about `segment_bytes`.

    All passes over the segments within one query reuse the same shuffle. A task needs roughly 30 times the segment
    size in working memory.
    """

    def __init__(self, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> None:
        distribute_library(docs.sparkSession)
        texts = select_doc_texts(docs)
        total_bytes = (
            docs.agg(
                F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
            ).first()[0]
            or 1
        )
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        self._count = max(
            math.ceil(total_bytes / segment_bytes),
            min(2 * n_cores, total_bytes // MIN_SEGMENT_BYTES),
        )
        segment = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self._count)).cast("int")
        self._groups = texts.withColumn("segment", segment).groupBy("segment")

    def probe(self, build_probes: Callable[[pa.Table], Probes]) -> ProbeResults:
        """Look up each segment's fingerprints across the corpus, using truncated keys."""
        routing = Routing.among(self._count, whole=False)

        def build_packets(segment: pa.Table) -> pa.Table:
            return routing.packets(segment["segment"][0].as_py(), build_probes(segment))

        return _resolve_probes(
            self._groups.applyInArrow(build_packets, _PACKET_SCHEMA), routing
        )

    def confirm(
        self,
        hits: ProbeResults,
        build_probes: Callable[[pa.Table, FrequencyLookup], Probes],
    ) -> ProbeResults:
        """Look up the fingerprints derived from earlier hits, using full keys."""
        routing = Routing.among(self._count, whole=True)

        def build_packets(segment: pa.Table, get_counts: FrequencyLookup) -> pa.Table:
            return routing.packets(
                segment["segment"][0].as_py(), build_probes(segment, get_counts)
            )

        return _resolve_probes(self.apply(hits, build_packets, _PACKET_SCHEMA), routing)

    def apply(
        self,
        hits: ProbeResults,
        func: Callable[[pa.Table, FrequencyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each segment and the frequency lookup for its hits."""
        routing = hits.routing

        def process_segment(segment: pa.Table, responses: pa.Table) -> pa.Table:
            return func(segment, routing.frequencies(responses))

        return self._groups.cogroup(hits.rows.groupBy("segment")).applyInArrow(
            process_segment, schema
        )


def _resolve_probes(packets: DataFrame, routing: Routing) -> ProbeResults:
    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        return routing.answers(bucket)

    if routing.relayed:
        return _resolve_probes_via_relays(packets, routing)
    return ProbeResults(
        packets.groupBy("bucket").applyInArrow(resolve_bucket, _PACKET_SCHEMA), routing
    )


def _resolve_probes_via_relays(packets: DataFrame, routing: Routing) -> ProbeResults:
    """Resolve probes in two stages. Buckets are hash ranges, so each relay writes to only `fan_out` final buckets."""
    fan_out = routing.buckets
    final_routing = Routing(fan_out * fan_out, whole=True)
    relays = packets.withColumn(
        "relay", F.col("bucket") * fan_out + F.col("segment") % fan_out
    ).groupBy("relay")

    def merge_packets(relay_packets: pa.Table) -> pa.Table:
        return final_routing.pooled(relay_packets["relay"][0].as_py(), relay_packets)

    def route_responses(relay_packets: pa.Table, responses: pa.Table) -> pa.Table:
        return routing.replies(relay_packets, final_routing.frequencies(responses))

    responses_df = _resolve_probes(
        relays.applyInArrow(merge_packets, _PACKET_SCHEMA), final_routing
    ).rows
    return ProbeResults(
        relays.cogroup(responses_df.groupBy("segment")).applyInArrow(
            route_responses, _PACKET_SCHEMA
        ),
        routing,
    )


def _aggregate_counts(
    packets: pa.Table, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total count for each dictionary-encoded key, and whether any sender has indexed it."""
    counts, _ = from_binary_array(packets["counts"], np.uint8)
    return (
        np.bincount(codes, counts & _MAX_COUNT),
        np.bincount(codes, counts & _INDEXED) > 0,
    )


def _build_packet_table(
    segments: np.ndarray,
    buckets: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "segment": segments.astype(np.int32),
            "bucket": buckets.astype(np.int32),
            "keys": to_binary_array(keys, offsets),
            "counts": to_binary_array(counts, offsets),
        }
    )
