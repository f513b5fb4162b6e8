"""Substring deduplication across a corpus, using fixed-size blocks as anchors.

1. Split each document into non-overlapping blocks of half a window and index only these anchors. Every window
   contains at least one complete anchor.
2. Probe the index with the block starting at every word of the corpus, so that both copies of a duplicate window
   get a hit.
3. Extend each hit to the windows that contain it. These are matched by fingerprint rather than pairwise, so a passage
   with a million copies costs no more than a million passages. Duplicate windows are then merged into maximal
   repeats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spellclock.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from spellclock.llm.segments import SEGMENT_BYTES, FrequencyLookup, Probes, Segments
from spellclock.llm.words import Words

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs elsewhere, even in the same document.

    Words are split on ASCII whitespace and compared without normalisation, using 64-bit fingerprints of whole
    windows. All occurrences are removed, including the first, and duplicates are detected on the original input.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the maximal `repeats` as word offset ranges
    (0-based, end exclusive), and the `text` of the remaining words, each separated from the next by the whitespace
    character that originally followed it.

    Null text is treated as empty, and text shorter than a window keeps all its words. Text is never truncated. Ids
    are passed through and may be null; duplicate rows are treated like any other duplicate text. Other columns are
    ignored, and an empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    matcher = _AnchorMatcher(window)
    segments = Segments(docs, segment_bytes)
    block_hits = segments.probe(matcher.blocks)
    window_hits = segments.confirm(block_hits, matcher.extensions)
    return segments.apply(window_hits, matcher.cut, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _AnchorMatcher:
    """The per-segment deduplication steps: probe the anchor blocks, extend hits to windows and remove duplicates."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def blocks(self, segment: pa.Table) -> Probes:
        words = Words(segment["text"])
        return Probes(
            words.fingerprints(words.window_starts(self.block), self.block),
            indexed=words.fingerprints(
                words.window_starts(self.block, step=self.block), self.block
            ),
        )

    def extensions(
        self, segment: pa.Table, get_block_counts: FrequencyLookup
    ) -> Probes:
        words = Words(segment["text"])
        block_starts = words.window_starts(self.block)
        window_starts = words.window_starts(self.window)
        is_hit = np.zeros(len(words), bool)
        is_hit[block_starts] = (
            get_block_counts(words.fingerprints(block_starts, self.block)) > 0
        )
        hit_prefix_sum = lengths_to_offsets(is_hit)
        contains_hit = (
            hit_prefix_sum[window_starts + self.window - self.block + 1]
            > hit_prefix_sum[window_starts]
        )
        return Probes(words.fingerprints(window_starts[contains_hit], self.window))

    def cut(self, segment: pa.Table, get_window_counts: FrequencyLookup) -> pa.Table:
        words = Words(segment["text"])
        window_starts = words.window_starts(self.window)
        duplicate_starts = window_starts[
            get_window_counts(words.fingerprints(window_starts, self.window)) > 0
        ]
        starts, ends = merge_spans(duplicate_starts, duplicate_starts + self.window)
        is_removed = np.zeros(len(words), bool)
        is_removed[concat_ranges(starts, ends - starts)] = True
        doc_offsets = words.offsets[words.owners[starts]]
        repeats = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": segment["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(is_removed)[words.offsets]),
                "repeats": to_list_array(
                    repeats, np.searchsorted(starts, words.offsets)
                ),
                "text": words.texts_of(~is_removed),
            }
        )
