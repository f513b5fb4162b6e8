"""A document-partitioned positional inverted index with exact phrase and proximity search.

Each row of the index is a shard that covers a few megabytes of text and stores its terms with a sorted posting list
for each one. A frequent term is therefore spread across all shards, and neither indexing nor searching shuffles any
postings.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
    concat_ranges,
    to_list_array,
)
from spellclock.llm.tasks import (
    ROW_BYTES,
    map_in_chunks,
    distribute_library,
    select_doc_texts,
    sanitize_text,
)
from spellclock.llm.words import NOT_ALPHANUMERIC, Words
from spellclock.sources.workspace import repartition_if_small, new_folder_path

SHARD_BYTES = 4 * 1024 * 1024
ITEM_BLOCK_BYTES = 8 * 1024 * 1024
# Number of candidate positions to intersect per batch.
CANDIDATES_PER_BATCH = 1 << 19

_SHARD_SCHEMA = "doc_ids array<long>, word_counts array<long>, terms string, term_counts binary, positions binary"
_MATCH_SCHEMA = (
    "shard long, slot int, doc_id long, item_id string, start long, end long"
)
# Shards are large rows, so Parquet has to check its buffer sizes after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(2 * SHARD_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


@dataclass(frozen=True)
class PositionalIndex:
    """A positional index persisted as Parquet.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A document is identified
    by its `shard` and its `slot` within that shard, so document ids may be null or duplicated.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, shard_bytes: int = SHARD_BYTES
    ) -> "PositionalIndex":
        """Index every word of the (`doc_id`, `text`) rows and write to a new folder. Null text is treated as empty."""
        folder = folder or new_folder_path(docs.sparkSession, "index")
        shards = map_in_chunks(
            repartition_if_small(select_doc_texts(docs)),
            _build_inverted_index,
            _SHARD_SCHEMA,
            limit=shard_bytes,
        )
        shards.withColumn("shard", F.monotonically_increasing_id()).write.options(
            **_LARGE_ROW_PARQUET_OPTIONS
        ).parquet(folder)
        return cls.load(docs.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        """Load a previously built index."""
        return cls(spark.read.schema(f"{_SHARD_SCHEMA}, shard long").parquet(folder))

    def documents(self) -> DataFrame:
        """Return the `shard`, `slot`, `doc_id` and `n_words` of each indexed document."""
        exploded_df = self.shards.select(
            "shard",
            F.posexplode(F.arrays_zip("doc_ids", "word_counts")).alias("slot", "row"),
        )
        return exploded_df.selectExpr(
            "shard", "slot", "row.doc_ids AS doc_id", "row.word_counts AS n_words"
        )

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Find all corpus occurrences of any `window` consecutive words from the (`item_id`, `text`) rows.

        A shorter item is treated as a single window, and an item with no words matches nothing. A window's words must
        appear in order with at most `slop` other words between them in total, so `slop=0` is an exact phrase match.

        Returns `shard`, `slot`, `doc_id`, `item_id` as a string, and the word offsets `start` and `end` (0-based, end
        exclusive). Overlapping matches of the same item are merged, and items are deduplicated. The items are sized
        and then broadcast in blocks of about `block_bytes`, with one scan of the index per block.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "a window needs at least one word, and the slop cannot be negative"
            )
        spark = self.shards.sparkSession
        distribute_library(spark)
        items = items.select(
            F.col("item_id").cast("string"), sanitize_text()
        ).distinct()
        n_blocks = math.ceil(
            (items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1)
            / block_bytes
        )
        output_path = new_folder_path(spark, "matches")
        for block_id in range(n_blocks):
            block = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
            ).toArrow()
            broadcast_phrases = spark.sparkContext.broadcast(_Phrases(block, window))
            self._matches(broadcast_phrases, slop).write.parquet(
                output_path, mode="append"
            )
            broadcast_phrases.destroy()
        return spark.read.schema(_MATCH_SCHEMA).parquet(output_path)

    def _matches(self, broadcast_phrases: Broadcast, slop: int) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield _Shard(row).matches(broadcast_phrases.value, slop)

        return self.shards.mapInArrow(search_shards, _MATCH_SCHEMA)


def _terms(texts: pa.Array | pa.ChunkedArray) -> tuple[Words, pa.Array, np.ndarray]:
    """Tokenise and dictionary-encode texts, returning the words, the distinct terms and each word's term id."""
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    encoded = words.strings().dictionary_encode()
    return (
        words,
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy().astype(np.int64),
    )


def _build_inverted_index(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words, terms, term_ids = _terms(docs["text"])
    postings = np.sort(term_ids << 32 | np.arange(len(words)))
    list_offsets = np.array([0, len(docs)])
    yield pa.record_batch(
        {
            "doc_ids": to_list_array(docs["doc_id"], list_offsets),
            "word_counts": to_list_array(words.counts, list_offsets),
            "terms": pc.binary_join(
                to_list_array(terms, np.array([0, len(terms)])), " "
            ),
            "term_counts": [np.bincount(term_ids).astype("<u4").tobytes()],
            "positions": [postings.astype("<u4").tobytes()],
        }
    )


class _Phrases:
    """Sliding windows over a block of items. Window w belongs to `items[w]` and spans `widths[w]` from `starts[w]`."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words, self.terms, self.codes = _terms(items["text"])
        widths = np.clip(words.counts, 1, window)
        window_counts = words.counts - widths + 1
        self.item_ids = items["item_id"].combine_chunks()
        self.items = lengths_to_parent_indices(window_counts)
        self.starts = concat_ranges(words.offsets[:-1], window_counts)
        self.widths = widths[self.items]


class _Shard:
    """A decoded index row. Each posting packs the term id into the upper 32 bits and the position into the lower 32."""

    def __init__(self, row: pa.StructScalar) -> None:
        self._number = row["shard"].as_py()
        self._doc_ids = row["doc_ids"].values
        self._doc_offsets = lengths_to_offsets(row["word_counts"].values.to_numpy())
        self._terms = pc.split_pattern(row["terms"], " ").values
        self._term_counts = np.frombuffer(row["term_counts"].as_buffer(), "<u4").astype(
            np.int64
        )
        self._term_offsets = lengths_to_offsets(self._term_counts)
        self._positions = np.frombuffer(row["positions"].as_buffer(), "<u4")
        self._postings = np.append(
            lengths_to_parent_indices(self._term_counts) << 32 | self._positions,
            1 << 62,
        )

    def matches(self, phrases: _Phrases, slop: int) -> pa.RecordBatch:
        """Return each item's matches in this shard, with overlapping spans merged."""
        spans = np.empty((2, 0), np.int64)
        for window_indices, batch_spans in self._occurrences(phrases, slop):
            spans = np.hstack(
                [spans, phrases.items[window_indices] << 32 | batch_spans]
            )
            spans = np.array(merge_spans(*spans[:, np.argsort(spans[0])]))
        item_indices, (starts, ends) = spans[0] >> 32, spans & 0xFFFFFFFF
        slots = self._slots(starts)
        return pa.record_batch(
            {
                "shard": np.full(len(slots), self._number),
                "slot": slots.astype(np.int32),
                "doc_id": self._doc_ids.take(slots),
                "item_id": phrases.item_ids.take(item_indices),
                "start": starts - self._doc_offsets[slots],
                "end": ends - self._doc_offsets[slots],
            }
        )

    def _occurrences(
        self, phrases: _Phrases, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching window indices with the start and end position of each occurrence."""
        term_ids = (
            pc.index_in(phrases.terms, self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[phrases.codes]
        )
        missing_prefix_sum = lengths_to_offsets(term_ids < 0)
        has_all_terms = (
            missing_prefix_sum[phrases.starts + phrases.widths]
            == missing_prefix_sum[phrases.starts]
        )
        for width in np.unique(phrases.widths[has_all_terms]):
            window_indices = np.flatnonzero(has_all_terms & (phrases.widths == width))
            terms = term_ids[phrases.starts[window_indices, None] + np.arange(width)]
            for batch in slice_by_size(
                self._term_counts[terms].min(axis=1) * (slop + 1), CANDIDATES_PER_BATCH
            ):
                rows, starts = self._intersect(terms[batch], slop)
                rows, spans = self._follow(terms[batch], rows, starts, slop)
                yield window_indices[batch][rows], spans

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Find the start positions where every term of a row occurs at its offset or at most `slop` words later.

        Candidates are the rarest term's positions minus its offset. The remaining terms filter them in ascending
        order of frequency, so long posting lists are only binary-searched, never scanned.
        """
        frequency_order = np.argsort(self._term_counts[terms], axis=1, kind="stable")
        rarest = terms[np.arange(len(terms)), frequency_order[:, 0]]
        rows = lengths_to_parent_indices(self._term_counts[rarest])
        max_starts = (
            self._positions[
                concat_ranges(self._term_offsets[rarest], self._term_counts[rarest])
            ]
            - frequency_order[rows, 0]
        )
        rows = np.repeat(rows, slop + 1)
        starts = (max_starts[:, None] - np.arange(slop + 1)).ravel()
        rows = rows[starts >= 0]
        starts = starts[starts >= 0]
        for offsets in frequency_order.T[1:]:
            expected = starts + offsets[rows]
            is_within_slop = (
                self._next(terms[rows, offsets[rows]], expected) <= expected + slop
            )
            rows = rows[is_within_slop]
            starts = starts[is_within_slop]
        return rows, starts

    def _follow(
        self, terms: np.ndarray, rows: np.ndarray, starts: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the candidates whose terms occur in order within one document, and find the earliest end of each."""
        ends = starts
        for offset in range(terms.shape[1]):
            next_positions = self._next(terms[rows, offset], ends)
            is_within_slop = next_positions <= starts + offset + (slop if offset else 0)
            rows = rows[is_within_slop]
            starts = starts[is_within_slop]
            ends = next_positions[is_within_slop] + 1
        is_same_doc = self._slots(starts) == self._slots(ends - 1)
        return rows[is_same_doc], np.array([starts[is_same_doc], ends[is_same_doc]])

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value above all positions if none."""
        return self._postings[
            np.searchsorted(self._postings, terms << 32 | positions)
        ] - (terms << 32)

    def _slots(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_offsets, positions, side="right") - 1
