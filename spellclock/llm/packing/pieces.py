"""Tokenize documents and split the token IDs into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from spellclock.llm.arrays import (
    from_binary_array,
    lookup_sorted,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_binary_array,
)
from spellclock.llm.tasks import map_in_chunks, select_doc_texts
from spellclock.llm.words import Words
from spellclock.sources.workspace import repartition_if_small

# A worker clears its word-to-token-ID cache once the cache exceeds this size.
MAX_CACHE_BYTES = 96 * 1024 * 1024
ENCODE_BATCH_BYTES = 2 * 1024 * 1024

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
# Uncached words are encoded in batches of this size, joined with _MARK as the separator.
_WORDS_PER_CALL, _MARK = 128, "^"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into pieces of at most `capacity` tokens.

    `tokenizer_path` is a local `tokenizers` JSON file whose contents are broadcast to the executors. Enable
    `word_by_word` only if the tokenizer discards whitespace and tokenizes each word independently. Each worker then
    caches token IDs by the word's 64-bit hash, which produces the same output several times faster.

    Returns one row per piece: `doc_id`, `piece` (zero-based index), `start` (token offset in the document), `length`,
    and `ids` (little-endian uint32). Null or empty text yields only the EOS token, and long texts are not truncated.
    `doc_id` is passed through, so rows with null or duplicate IDs are each tokenized. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(tokenizer_broadcast.value)
        token_ids, offsets = (encoder.by_word if word_by_word else encoder.by_text)(
            batch["text"]
        )
        yield _split_into_pieces(
            batch["doc_id"],
            np.insert(token_ids, offsets[1:], eos_token_id),
            np.diff(offsets) + 1,
            capacity,
        )

    return map_in_chunks(
        repartition_if_small(select_doc_texts(docs)),
        tokenize_batch,
        _PIECE_SCHEMA,
        limit=ENCODE_BATCH_BYTES,
    )


class _Encoder:
    """Encodes texts into a flat array of token IDs with per-text offsets."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark = self._encode(_MARK)
        self._forget()

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return from_binary_array(
            pa.array([self._encode(text).tobytes() for text in texts.to_pylist()]),
            _TOKEN_ID_DTYPE,
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._hashes.nbytes + self._places.nbytes + self._ids.nbytes
            > MAX_CACHE_BYTES
        ):
            self._forget()
        words = Words(texts)
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        is_cache_miss = lookup_sorted(self._hashes, self._places, hashes, -1) < 0
        if is_cache_miss.any():
            word_indices = np.empty(len(hashes), np.int64)
            word_indices[codes] = np.arange(len(codes))
            self._remember(
                hashes[is_cache_miss], words.strings().take(word_indices[is_cache_miss])
            )
        packed_ranges = lookup_sorted(self._hashes, self._places, hashes, -1)[codes]
        lengths = packed_ranges & 0xFFFFFFFF
        return (
            self._ids[concat_ranges(packed_ranges >> 32, lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _forget(self) -> None:
        """Reset the cache. Each `_places` entry packs an offset into `_ids` (high 32 bits) and a token count."""
        self._hashes, self._places, self._ids = (
            np.empty(0, np.uint64),
            np.empty(0, np.int64),
            np.empty(0, _TOKEN_ID_DTYPE),
        )

    def _remember(self, hashes: np.ndarray, words: pa.Array) -> None:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        token_ids, lengths = map(np.concatenate, zip(*map(self._encode_words, batches)))
        packed_ranges = (
            len(self._ids) + lengths_to_offsets(lengths)[:-1]
        ) << 32 | lengths
        insert_at = np.searchsorted(self._hashes, hashes)
        self._hashes, self._places = np.insert(
            self._hashes, insert_at, hashes
        ), np.insert(self._places, insert_at, packed_ranges)
        self._ids = np.append(self._ids, token_ids)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-word counts from one call, or one call per word if boundaries are ambiguous."""
        token_ids = self._encode(f" {_MARK} ".join(words.to_pylist()))
        if (
            len(self._mark) == 1
            and len(separator_indices := np.flatnonzero(token_ids == self._mark))
            == len(words) - 1
        ):
            return (
                np.delete(token_ids, separator_indices),
                np.diff(separator_indices, prepend=-1, append=len(token_ids)) - 1,
            )
        token_ids, offsets = self.by_text(words)
        return token_ids, np.diff(offsets)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            _TOKEN_ID_DTYPE,
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> _Encoder:
    """Return this worker's encoder, so that its word cache is reused across tasks."""
    return _Encoder(definition)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (doc_lengths + capacity - 1) // capacity
    doc_indices = lengths_to_parent_indices(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": to_binary_array(token_ids, lengths_to_offsets(piece_lengths)),
        }
    )
