"""Vectorized tokenization of text batches into byte ranges, strings or hashes, without a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from spellclock.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_binary_array,
)

# Word separators: ASCII whitespace, or every ASCII byte except digits and lowercase letters.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# Mask n selects the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# Base of the polynomial rolling hash over words. It is odd, so it is invertible modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def encode_with_offsets(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts as UTF-8 with a space after each, and return the buffer and the text offsets."""
    content, offsets = from_binary_array(texts, np.uint8)
    bounds = offsets.tolist()
    encoded = b" ".join(
        [*(content.data[start:end] for start, end in zip(bounds, bounds[1:])), b""]
    )
    return encoded, offsets + np.arange(len(offsets))


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Args:
        texts: non-null strings.
        separators: ASCII bytes that delimit words. Must include the space character.
        lower: whether to lowercase A-Z before tokenizing.

    Attributes:
        offsets: index of each text's first word, followed by the total word count.
        counts: number of words in each text.
        lengths: length of each word in bytes.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITE_SPACE,
        lower: bool = False,
    ) -> None:
        encoded, text_starts = encode_with_offsets(texts)
        self._bytes = (encoded.lower() if lower else encoded) + b" " * 8
        in_word = np.frombuffer(
            self._bytes.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self._starts = self._edges[0::2].copy()
        self.lengths = self._edges[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        if not len(self):
            return pa.array([], pa.large_string())
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self._bytes)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(self._edges) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded integer."""
        return self._read(self._starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix64(self.heads()) + self.lengths.astype(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        n_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
        blocks = self._read(
            self._starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            mix64(blocks ^ mix64(byte_offsets.astype(np.uint64))),
            lengths_to_offsets(n_blocks)[:-1],
        )
        return mix64(hashes)

    def window_starts(self, width: int, step: int = 1) -> np.ndarray:
        """Return the start indices of sliding windows of `width` words with stride `step`. Windows never span texts."""
        n_windows = np.maximum((self.counts - width) // step + 1, 0)
        return np.repeat(self.offsets[:-1], n_windows) + step * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )

    def fingerprints(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Return a 64-bit rolling hash of the `width` words beginning at each start index."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def texts_of(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild the texts from the words in `keep_mask`, separated by the byte that originally followed each word."""
        starts = self._starts[keep_mask]
        lengths = self.lengths[keep_mask] + 1
        bounds = lengths_to_offsets(keep_mask)[self.offsets]
        lengths[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
        deltas = np.zeros(len(self._bytes), np.int8)
        deltas[starts] = 1
        deltas[starts + lengths] -= 1
        content = np.frombuffer(self._bytes, np.uint8)[
            np.cumsum(deltas, dtype=np.int8).view(bool)
        ]
        return to_binary_array(content, lengths_to_offsets(lengths)[bounds]).view(
            pa.string()
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text containing each word."""
        return lengths_to_parent_indices(self.counts)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes() * np.cumprod(np.full(len(self), _BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(len(self), _INVERSE_BASE, np.uint64))

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)
        return unaligned_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
