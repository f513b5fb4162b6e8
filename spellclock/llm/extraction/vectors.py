"""Feature vectors for the block classifier: tag path bits, a hashed bag of words and numeric layout features."""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from spellclock.llm.extraction.blocks import (
    BOILERPLATE_NAMES,
    HASHED_BITS,
    KNOWN_BITS,
    MAIN_CONTENT_NAMES,
    Block,
    path_bits,
)
from spellclock.llm.words import NOT_ALPHANUMERIC, Words

WORD_BUCKETS = 128

_PATH_BITS = KNOWN_BITS + HASHED_BITS
_NUM_NUMERIC_FEATURES = 14
_CLUTTER, _MAIN, _HEADLINE = map(
    path_bits, (BOILERPLATE_NAMES, MAIN_CONTENT_NAMES, ["<h1>"])
)

FEATURE_DIM = _PATH_BITS + WORD_BUCKETS + _NUM_NUMERIC_FEATURES
# Hashed feature columns, where unrelated names or words can collide.
HASHED_COLUMNS = slice(KNOWN_BITS, _PATH_BITS + WORD_BUCKETS)


class BlockVectors:
    """Feature vectors for the concatenated blocks of a batch of pages, computed lazily for each requested slice."""

    def __init__(self, pages: Sequence[list[Block]]) -> None:
        self.lengths = np.array([len(page) for page in pages], np.int64)
        self._blocks = [block for page in pages for block in page]
        self._measures = np.array(
            [row for page in pages for row in _measures(page)], np.float32
        ).reshape(-1, _NUM_NUMERIC_FEATURES)

    def __len__(self) -> int:
        return len(self._blocks)

    def __getitem__(self, rows: slice) -> np.ndarray:
        blocks = self._blocks[rows]
        bytes_per_path = (_PATH_BITS + 7) // 8
        packed_paths = np.frombuffer(
            b"".join(block.path.to_bytes(bytes_per_path, "little") for block in blocks),
            np.uint8,
        )
        path_features = np.unpackbits(
            packed_paths.reshape(-1, bytes_per_path),
            axis=1,
            count=_PATH_BITS,
            bitorder="little",
        )
        words = Words(
            pa.array([block.text for block in blocks], pa.large_string()),
            NOT_ALPHANUMERIC,
            lower=True,
        )
        flat_indices = words.owners * WORD_BUCKETS + (
            words.hashes() % WORD_BUCKETS
        ).astype(np.int64)
        bucket_counts = np.bincount(
            flat_indices, minlength=len(blocks) * WORD_BUCKETS
        ).reshape(-1, WORD_BUCKETS)
        return np.hstack(
            [
                path_features,
                4 * bucket_counts / (words.counts[:, None] + 4),
                self._measures[rows],
            ],
            dtype=np.float32,
        )


def _measures(blocks: list[Block]) -> list[list[float]]:
    """Compute the numeric features for each block of a page.

    These cover text length, link density, terminal punctuation, boilerplate and main content markers, nesting changes,
    position in the page, headline proximity and the share of non-link text under the block's ancestors.
    """
    non_link_lengths = [len(block.text) * (1 - block.link_share) for block in blocks]
    total_chars = sum(non_link_lengths) or 1
    child_chars = Counter()
    descendant_chars = Counter()
    for block, length in zip(blocks, non_link_lengths):
        child_chars[block.parent] += length
        descendant_chars[block.parent] += length
        descendant_chars[block.grandparent] += length * (
            block.grandparent != block.parent
        )
    rows = []
    preceding_chars = 0
    prev_depth = 0
    max_child_chars = max(child_chars.values(), default=0) or 1
    headline_depth = min_depth = None
    for block, length in zip(blocks, non_link_lengths):
        levels_opened = block.depth - prev_depth + block.climb
        if block.path & _HEADLINE:
            headline_depth = min_depth = block.depth - 1
        elif headline_depth is not None:
            min_depth = min(min_depth, prev_depth - block.climb)
        rows.append(
            [
                min(len(block.text).bit_length(), 10) / 5 - 1,
                block.link_share,
                block.text[-1] in ".!?",
                bool(block.path & _CLUTTER),
                bool(block.path & _MAIN),
                min(block.climb, 6) / 3,
                min(levels_opened, 6) / 3,
                block.climb <= 1 and levels_opened <= 1,
                preceding_chars / total_chars,
                0 if headline_depth is None else 0.5 ** (headline_depth - min_depth),
                (
                    0
                    if headline_depth is None
                    else 0.5 ** max(block.depth - 1 - min_depth, 0)
                ),
                child_chars[block.parent] / max_child_chars,
                descendant_chars[block.parent] / total_chars,
                descendant_chars[block.grandparent] / total_chars,
            ]
        )
        preceding_chars = preceding_chars + length
        prev_depth = block.depth
    return rows
