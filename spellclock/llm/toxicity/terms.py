"""Term extraction: whole words, plus prefix stems so that one vocabulary entry matches all inflections of a word."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from spellclock.llm.arrays import lengths_to_offsets, concat_ranges
from spellclock.llm.words import BYTE_MASKS, NOT_ALPHANUMERIC, Words

STEM_BYTES = np.arange(3, 9)
# Term strength saturates at SATURATING_USES occurrences, plus one for every WORDS_PER_USE words in the text.
SATURATING_USES, WORDS_PER_USE = 2, 60


@dataclass(frozen=True)
class TermCounts:
    """Sparse document-term matrix in COO format: term `columns[i]` occurs `counts[i]` times in text `rows[i]`."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    text_words: np.ndarray

    def strengths(self) -> np.ndarray:
        """Scale the counts to [0, 1], normalizing by length so that an occurrence weighs less in a long text."""
        return term_strength(self.counts, self.text_words[self.rows])


class Terms:
    """Terms extracted from a batch of texts. Words are keyed by their hash, and stems by their raw bytes."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        self._codes, hashes = pd.factorize(self._words.hashes())
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[self._codes] = np.arange(len(self._codes))
        stems = self._words.heads()[word_indices, None] & BYTE_MASKS[STEM_BYTES]
        is_valid = self._words.lengths[word_indices, None] >= [0, *STEM_BYTES]
        self._keys = np.column_stack([hashes, stems])[is_valid].view(np.int64)
        self._word_of_key = np.nonzero(is_valid)[0]
        self._distinct_words = len(hashes)

    def vocabulary(self) -> np.ndarray:
        """Return the distinct term keys in the batch."""
        return pd.unique(self._keys)

    def counts(self, vocabulary: np.ndarray) -> TermCounts:
        """Count the occurrences of each `vocabulary` key in each text."""
        columns = pd.Index(vocabulary).get_indexer(self._keys)
        terms_per_word = np.bincount(
            self._word_of_key[columns >= 0], minlength=self._distinct_words
        )
        n_matches = terms_per_word[self._codes]
        term_indices = columns[columns >= 0][
            concat_ranges(lengths_to_offsets(terms_per_word)[self._codes], n_matches)
        ]
        cells, counts = np.unique(
            np.repeat(self._words.owners, n_matches) << 32 | term_indices,
            return_counts=True,
        )
        return TermCounts(cells >> 32, cells & 0xFFFFFFFF, counts, self._words.counts)


def term_strength(occurrences: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Compute a sublinear term frequency in [0, 1], normalized by the text's word count."""
    return np.sqrt(
        np.minimum(occurrences / (SATURATING_USES + word_counts / WORDS_PER_USE), 1)
    )


def word_keys(words: str) -> np.ndarray:
    """Return the whole-word key of each word in a space-separated string."""
    return (
        Words(pa.array([words]), NOT_ALPHANUMERIC, lower=True).hashes().view(np.int64)
    )
