"""Tests for vectorized word tokenization and hashing against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spellclock.llm.words import NOT_ALPHANUMERIC, Words
from tests.llm import brute_force

TEXTS = st.lists(st.text("aAb9é😀-\x00  \n\v\xa0", max_size=40), max_size=6)
deterministic_settings = settings(derandomize=True, database=None, deadline=None)


@deterministic_settings
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    sliced_array = pa.array(["skipped", *texts])[1:]
    assert Words(sliced_array).strings().to_pylist() == brute_force.split_on_whitespace(
        " ".join(texts)
    )
    normalized_words = Words(sliced_array, NOT_ALPHANUMERIC, lower=True)
    assert normalized_words.strings().to_pylist() == brute_force.search_words(
        " ".join(texts)
    )
    assert normalized_words.counts.tolist() == [
        len(brute_force.search_words(text)) for text in texts
    ]


@deterministic_settings
@given(TEXTS, st.integers(1, 3))
def test_fingerprints_match_if_and_only_if_windows_match(texts, window_size):
    words = Words(pa.array(texts * 2, pa.string()))
    windows = [
        window
        for text in texts * 2
        for window in brute_force.ngrams(
            brute_force.split_on_whitespace(text), window_size
        )
    ]
    fingerprints = words.fingerprints(
        words.window_starts(window_size), window_size
    ).tolist()
    assert (
        len(set(zip(windows, fingerprints, strict=True)))
        == len(set(windows))
        == len(set(fingerprints))
    )


def test_thue_morse_words_do_not_cause_hash_collision():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    original_hash, complement_hash = Words(
        pa.array([thue_morse, thue_morse.translate(str.maketrans("ab", "ba"))])
    ).hashes()
    assert original_hash != complement_hash


def test_filtering_preserves_separators_after_retained_words():
    words = Words(pa.array([" a\nb  c d ", "", "e f", "g"]))
    assert words.texts_of(np.array([1, 1, 0, 1, 1, 0, 0], bool)).to_pylist() == [
        "a\nb d",
        "",
        "e",
        "",
    ]
