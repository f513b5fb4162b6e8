"""Exact brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def search_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def ngrams_or_whole(words: list[str], n: int) -> list[tuple[str, ...]]:
    return ngrams(words, min(n, len(words))) if words else []


def certain_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(
            int(char)
            for pos, digit in enumerate(digits)
            for char in str(digit * (1 + pos % 2))
        )
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 10 <= len(digits) <= 15

    matches = [
        (pii_type, match)
        for pii_type, pattern in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_benchmark_hits(
    texts: list[str | None], items: list[tuple], n: int
) -> list[tuple[int, int, list[str]]]:
    """Return the word count, matched word count and matched benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in ngrams_or_whole(search_words(text), n):
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in map(search_words, texts):
        matches = [
            entry
            for size in ngram_sizes
            for entry in enumerate(ngrams(words, size))
            if entry[1] in item_ids_by_ngram
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        matched_ids = {
            str(item)
            for _, ngram in matches
            for item in item_ids_by_ngram[ngram]
            if item is not None
        }
        results.append((len(words), len(matched_positions), sorted(matched_ids)))
    return results


def remove_repeated_ngrams(texts: list[str | None], n: int) -> list[list[str]]:
    """Return each text's words, excluding those covered by an n-gram that occurs more than once in the corpus."""
    tokenized_texts = [split_on_whitespace(text) for text in texts]
    counts = Counter(
        " ".join(ngram) for words in tokenized_texts for ngram in ngrams(words, n)
    )
    results = []
    for words in tokenized_texts:
        keep_mask = np.ones(len(words), bool)
        for start, ngram in enumerate(ngrams(words, n)):
            if counts[" ".join(ngram)] > 1:
                keep_mask[start : start + n] = False
        results.append([word for word, keep in zip(words, keep_mask) if keep])
    return results


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    return frozenset(
        ngrams_or_whole(
            split_on_whitespace((text or "").translate(_ASCII_LOWERCASE_TABLE)),
            shingle_size,
        )
    )


def similarity(left: frozenset, right: frozenset) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def components(
    docs: list[tuple[int, str | None]], shingle_size: int, threshold_pct: int
) -> list[tuple[int, int, int]]:
    """Find connected components using all-pairs Jaccard similarity.

    Returns (document ID, shingle count, minimum ID in the component) for each document.
    """
    shingles = {doc_id: shingle_set(text, shingle_size) for doc_id, text in docs}
    component_ids = {}
    for root in sorted(shingles):
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while frontier:
            current = shingles[frontier.pop()]
            neighbours = [
                other
                for other in shingles.keys() - component_ids
                if 100 * similarity(current, shingles[other]) >= threshold_pct
            ]
            component_ids.update(dict.fromkeys(neighbours, root))
            frontier += neighbours
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id, _ in docs
    ]


def nearest(vectors: np.ndarray, query_index: int, k: int) -> list[int]:
    """Return the indices of the top k other rows by inner product with the query row. Ties go to the lower index."""
    ranked = np.argsort(
        -(vectors.astype(float) * vectors[query_index]).sum(axis=1), kind="stable"
    )
    return ranked[ranked != query_index][:k].tolist()
