"""Tests for direct and relayed fingerprint shuffles against brute-force counts."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from spellclock.llm import segments
from spellclock.llm.jaccard import find_near_duplicates
from spellclock.llm.segments import SEGMENT_BYTES, Probes, Routing
from spellclock.llm.substrings import remove_duplicate_substrings
from tests.compare import assert_same_rows, plan_of
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, edited, prose


@pytest.fixture
def relayed(monkeypatch) -> None:
    monkeypatch.setattr(segments, "MAX_DIRECT_BUCKETS", 0)


@pytest.fixture
def rows() -> list[tuple[int, str | None]]:
    rng = Random(0)
    originals = [prose(rng, 80) for _ in range(60)]
    texts = [edited(rng, rng.choice(originals), rng.randint(0, 5)) for _ in range(150)]
    return list(enumerate([*texts, *[prose(rng, 30)] * 300, *EDGE_CASE_TEXTS]))


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**11, 10**12, 10**14])
def test_fingerprints_stay_batched_at_any_corpus_size(corpus_bytes):
    fingerprints = np.random.default_rng(0).integers(
        1 << 64, size=SEGMENT_BYTES // 6, dtype=np.uint64
    )
    packets = Routing.among(corpus_bytes // SEGMENT_BYTES, whole=False).packets(
        0, Probes(fingerprints)
    )
    assert len(fingerprints) >= 10 * len(packets)


def test_relay_aggregates_counts_and_keeps_indexed_fingerprints():
    routing = Routing(1, whole=True)
    fingerprints = np.uint64([1, 2, 2, 3, 3, 3, 4, 4])
    packets = routing.packets(0, Probes(fingerprints, indexed=np.uint64([1, 2, 3])))
    frequencies = routing.frequencies(routing.answers(routing.pooled(0, packets)))(
        fingerprints
    )
    assert Counter(zip(fingerprints.tolist(), frequencies.tolist())) == {
        (1, 0): 1,
        (2, 2): 2,
        (3, 3): 3,
        (4, 0): 2,
    }


def test_relayed_substring_dedup_matches_brute_force_and_reuses_exchanges(
    spark, relayed, rows
):
    result_df = remove_duplicate_substrings(
        documents(spark, rows), 12, segment_bytes=8000
    )
    actual = [
        brute_force.split_on_whitespace(row.text) for row in sorted(result_df.collect())
    ]
    assert actual == brute_force.remove_repeated_ngrams([text for _, text in rows], 12)
    assert plan_of(result_df).count("ReusedExchange") == 4


def test_relayed_near_duplicates_match_brute_force(spark, relayed, rows):
    result = find_near_duplicates(documents(spark, rows), 4, 85, segment_bytes=8000)
    assert_same_rows(
        result.documents.drop("copy_of"), brute_force.components(rows, 4, 85)
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["nothing here stands twice"]])
def test_relayed_shuffle_handles_empty_and_duplicate_free_input(spark, relayed, texts):
    result_df = remove_duplicate_substrings(documents(spark, list(enumerate(texts))), 2)
    assert [row.n_removed for row in result_df.collect()] == [0] * len(texts)
