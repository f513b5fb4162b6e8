"""Tests for the grouped prefix join and connected components against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pytest

from spellclock.llm import jaccard
from spellclock.llm.components import merge_components
from spellclock.llm.jaccard import drop_near_duplicates, find_near_duplicates
from tests.builders import low_broadcast_session, make_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, edited, prose


def generate_near_duplicates(rng: Random) -> list[tuple[int, str | None]]:
    """Generate a large near-duplicate cluster around the similarity threshold, a chain of cumulative edits,
    exact duplicates and small-vocabulary texts.
    """
    original, chain = prose(rng, 90), [prose(rng, 70)]
    for _ in range(12):
        chain.append(edited(rng, chain[-1], 1))
    texts = (
        [edited(rng, original, rng.randint(1, 4)) for _ in range(200)]
        + chain
        + [prose(rng, 30)] * 150
    )
    texts += [
        prose(rng, rng.randint(1, 40), 2) for _ in range(80)
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_brute_force_when_hot_keys_are_split(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "LANE_ROWS", 8)
    rows = generate_near_duplicates(Random(0))
    rows += rows[:2]
    result = find_near_duplicates(
        documents(low_broadcast_session(spark), [*rows, (None, rows[0][1])]),
        4,
        85,
        segment_bytes=30_000,
    )
    expected = brute_force.components(rows, 4, 85)
    assert_same_rows(
        result.documents.drop("copy_of"), [*expected, (None, expected[0][1], None)]
    )

    shingle_sets = {doc_id: brute_force.shingle_set(text, 4) for doc_id, text in rows}
    edges = result.links.collect()
    assert 50 < len(edges) < 3 * len(rows)
    for doc_id, other_id, similarity in edges:
        assert similarity == pytest.approx(
            float(brute_force.similarity(shingle_sets[doc_id], shingle_sets[other_id]))
        )


def test_all_links_returns_every_similar_pair_of_distinct_shingle_sets(spark):
    rng = Random(1)
    originals = [prose(rng, 60) for _ in range(3)]
    rows = list(
        enumerate(
            edited(rng, rng.choice(originals), rng.randint(0, 2)) for _ in range(150)
        )
    )
    min_doc_ids = {
        brute_force.shingle_set(text, 5): doc_id for doc_id, text in reversed(rows)
    }
    expected = [
        (*sorted((min_doc_ids[left], min_doc_ids[right])), float(similarity))
        for left, right in combinations(min_doc_ids, 2)
        if 100 * (similarity := brute_force.similarity(left, right)) >= 80
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), all_links=True).links, expected
    )


def test_keeps_one_document_per_component_with_inclusive_threshold(spark):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    at_threshold = [(2, make_text("a", 24)), (1, make_text("A", 20))]
    below_threshold = [(3, make_text("b", 23)), (4, make_text("b", 19))]
    unmatched = [(5, None), (6, ""), (7, ""), (None, make_text("a", 24))]
    docs_df = documents(
        spark, at_threshold + below_threshold + unmatched + [(8, "twice")] * 2
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        documents(spark, [at_threshold[1], *below_threshold, *unmatched, (8, "twice")]),
    )


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicates(documents(spark, []))
    assert result.documents.collect() == result.links.collect() == []


def test_chain_and_star_graphs_each_merge_into_one_component_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    edges = [(node, node + 1) for node in range(99)] + [
        (100, leaf) for leaf in range(101, 400)
    ]
    Random(0).shuffle(edges)
    members_df = make_df(
        session, [(node, node) for node in range(401)], "node BIGINT, component BIGINT"
    )
    merged_df = merge_components(
        members_df, make_df(session, edges, "component BIGINT, other BIGINT")
    )
    assert sorted(
        row["count"] for row in merged_df.groupBy("component").count().collect()
    ) == [1, 100, 300]
