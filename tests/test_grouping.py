"""Test sessionization and connected components against their definitions."""

import random

from spellclock.operators.components import connected_components
from spellclock.operators.sessions import merge_spans, posting_spans
from tests.builders import make_df
from tests.compare import assert_same_rows


def test_sessions_split_only_when_gap_exceeds_max_gap(spark):
    rng, max_gap = random.Random(0), 10
    events = sorted((rng.choice([1, 1, 2]), rng.randrange(3000)) for _ in range(600))
    sessions = []
    for user_id, timestamp_ms in events:
        if (
            not sessions
            or sessions[-1][0] != user_id
            or timestamp_ms - sessions[-1][2] > max_gap
        ):
            sessions.append((user_id, timestamp_ms, timestamp_ms, 0))
        sessions[-1] = (user_id, sessions[-1][1], timestamp_ms, sessions[-1][3] + 1)

    rows = [(user_id, str(timestamp_ms)) for user_id, timestamp_ms in events] + [
        (None, "5"),
        (1, "soon"),
    ]
    posts_df = make_df(spark, rows, "user_id BIGINT, timestamp_ms STRING")
    assert_same_rows(merge_spans(posting_spans(posts_df, max_gap), max_gap), sessions)


def test_connected_components_handles_long_chains_and_independent_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [("chain", *edge) for edge in zip(chain, chain[1:])]
    edges += [("star", 99, leaf) for leaf in range(50, 60)] + [
        ("star", 1, 2),
        ("star", 2, 1),
        ("star", 7, 7),
    ]
    expected = [("chain", node, 0) for node in range(1, 200)]
    expected += [("star", node, 50) for node in (*range(51, 60), 99)] + [("star", 2, 1)]
    assert_same_rows(
        connected_components(
            make_df(spark, edges, "graph STRING, node INT, other INT"), ["graph"]
        ),
        expected,
    )
