"""Tests for rescoring posts after word list edits. All texts and typos are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from spellclock.operators.scoring import partition_by_post, prepare_posts, score
from spellclock.plain_sql import render_statement
from spellclock.plans.output import StudyOutput
from spellclock.plans.queries import rescore_after_wordlist_edits
from tests.builders import (
    DAY_2,
    low_broadcast_session,
    make_dictionary,
    make_timestamp,
    post,
    make_posts_df,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.traffic import measure_shuffle_bytes, measure_shuffle_rows

EDGE_CASE_POSTS = [
    *[post(-1, 1, 1, "helo world")] * 2,
    post(-1, 1, 7, None),
    post(-1, 1, 13, "zebra", lang="zen"),
    post(-1, 1, 1, "hello", DAY_2),
    post(-2, 1, 7, "", DAY_2),
    post(-3, 1, 7, "zebra"),
    post(-4, 1, 7, "wrld"),
    post(None, 1, 7, "helo"),
]


@pytest.mark.parametrize("repeats", [0, 2500], ids=["even", "hot id"])
def test_scoring_and_rescoring_shuffle_posts_only_once(spark, tmp_path, repeats):
    # Long random usernames make posts dominate the shuffle size and keep their scan too large to be repartitioned.
    usernames = [random.Random(seed).randbytes(5000).hex() for seed in range(500)]
    posts = [
        post(i, 1, i % 24, "helo world", username=name)
        for i, name in enumerate(usernames)
    ]
    posts += EDGE_CASE_POSTS + [post(0, 1, 1, "zebra hello")] * repeats
    edits = [
        (1, "en", "helo", "add"),
        (2, "en", "zebra", "add"),
        (3, "en", "world", "remove"),
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        posts=posts,
        english_words=[("hello",), ("world",)],
        wordlist_edits=[(*edit, make_timestamp(0)) for edit in edits],
    )
    session = low_broadcast_session(spark)
    output_dir = str(tmp_path / "study")
    results = []

    def run_rescoring() -> None:
        results.append(
            rescore_after_wordlist_edits(session, data_dir, output_dir).toArrow()
        )

    shuffle_bytes = measure_shuffle_bytes(session, tmp_path / "log", run_rescoring)
    assert_matches_sql(
        results[0], data_dir, render_statement("rescore_after_wordlist_edits")
    )
    stored_df = StudyOutput(spark, output_dir).scored.read()
    expected_df = score(
        prepare_posts(make_posts_df(spark, posts)),
        make_dictionary(spark, en=["hello", "helo", "zebra"]),
    )
    assert_same_rows(stored_df, expected_df.select(*stored_df.columns))
    assert shuffle_bytes < 1.5 * sum(map(len, usernames))


def test_partition_by_post_splits_skewed_key_and_unpersists_on_exit(spark):
    posts = [post(i if i % 5 == 0 else -1, 1, i / 1000, "hello") for i in range(20_000)]
    with partition_by_post(
        prepare_posts(make_posts_df(low_broadcast_session(spark), posts))
    ) as partitioned_df:
        partition_sizes = [
            row["count"]
            for row in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert (
            partitioned_df.storageLevel.useDisk
            and not partitioned_df.storageLevel.useMemory
        )
    assert sum(partition_sizes) == len(posts) and max(partition_sizes) < 0.6 * len(
        posts
    )
    assert not partitioned_df.storageLevel.useDisk


def test_in_dictionary_tokens_are_not_shuffled_when_match_results_exceed_broadcast_limit(
    spark, tmp_path
):
    typos = [f"hel{first}{second}" for first, second in product("abcdefg", repeat=2)]
    texts = ["hello world " * 15] * 500 + ["wrld zzzzzz"] * 150 + typos
    posts = [post(i, 1, i % 24, text) for i, text in enumerate(texts)] + EDGE_CASE_POSTS
    session, scores = low_broadcast_session(spark), []

    def run_scoring(spark_session) -> None:
        cleaned_df = prepare_posts(make_posts_df(spark_session, posts))
        scores.append(
            score(
                cleaned_df, make_dictionary(spark_session, en=["hello", "world"])
            ).toArrow()
        )

    shuffle_rows = measure_shuffle_rows(
        session, tmp_path / "log", lambda: run_scoring(session)
    )
    run_scoring(spark)
    assert_same_rows(*scores)
    assert shuffle_rows < 6 * len(posts)
