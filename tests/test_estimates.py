"""Compare sampled and approximate results with exact values. All words and texts are synthetic."""

import random
import statistics
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from spellclock.stats.curves import BOX_PLOT_PERCENTS, ratio_quantiles
from spellclock.stats.effects import bootstrap_intervals, hodges_lehmann_shifts
from spellclock.words.mistakes import stratified_sample
from spellclock.words.queries import (
    approx_daily_distincts,
    approx_frequent_unlisted_words,
)
from tests import brute_force
from tests.awkward import make_edge_case_posts
from tests.builders import DAYS, make_df, post, write_tables
from tests.compare import assert_same_rows, collect_sorted_rows

DIFFERENCES_SCHEMA = "bucket_1 STRING, bucket_2 STRING, user_id BIGINT, diff DOUBLE"


@pytest.fixture(scope="module")
def long_tail() -> list[dict]:
    """Return posts with a long-tailed vocabulary that far exceeds sketch capacity, plus the edge-case posts."""
    rng = random.Random(0)

    def generate_word() -> str:
        return (
            f"word{int(rng.paretovariate(0.5))}"
            if rng.random() < 0.5
            else f"rare{rng.randrange(10**6)}"
        )

    texts = (" ".join(generate_word() for _ in range(20)) for _ in range(6000))
    posts = [post(1, rng.randrange(5000), 1, text, rng.choice(DAYS)) for text in texts]
    return [*posts, *make_edge_case_posts(), post(1, None, 1, None, "2017-01-09")]


def test_distinct_counts_are_within_five_percent(spark, tmp_path, long_tail):
    rows = approx_daily_distincts(
        spark, write_tables(tmp_path, posts=long_tail)
    ).collect()
    assert len(rows) == 2 * (len(DAYS) + 1) + 1
    for row in rows:
        posts = [
            record
            for record in long_tail
            if record["lang"] == row.lang and row.day in ("all", record["day"])
        ]
        words = {
            word for record in posts for word in brute_force.tokens(record["text"])
        }
        assert row.num_posts == len(posts)
        assert row.approx_users == pytest.approx(
            len({record["user_id"] for record in posts} - {None}), rel=0.05
        )
        assert row.approx_words == pytest.approx(len(words), rel=0.05)


def test_frequent_unlisted_word_counts_are_within_error_bounds(
    spark, tmp_path, long_tail
):
    data_dir = write_tables(
        tmp_path, posts=long_tail, english_words=[("word1",)], dutch_words=[("word1",)]
    )
    rows = approx_frequent_unlisted_words(spark, data_dir).collect()
    for lang in ("en", "nl"):
        words = (
            word
            for record in long_tail
            if record["lang"] == lang
            for word in brute_force.tokens(record["text"])
        )
        exact_counts = Counter(
            word for word in words if len(word) >= 4 and word != "word1"
        )
        estimates, total = {
            row.word: row for row in rows if row.lang == lang
        }, exact_counts.total()
        assert estimates.keys() >= {
            word for word, count in exact_counts.items() if count >= total / 500
        }
        for word, row in estimates.items():
            assert row.total == total and exact_counts[word] >= total / 1000
            assert abs(row.approx_occurrences - exact_counts[word]) <= total / 1000


def test_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(0)
    groups = {
        "morning": [0.0] * 10_000 + [rng.random() ** 2 for _ in range(20_000)],
        "night": [0.5],
    }
    rows = [
        ("en", bucket, ratio) for bucket, ratios in groups.items() for ratio in ratios
    ]
    quantiles = ratio_quantiles(
        make_df(spark, rows, "lang STRING, time_bucket STRING, mistake_ratio DOUBLE")
    ).collect()
    assert len(quantiles) == len(groups) * len(BOX_PLOT_PERCENTS)
    for row in quantiles:
        ratios = np.array(groups[row.time_bucket])
        assert row.num_posts == len(ratios) and row.ratio in ratios
        assert 100 * (ratios < row.ratio).mean() <= row.percent + 1
        assert 100 * (ratios <= row.ratio).mean() >= row.percent - 1


def test_hodges_lehmann_shift_is_median_of_pairwise_means(spark):
    rng = random.Random(0)
    samples = {
        "one": [-0.3],
        "extremes": [-1.0, 1.0, 1.0],
        "even count": [0.1, 0.2, 0.7, 0.9],
        "hot tie": [0.0] * 100 + [rng.uniform(-0.2, 1) for _ in range(200)],
    }
    rows = [
        (name, "night", 1, diff) for name, sample in samples.items() for diff in sample
    ]
    shifts = {
        row.bucket_1: row
        for row in hodges_lehmann_shifts(
            make_df(spark, rows, DIFFERENCES_SCHEMA)
        ).collect()
    }
    for name, sample in samples.items():
        expected = statistics.median(
            (x + y) / 2 for x, y in combinations_with_replacement(sample, 2)
        )
        assert (shifts[name].n_rows, shifts[name].shift) == (
            len(sample),
            pytest.approx(expected, abs=1e-4),
        )


def test_bootstrap_matches_reference_user_level_resampling(spark):
    rng = np.random.default_rng(0)
    user_diffs = [
        rng.normal(0.05, 0.2) + rng.normal(0, 0.02, rng.integers(1, 8))
        for _ in range(300)
    ]
    totals = np.array([diffs.sum() for diffs in user_diffs])
    sizes = np.array([len(diffs) for diffs in user_diffs])
    resample_indices = rng.integers(len(user_diffs), size=(10_000, len(user_diffs)))
    means = totals[resample_indices].sum(axis=1) / sizes[resample_indices].sum(axis=1)

    rows = [
        ("morning", "night", user_id, diff)
        for user_id, diffs in enumerate(user_diffs)
        for diff in diffs
    ]
    rows += [("evening", "night", -(2**62), diff) for diff in (0.0, 0.5)]
    intervals_df = bootstrap_intervals(make_df(spark, rows, DIFFERENCES_SCHEMA))
    single_user_row, multi_user_row = sorted(intervals_df.collect())
    assert single_user_row[2:] == (2, 1, 0.25, 0.25, 0.25)
    assert multi_user_row[2:5] == (
        sizes.sum(),
        len(user_diffs),
        pytest.approx(totals.sum() / sizes.sum()),
    )
    assert multi_user_row[5:] == pytest.approx(
        np.percentile(means, [2.5, 97.5]), abs=0.25 * means.std()
    )
    assert_same_rows(
        bootstrap_intervals(
            make_df(spark, rows[::-1], DIFFERENCES_SCHEMA).repartition(5)
        ),
        intervals_df,
    )


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark):
    schema = "lang STRING, time_bucket STRING, edit_distance BIGINT, tweet_id BIGINT, word_no INT, tweet_word STRING"
    large_strata = [
        ("en", "night", distance, post_id, 1, "helo")
        for distance in range(20)
        for post_id in range(200)
    ]
    small_stratum = [("nl", "night", 1, 7, word_no, "huiz") for word_no in (1, 2)]
    rows = (
        large_strata
        + large_strata[:1] * 2000
        + small_stratum
        + [("nl", "night", 1, None, 1, "huiz")]
    )

    sample = collect_sorted_rows(stratified_sample(make_df(spark, rows, schema)))
    assert len(set(sample)) == len(sample) and {row[:6] for row in sample} <= {
        *large_strata,
        *small_stratum,
    }
    assert Counter((*row[:3], *row[6:]) for row in sample) == {
        **{("en", "night", distance, 200, 10.0): 20 for distance in range(20)},
        ("nl", "night", 1, 2, 1.0): 2,
    }
    assert statistics.mean(row[3] for row in sample if row[0] == "en") == pytest.approx(
        99.5, abs=10
    )
    assert (
        collect_sorted_rows(
            stratified_sample(make_df(spark, rows[::-1], schema).repartition(5))
        )
        == sample
    )
