"""Tests for distributed ranking and the Wilcoxon signed-rank test."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from spellclock.functions.distributions import chi_squared_3_sf, normal_cdf
from spellclock.operators.pairing import pair_differences
from spellclock.operators.ranks import value_positions
from spellclock.operators.signed_rank import signed_rank_test
from tests import brute_force
from tests.builders import DAY_1, DAY_2, make_df
from tests.compare import assert_same_rows

RNG = random.Random(0)

SAMPLES = {
    # Textbook example: Darwin's height differences between paired maize plants, divided by 100.
    "textbook": [
        value / 100
        for value in (6, 8, 14, 16, 23, 24, 28, 29, 41, -48, 49, 56, 60, -67, 75)
    ],
    "small": [0.1, -0.2, -0.3, 0.4, -0.5, -0.6, -1.0],
    "a tie": [0.1, -0.1, 0.3, -0.4],
    "a zero": [0.0, 0.1, -0.2, 0.3],
    "fifty": [-i / 100 for i in range(1, 51)],
    "fifty-one": [-i / 100 for i in range(1, 52)],
    "hot tie": [0.25] * 150
    + [-0.25] * 50
    + [RNG.randint(-90, 99) / RNG.choice([100, 1e7]) for _ in range(400)],
    "only zeros": [0.0, -0.0],
    "nothing": [],
}


@pytest.fixture(scope="module")
def tested(spark) -> dict:
    rows = [(name, diff) for name, sample in SAMPLES.items() for diff in sample]
    names_df = make_df(spark, [(name,) for name in SAMPLES], "name STRING")
    return {
        row.name: row
        for row in signed_rank_test(
            make_df(spark, rows, "name STRING, diff DOUBLE"), names_df
        ).collect()
    }


def test_matches_textbook_example(tested):
    assert (tested["textbook"].statistic, tested["textbook"].p_value) == (
        96,
        0.982330322265625,
    )


def test_small_samples_use_exact_distribution(tested):
    rank_sums = [
        sum(rank * is_positive for rank, is_positive in enumerate(signs, 1))
        for signs in product((0, 1), repeat=7)
    ]
    assert tested["small"].p_value == sum(
        rank_sum <= 1 + 4 for rank_sum in rank_sums
    ) / len(rank_sums)
    assert tested["fifty"].p_value == 2**-50


@pytest.mark.parametrize("name", ["a tie", "a zero", "fifty-one", "hot tie"])
def test_uses_normal_approximation_for_ties_zeros_and_large_samples(tested, name):
    nonzero_diffs = [diff for diff in SAMPLES[name] if diff]
    ranks = brute_force.mean_ranks([abs(diff) for diff in nonzero_diffs])
    statistic = sum(rank for rank, diff in zip(ranks, nonzero_diffs) if diff > 0)
    z = (statistic - sum(ranks) / 2) / math.sqrt(sum(rank**2 for rank in ranks) / 4)
    expected = (
        len(SAMPLES[name]),
        len(nonzero_diffs),
        statistic,
        z,
        math.erfc(-z / math.sqrt(2)) / 2,
    )
    assert tested[name][1:] == pytest.approx(expected, rel=1e-9, abs=0)


def test_p_value_is_null_for_empty_or_all_zero_samples(tested):
    assert tested["only zeros"][1:] == (2, 0, 0, None, None)
    assert tested["nothing"][1:] == (0, 0, 0, None, None)


def test_tail_probabilities_keep_precision_until_underflow(spark):
    tail_probs = [normal_cdf(F.lit(z)) for z in (-30.0, -38.0, 50.0)] + [
        chi_squared_3_sf(F.lit(7.814727903251179))
    ]
    expected = (math.erfc(30 / math.sqrt(2)) / 2, 0, 1, 0.05)
    assert tuple(spark.range(1).select(*tail_probs).first()) == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_value_positions_are_correct_across_range_buckets(spark):
    values = SAMPLES["hot tie"]
    positions_df = value_positions(
        make_df(spark, [(value,) for value in values], "diff DOUBLE"), [], "diff"
    )
    assert_same_rows(
        positions_df,
        [(v, values.count(v), sum(other < v for other in values)) for v in set(values)],
    )


def test_pair_differences_ignore_float_error_and_do_not_pair_across_days(spark):
    rows = [(DAY_1, 1, "morning", ratio) for ratio in (0.1, 0.2, 0.3)]
    rows += [(DAY_1, 1, "night", 0.2), (DAY_2, 1, "evening", 0.5)]
    scored_df = make_df(
        spark,
        rows,
        "day STRING, user_id BIGINT, time_bucket STRING, mistake_ratio DOUBLE",
    )
    assert pair_differences(scored_df).select(
        "bucket_1", "bucket_2", "diff"
    ).collect() == [("morning", "night", 0.0)]
