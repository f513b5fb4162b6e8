"""Compare distributed model fits with dense linear algebra on individual observations."""

import numpy as np
import pytest

from spellclock.functions.clock import BUCKETS
from spellclock.learning.mixed_model import (
    fit_crossed_effects,
    build_token_observations,
)
from spellclock.learning.regression import estimate_odds_ratios
from spellclock.learning.training import ConvergenceError
from spellclock.operators.lookup import BROADCAST_LIMIT_KEY
from spellclock.stats.users import hour_effects
from tests.builders import low_broadcast_session, make_dictionary, make_df
from tests.compare import assert_same_rows
from tests.traffic import measure_shuffle_rows

WORD_USES_SCHEMA = (
    "time_bucket STRING, lang STRING, verified BOOLEAN, word STRING, is_mistake BOOLEAN"
)
CASES_SCHEMA = "time_bucket STRING, user_id BIGINT, meant STRING, is_mistake BOOLEAN"


def one_hot_encode(values: np.ndarray) -> np.ndarray:
    return (values[:, None] == np.unique(values)).astype(float)


def test_hour_effects_match_least_squares_per_connected_component(spark):
    rng = np.random.default_rng(0)
    connected_users = np.concatenate([np.zeros(150, int), rng.integers(1, 16, 300)])
    components = [
        (connected_users, connected_users + rng.integers(0, 3, 450)),
        (np.array([50, 50, 51, 51, 52]), np.array([20, 21, 20, 21, 21])),
        (np.array([60, 61]), np.array([23, 23])),
    ]
    rows, expected = [(1, None, 1.0)], []
    for users, hours in components:
        ratios = rng.random(len(users))
        user_dummies = one_hot_encode(users)
        coefs = np.linalg.lstsq(
            np.hstack([user_dummies, one_hot_encode(hours)]), ratios, rcond=None
        )[0]
        user_coefs, hour_coefs = np.split(coefs, [user_dummies.shape[1]])
        for hour, adjusted in zip(
            np.unique(hours).tolist(), hour_coefs + (user_dummies @ user_coefs).mean()
        ):
            expected.append(
                (
                    hour,
                    int((hours == hour).sum()),
                    ratios[hours == hour].mean(),
                    adjusted,
                )
            )
        rows += zip(users, hours, ratios)
    assert_same_rows(
        hour_effects(
            make_df(spark, rows, "user_id BIGINT, hour INT, mistake_ratio DOUBLE")
        ),
        expected,
    )


def test_odds_ratios_solve_the_likelihood_equations(spark):
    rng, size = np.random.default_rng(0), 5000
    buckets = rng.choice(["morning", "afternoon", "night"], size)
    is_dutch = rng.random(size) < 0.3
    is_verified = rng.random(size) < 0.2
    lengths = rng.integers(4, 12, size)
    design = np.c_[
        np.ones(size),
        buckets == "afternoon",
        buckets == "night",
        is_dutch,
        is_verified,
        lengths,
    ]
    mistakes = rng.random(size) < 1 / (
        1 + np.exp(-design @ [-2, 0, 0.7, 0.2, -0.5, 0.1])
    )
    rows = [
        (bucket, "nl" if dutch else "en", verified or None, "é" * length, mistake)
        for bucket, dutch, verified, length, mistake in zip(
            buckets, is_dutch, is_verified, lengths, mistakes
        )
    ]

    fitted = {
        row.term: row
        for row in estimate_odds_ratios(
            make_df(spark, rows, WORD_USES_SCHEMA)
        ).collect()
    }
    assert fitted.pop("evening")[1:] == (None, size)
    assert list(fitted) == [
        "intercept",
        "afternoon",
        "night",
        "dutch",
        "verified",
        "word_length",
    ]
    probabilities = 1 / (
        1 + np.exp(-design @ np.log([row.odds_ratio for row in fitted.values()]))
    )
    assert design.T @ (mistakes - probabilities) == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("is_mistake", [True, False])
def test_fit_converges_with_word_length_outlier(spark, is_mistake):
    rng = np.random.default_rng(0)
    lengths = np.append(rng.integers(4, 12, 90_000), 600)
    mistakes = np.append(
        rng.random(90_000) < 1 / (1 + np.exp(3 - 0.2 * lengths[:-1])), is_mistake
    )
    rows = [
        ("morning", "en", False, "x" * length, mistake)
        for length, mistake in zip(lengths, mistakes)
    ]
    fitted = {
        row.term: row.odds_ratio
        for row in estimate_odds_ratios(
            make_df(spark, rows, WORD_USES_SCHEMA)
        ).collect()
    }
    odds = fitted["intercept"] * fitted["word_length"] ** lengths
    assert np.array([np.ones(len(lengths)), lengths]) @ (
        mistakes - odds / (1 + odds)
    ) == pytest.approx(0, abs=1e-5)
    # If spelled correctly, the long word is an outlier that legitimately shifts the fit from the true coefficients.
    if is_mistake:
        assert np.log([fitted["intercept"], fitted["word_length"]]) == pytest.approx(
            [-3, 0.2], rel=0.06
        )


def test_odds_ratios_are_null_under_perfect_separation(spark):
    rows = [
        ("morning", "en", False, "x" * length, length > 5) for length in range(4, 9)
    ]
    assert [
        row.odds_ratio
        for row in estimate_odds_ratios(
            make_df(spark, rows, WORD_USES_SCHEMA)
        ).collect()
    ] == [None] * 7


def test_crossed_effects_match_generalised_least_squares(either_spark):
    rng, size = np.random.default_rng(0), 2500
    users = np.where(rng.random(size) < 1 / 3, 0, rng.integers(1, 80, size))
    words = rng.integers(0, 150, size)
    is_poor_speller = users % 2 == 1
    buckets = np.where(
        is_poor_speller & (rng.random(size) < 0.6), 3, rng.integers(0, 4, size)
    )
    mistakes = rng.random(size) < 0.05 + 0.4 * is_poor_speller + 0.3 * (
        words % 2
    ) + 0.15 * (buckets == 2)
    rows = zip(np.array(BUCKETS)[buckets], users, words.astype(str), mistakes)
    fitted = fit_crossed_effects(make_df(either_spark, rows, CASES_SCHEMA)).collect()

    std_devs = fitted[0]
    covariance = std_devs.residual_sd**2 * np.eye(size)
    covariance += std_devs.user_sd_given_hours**2 * (users[:, None] == users)
    covariance += std_devs.word_sd**2 * (words[:, None] == words)
    bucket_dummies = one_hot_encode(buckets)[:, 1:]
    design = np.c_[
        np.ones(size),
        bucket_dummies,
        [bucket_dummies[users == user].mean(axis=0) for user in users],
    ]
    weighted = np.linalg.solve(covariance, design)
    coef_cov = np.linalg.inv(design.T @ weighted)
    assert [row.effect for row in fitted[1:]] == pytest.approx(
        (coef_cov @ weighted.T @ mistakes)[1:4], abs=5e-4
    )
    assert [row.std_error for row in fitted[1:]] == pytest.approx(
        np.sqrt(np.diag(coef_cov))[1:4], rel=0.01
    )

    morning, _, evening, night = fitted
    assert (std_devs.user_sd, std_devs.word_sd) == pytest.approx((0.2, 0.15), abs=0.04)
    assert night.raw_rate - morning.raw_rate > 0.15 and night.p_value > 0.01
    assert evening.p_value < 0.001


def test_iterations_do_not_reshuffle_observations_when_users_exceed_broadcast_limit(
    spark, tmp_path
):
    session = low_broadcast_session(spark)
    rng = np.random.default_rng(0)
    size = 20_000
    session.conf.set(BROADCAST_LIMIT_KEY, 30_000)
    users = rng.integers(0, 1000, size)
    words = rng.integers(0, 100, size)
    mistakes = rng.random(size) < 0.05 + 0.4 * (users % 2) + 0.3 * (words % 2)
    df = make_df(
        session,
        zip(rng.choice(BUCKETS, size), users, words.astype(str), mistakes),
        CASES_SCHEMA,
    )
    assert (
        size / 2
        < measure_shuffle_rows(
            session, tmp_path / "log", lambda: fit_crossed_effects(df)
        )
        < 2.2 * size
    )


def test_crossed_effects_handle_zero_variance(spark):
    rows = [("morning", 1, "hello", False), ("night", 1, "hello", False)]
    assert [
        row.effect
        for row in fit_crossed_effects(make_df(spark, rows, CASES_SCHEMA)).collect()
    ] == [0, 0]


def test_tied_matches_add_no_word_effect_and_non_convergence_raises(spark):
    # Each synthetic typo is equidistant from the intended word and an unused word that sorts before it.
    rng = np.random.default_rng(0)
    stems = [letter * 4 for letter in "bcdefghijklmnopqrstu"]
    size = 30_000
    buckets = rng.choice(BUCKETS, size)
    suffixes = np.where(rng.random(size) < 0.1 + 0.1 * (buckets == "night"), "x", "z")
    rows = zip(
        rng.integers(0, 50, size),
        buckets,
        ["en"] * size,
        rng.choice(stems, size) + suffixes,
    )
    cleaned_df = make_df(
        spark,
        rows,
        "user_id BIGINT, time_bucket STRING, lang STRING, clean_text STRING",
    )
    observations_df = build_token_observations(
        cleaned_df,
        make_dictionary(spark, en=[stem + suffix for stem in stems for suffix in "az"]),
    )
    night = fit_crossed_effects(observations_df).filter("time_bucket = 'night'").first()
    assert night.effect == pytest.approx(0.1, abs=0.02) and night.word_sd < 0.01
    with pytest.raises(ConvergenceError):
        fit_crossed_effects(observations_df, max_passes=1)
