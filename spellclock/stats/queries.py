"""Statistical queries over scored posts. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from spellclock.inputs import (
    load_checked_tokens,
    load_differences,
    load_prepared,
    load_scored,
)
from spellclock.quality.accounts import flag_automated_accounts
from spellclock.sources.tables import read_posts, read_table
from spellclock.stats import comparisons, curves, effects, sensitivity, users


def signed_rank_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the main result holds for each language, account type and activity level, and without reposts.

    Runs the six pairwise signed-rank tests for each of seven overlapping segments.
    """
    scored = load_scored(spark, data_dir, "verified", "time_window_count", "text")
    return comparisons.compare_within_segments(scored, comparisons.standard_segments())


def signed_rank_by_hour_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run signed-rank tests between individual hours instead of the four time buckets.

    Returns one row per pair of local hours. With up to 276 tests, false positives are likely, so use `p_holm`.
    """
    return comparisons.compare_hours(load_scored(spark, data_dir, "hour"))


def signed_rank_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six pairwise signed-rank tests with one observation per user.

    The study uses one observation per user-day, which overstates significance if a user's days are correlated.
    """
    return comparisons.compare_user_means(load_differences(spark, data_dir))


def signed_rank_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six pairwise signed-rank tests for each archive day.

    Returns one row per day and bucket pair with data. Shows whether a holiday or an outage drives the main result.
    """
    return comparisons.compare_within_days(load_differences(spark, data_dir))


def signed_rank_without_automated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six pairwise signed-rank tests without automated accounts.

    Excludes the users flagged by `automated_accounts`.
    """
    automated_users = flag_automated_accounts(read_posts(spark, data_dir)).filter(
        "is_automated"
    )
    return comparisons.compare_excluding_users(
        load_differences(spark, data_dir), automated_users
    )


def friedman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Friedman omnibus test across time buckets, intended to precede the six pairwise tests.

    Returns one row per time bucket with its rank sum. `statistic` and `p_value` are the same in all four rows.
    """
    return comparisons.friedman(load_scored(spark, data_dir))


def verified_rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether verified accounts have lower mistake ratios than other accounts.

    Runs one Mann-Whitney U test per time bucket on per-user means. A small `p_value` indicates that they do.
    """
    return comparisons.compare_verified(load_scored(spark, data_dir, "verified"))


def paired_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute effect sizes between time buckets, since even tiny differences are significant in a large sample.

    Returns one row per bucket pair with the mean, median and standard deviation of its differences, Cohen's d and
    the rank-biserial correlation.
    """
    return effects.effect_sizes(load_differences(spark, data_dir))


def pair_shift_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Hodges-Lehmann shift in mistake ratio between time buckets.

    Returns one row per bucket pair. Like the signed-rank test, and unlike the mean, the estimate is robust to outliers.
    """
    return effects.hodges_lehmann_shifts(load_differences(spark, data_dir))


def bootstrap_pair_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the mean difference between time buckets.

    Returns one row per bucket pair. Resampling is clustered by user because a user's days are not
    independent.
    """
    return effects.bootstrap_intervals(load_differences(spark, data_dir))


def hourly_mistake_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mistake ratio by local hour, for plotting with error bars.

    Returns one row per language and hour with the post-level and user-level means.
    """
    return curves.hourly_curve(load_scored(spark, data_dir, "hour"))


def rolling_mistake_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a moving average of the mistake ratio to show its turning points during the day.

    Returns one row for each of the 1440 local minutes, averaged over 30 minutes on either side.
    """
    return curves.rolling_curve(load_scored(spark, data_dir, "hour", "minute"))


def mistakes_by_time_awake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mistake ratio by estimated time awake, to distinguish fatigue from time-of-day effects.

    Returns one row per whole hour since the user's last inactivity gap of at least five hours, capped at 18.
    """
    return curves.time_awake_curve(
        load_scored(spark, data_dir, "timestamp_ms"), read_posts(spark, data_dir)
    )


def mistake_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores by day, language, time bucket and account type for use in a pivot table.

    Returns one row per observed combination. Subtotal rows have `all` in the rolled-up dimensions.
    """
    return curves.score_cube(load_scored(spark, data_dir, "verified"))


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the mistake ratio for box plots.

    Returns one row per language, time bucket and percentile. Many posts have no mistakes, which a mean would hide.
    """
    return curves.ratio_quantiles(load_scored(spark, data_dir))


def length_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mistake rates adjusted for language and word length, to control for word difficulty.

    Returns one row per time bucket. An `adjusted_ratio` above 1 means more mistakes than expected for the bucket's
    mix of languages and word lengths.
    """
    return curves.standardise_by_length(load_checked_tokens(spark, data_dir))


def deletions_by_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether posts with mistakes are deleted more often, in which case applying deletions biases the study.

    Returns one row per time bucket and `has_mistake` value.
    """
    return curves.deletion_shares(
        load_scored(spark, data_dir), read_table(spark, data_dir, "delete_notices")
    )


def user_spelling_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's spelling over the whole period.

    Returns one row per user with their mean ratio, the share of users with a lower ratio and their worst time bucket.
    """
    return users.spelling_profiles(load_scored(spark, data_dir))


def user_adjusted_hour_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mistake ratio for each local hour, controlling for user fixed effects.

    Returns one row per hour with the raw and adjusted ratios. Their difference reflects which users are active.
    """
    return users.hour_effects(load_scored(spark, data_dir, "hour"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the ranking of time buckets is stable under stricter or looser spell checker thresholds.

    Returns one row per time bucket for each of 18 combinations of word length, length difference and edit distance.
    """
    return sensitivity.run_parameter_sweep(*load_prepared(spark, data_dir))


def score_posts_by_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts with a length-dependent edit distance limit, as short words match almost anything within three edits.

    Returns one row per day and post, including the number of words excluded by the stricter limit.
    """
    return sensitivity.score_with_adaptive_limit(*load_prepared(spark, data_dir))
