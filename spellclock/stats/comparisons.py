"""Rank-based tests that check the robustness of the study's main result."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellclock.functions.clock import BUCKETS, BUCKET_PAIRS
from spellclock.functions.distributions import (
    chi_squared_3_sf,
    normal_cdf,
    normal_two_sided_p_value,
)
from spellclock.functions.text import is_repost
from spellclock.operators.activity import USER_DAY_KEY
from spellclock.operators.pairing import (
    PAIR_KEY,
    pivot_bucket_averages,
    pair_differences,
)
from spellclock.operators.ranks import rank_sums
from spellclock.operators.signed_rank import (
    compare_buckets,
    signed_rank_statistics,
    signed_rank_test,
)
from spellclock.rules import DECIMALS
from spellclock.sources.tables import create_literal_df


def standard_segments() -> dict[str, Column]:
    """Return predicates that segment scored posts by language, account type, activity level and repost status."""
    is_verified = F.col("verified").eqNullSafe(True)
    return {
        "en": F.col("lang") == "en",
        "nl": F.col("lang") == "nl",
        "verified": is_verified,
        "unverified": ~is_verified,
        "three_buckets": F.col("time_window_count") >= 3,
        "four_buckets": F.col("time_window_count") >= 4,
        "own_posts": ~is_repost("text"),
    }


def compare_within_segments(
    scored: DataFrame, segments: dict[str, Column]
) -> DataFrame:
    """Run the six pairwise signed-rank tests for each segment in a single pass. Segments may overlap."""
    segment_labels = F.array(
        *(F.when(condition, name) for name, condition in segments.items())
    )
    segmented = scored.withColumn("segment", F.explode(segment_labels)).dropna(
        subset="segment"
    )
    comparisons = create_literal_df(
        scored.sparkSession,
        [(name, *pair) for name in segments for pair in BUCKET_PAIRS],
        "segment STRING, bucket_1 STRING, bucket_2 STRING",
    )
    return signed_rank_test(pair_differences(segmented, by=["segment"]), comparisons)


def compare_within_days(differences: DataFrame) -> DataFrame:
    """Run a signed-rank test for each archive day and bucket pair present in `differences`."""
    return signed_rank_test(
        differences, differences.select("day", *PAIR_KEY).distinct()
    )


def compare_excluding_users(
    differences: DataFrame, excluded_users: DataFrame
) -> DataFrame:
    """Run the six pairwise signed-rank tests, excluding the given users."""
    return compare_buckets(differences.join(excluded_users, "user_id", "left_anti"))


def compare_user_means(differences: DataFrame) -> DataFrame:
    """Run the six pairwise tests on per-user mean differences, so a user's days are not treated as independent."""
    mean_diff = F.round(F.avg(F.col("avg_1") - F.col("avg_2")), DECIMALS)
    return compare_buckets(
        differences.groupBy(*PAIR_KEY, "user_id").agg(mean_diff.alias("diff"))
    )


def compare_hours(scored: DataFrame) -> DataFrame:
    """Run two-sided signed-rank tests for every pair of local hours, with Holm correction for multiple comparisons.

    Sizes are bounded: each user-day has at most 24 hours to pair, and the correction sorts at most 276 results.
    """
    hourly = (
        scored.dropna(subset="hour")
        .groupBy(*USER_DAY_KEY, "hour")
        .agg(F.avg("mistake_ratio").alias("mean"))
    )
    user_days = hourly.groupBy(*USER_DAY_KEY).agg(
        F.sort_array(F.collect_list(F.struct("hour", "mean"))).alias("hours")
    )
    differences = (
        user_days.select("hours", F.posexplode("hours").alias("num_earlier", "later"))
        .select(
            "later",
            F.explode(F.slice("hours", 1, F.col("num_earlier"))).alias("earlier"),
        )
        .select(
            F.col("earlier.hour").alias("hour_1"),
            F.col("later.hour").alias("hour_2"),
            F.round(F.col("earlier.mean") - F.col("later.mean"), DECIMALS).alias(
                "diff"
            ),
        )
    )
    results = (
        signed_rank_statistics(differences, ["hour_1", "hour_2"])
        .filter(F.col("n") > 0)
        .drop("tie_term")
    )
    return with_holm_correction(
        results.withColumn("p_value", normal_two_sided_p_value(F.col("z")))
    )


def with_holm_correction(results: DataFrame) -> DataFrame:
    """Add `p_holm`, the Holm-adjusted `p_value`. The window is unpartitioned, so `results` must be small."""
    p_value_window = Window.orderBy("p_value")
    num_remaining = F.count("*").over(
        p_value_window.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    )
    scaled = results.withColumn("p_holm", num_remaining * F.col("p_value"))
    return scaled.withColumn(
        "p_holm", F.least(F.max("p_holm").over(p_value_window), F.lit(1.0))
    )


def friedman(scored: DataFrame) -> DataFrame:
    """Run a Friedman test across the four time buckets, using only user-days with a score in all four."""
    complete_blocks = pivot_bucket_averages(scored).dropna(subset=BUCKETS)
    means = complete_blocks.select(
        *(F.round(name, DECIMALS).alias(name) for name in BUCKETS)
    )
    ranks = means.select(
        *(
            (
                2.5 + sum(F.signum(F.col(name) - F.col(other)) for other in BUCKETS) / 2
            ).alias(name)
            for name in BUCKETS
        )
    )
    totals = ranks.agg(
        F.count("*").alias("blocks"),
        F.sum(sum(F.col(name) ** 2 for name in BUCKETS)).alias("squares"),
        *(F.sum(name).alias(name) for name in BUCKETS),
    ).fillna(0)
    ss_between = sum((F.col(name) - 2.5 * F.col("blocks")) ** 2 for name in BUCKETS)
    results = totals.withColumn(
        "statistic",
        F.try_divide(3 * ss_between, F.col("squares") - 25 * F.col("blocks")),
    )
    return results.unpivot(
        ["blocks", "statistic"], list(BUCKETS), "time_bucket", "rank_sum"
    ).select(
        "time_bucket",
        "blocks",
        "rank_sum",
        "statistic",
        chi_squared_3_sf(F.col("statistic")).alias("p_value"),
    )


def compare_verified(scored: DataFrame) -> DataFrame:
    """Test whether verified accounts make fewer mistakes, with a one-sided Mann-Whitney U test per time bucket."""
    user_means = scored.groupBy("time_bucket", "user_id").agg(
        F.round(F.avg("mistake_ratio"), DECIMALS).alias("mean"),
        F.bool_or("verified").alias("verified"),
    )
    rank_stats = rank_sums(
        user_means, ["time_bucket"], F.col("mean"), F.col("verified")
    )
    n = F.col("n").cast("double")
    n_verified = F.col("n_marked").cast("double")
    n_pairs = n_verified * (n - n_verified)
    u_statistic = F.col("rank_sum") - n_verified * (n_verified + 1) / 2
    variance = n_pairs * (n + 1 - F.try_divide("tie_term", n * (n - 1))) / 12
    z = F.when(
        (n_pairs > 0) & (F.col("n_distinct") > 1),
        F.try_divide(u_statistic - n_pairs / 2, F.sqrt(variance)),
    )
    results = rank_stats.select(
        "time_bucket",
        F.col("n_marked").alias("n_verified"),
        (F.col("n") - F.col("n_marked")).alias("n_other"),
        u_statistic.alias("statistic"),
        z.alias("z"),
    )
    return results.withColumn("p_value", normal_cdf(F.col("z")))
