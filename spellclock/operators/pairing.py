"""Mean mistake ratios per user and time bucket, and their paired differences within a day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.functions.clock import BUCKETS, BUCKET_PAIRS
from spellclock.operators.activity import USER_DAY_KEY
from spellclock.rules import DECIMALS

PAIR_KEY = ("bucket_1", "bucket_2")


def bucket_averages(scored_posts: DataFrame) -> DataFrame:
    """Compute the mean mistake ratio per day, user and time bucket."""
    return scored_posts.groupBy(*USER_DAY_KEY, "time_bucket").agg(
        F.count("*").alias("num_posts"),
        F.avg("mistake_ratio").alias("avg_mistake_ratio"),
    )


def mean_of_means(averages: DataFrame) -> DataFrame:
    """Average `bucket_averages` across users, per day and for the whole period (day `all`)."""
    grouped = averages.groupingSets(
        [["day", "time_bucket"], ["time_bucket"]], "day", "time_bucket"
    )
    means_df = grouped.agg(
        F.count("*").alias("user_days"),
        F.avg("avg_mistake_ratio").alias("mean_of_means"),
    )
    return means_df.fillna("all", ["day"])


def pivot_bucket_averages(scored_posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot mean mistake ratios to one row per day and user, with a column per time bucket (null if unscored)."""
    mean_exprs = [
        F.avg(F.when(F.col("time_bucket") == name, F.col("mistake_ratio"))).alias(name)
        for name in BUCKETS
    ]
    return scored_posts.groupBy(*by, *USER_DAY_KEY).agg(*mean_exprs)


def pair_differences(
    scored_posts: DataFrame, by: Sequence[str] = (), decimals: int = DECIMALS
) -> DataFrame:
    """Compute the difference in means per day, user and pair of time buckets in which the user has scores.

    A single aggregation produces all six pairs, without a join. `by` lists additional grouping columns.
    """
    pair_structs = [
        F.struct(
            F.lit(first).alias("bucket_1"),
            F.lit(second).alias("bucket_2"),
            F.col(first).alias("avg_1"),
            F.col(second).alias("avg_2"),
        )
        for first, second in BUCKET_PAIRS
    ]
    pairs_df = pivot_bucket_averages(scored_posts, by).select(
        *by, *USER_DAY_KEY, F.inline(F.array(*pair_structs))
    )
    return pairs_df.dropna(subset=["avg_1", "avg_2"]).select(
        *by,
        *PAIR_KEY,
        *USER_DAY_KEY,
        "avg_1",
        "avg_2",
        F.round(F.col("avg_1") - F.col("avg_2"), decimals).alias("diff")
    )
