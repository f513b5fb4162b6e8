"""Filter posts for the study by language, local time and the author's daily activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.functions.clock import (
    bucket_bit,
    bucket_flags,
    bucket_label,
    epoch_millis,
    millis_to_timestamp_ntz,
)
from spellclock.operators.lookup import Lookup
from spellclock.rules import DEFAULT_RULES, LANGUAGES, StudyRules

USER_DAY_KEY = ("day", "user_id")


def has_study_language(exact: bool = False) -> Column:
    """Check whether `lang` starts with "nl" or ends with "en". With `exact`, it must equal one of the two."""
    lang = F.col("lang")
    return (
        lang.isin(*LANGUAGES) if exact else lang.startswith("nl") | lang.endswith("en")
    )


def with_local_time(posts: DataFrame) -> DataFrame:
    """Filter to posts with a UTC offset and add the author's local timestamp, hour, minute, second and time bucket."""
    local_millis = epoch_millis() + F.col("utc_offset").cast("long") * 1000
    return (
        posts.filter(F.col("utc_offset").isNotNull())
        .withColumn("ts", millis_to_timestamp_ntz(local_millis))
        .select(
            "*",
            F.hour("ts").alias("hour"),
            F.minute("ts").alias("minute"),
            F.second("ts").alias("second"),
        )
        .withColumn("time_bucket", bucket_label(F.col("hour")))
    )


def with_bucket_flags(posts: DataFrame) -> DataFrame:
    """Add a boolean column per time bucket. All four are null when `hour` is null."""
    return posts.withColumns(bucket_flags(bucket_bit(F.col("hour"))))


def eligible_posts(posts: DataFrame, exact_languages: bool = False) -> DataFrame:
    """Filter to posts in a study language with a user id and UTC offset, and add local time columns."""
    return with_local_time(
        posts.filter(has_study_language(exact_languages) & F.col("user_id").isNotNull())
    )


def bucket_coverage_mask() -> Column:
    """Aggregate `hour` into a bitmask of the time buckets present in the group."""
    return F.coalesce(F.bit_or(bucket_bit(F.col("hour"))), F.lit(0))


def window_coverage(eligible_df: DataFrame) -> DataFrame:
    """Compute the post count and time bucket coverage per archive day and user."""
    coverage = eligible_df.groupBy(*USER_DAY_KEY).agg(
        F.count("*").alias("num_posts"), bucket_coverage_mask().alias("bits")
    )
    return coverage.withColumns(
        {**bucket_flags(F.col("bits")), "time_window_count": F.bit_count("bits")}
    ).drop("bits")


def active_users(eligible_df: DataFrame, min_buckets: int) -> Lookup:
    """Build a lookup of `time_window_count` by archive day and user, filtered to counts of at least `min_buckets`."""
    coverage = eligible_df.groupBy(*USER_DAY_KEY).agg(
        F.bit_count(bucket_coverage_mask()).alias("time_window_count"),
        F.count("*").alias("num_posts"),
    )
    return Lookup(
        coverage,
        USER_DAY_KEY,
        "num_posts",
        where=F.col("time_window_count") >= min_buckets,
    )


def active_posts(posts: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Return eligible posts whose author posted in at least `rules.min_buckets` time buckets that archive day."""
    eligible_df = eligible_posts(posts, rules.exact_languages)
    added_columns = (
        "ts",
        "hour",
        "minute",
        "second",
        "time_window_count",
        "time_bucket",
    )
    return (
        active_users(eligible_df, rules.min_buckets)
        .join(eligible_df)
        .select("day", *posts.drop("day").columns, *added_columns)
    )
