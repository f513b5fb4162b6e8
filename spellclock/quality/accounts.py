"""Detection of automated accounts, which easily pass the activity filter and are unaffected by fatigue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.functions.clock import HOURS_PER_DAY, MILLIS_PER_HOUR, epoch_millis
from spellclock.functions.text import digest


def flag_automated_accounts(
    posts: DataFrame, min_posts: int = 20, min_active_hours: int = 20
) -> DataFrame:
    """Flag automated accounts among users with at least `min_posts` distinct posts.

    An account is flagged if its distinct text count is at most half its post count, or if it posted in at least
    `min_active_hours` distinct hours of one UTC date.
    """
    valid_posts = posts.dropna(subset=["user_id", "text"]).filter(
        epoch_millis().isNotNull()
    )
    distinct_posts = valid_posts.select(
        "user_id", "id", digest("text").alias("text"), "timestamp_ms"
    ).distinct()

    text_counts = (
        distinct_posts.groupBy("user_id")
        .agg(
            F.count("*").alias("num_posts"),
            F.count_distinct("text").alias("distinct_texts"),
        )
        .filter(F.col("num_posts") >= min_posts)
    )
    epoch_hour = F.floor(epoch_millis() / MILLIS_PER_HOUR)
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), (epoch_hour % HOURS_PER_DAY).cast("int")
    )
    max_daily_hours = (
        distinct_posts.groupBy(
            "user_id", F.floor(epoch_hour / HOURS_PER_DAY).alias("date")
        )
        .agg(F.bit_count(F.bit_or(hour_bit)).alias("hours"))
        .groupBy("user_id")
        .agg(F.max("hours").alias("max_daily_hours"))
    )
    is_automated = (2 * F.col("distinct_texts") <= F.col("num_posts")) | (
        F.col("max_daily_hours") >= min_active_hours
    )
    return text_counts.join(max_daily_hours, "user_id").withColumn(
        "is_automated", is_automated
    )
