"""Sessionization of post timestamps that scales to any number of posts per user.

Timestamps are pre-aggregated into spans: the first and last timestamp within a fixed time slot too short to contain
a session gap. A user has at most one span per slot, so the window that merges spans is bounded by the time range
rather than the number of posts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellclock.functions.clock import epoch_millis


def time_slot(millis: Column, max_gap_ms: int) -> Column:
    """Return a timestamp's slot index. Timestamps in the same slot are at most `max_gap_ms` apart."""
    return F.floor(millis / max_gap_ms)


def posting_spans(posts: DataFrame, max_gap_ms: int) -> DataFrame:
    """Compute `first_ms`, `last_ms` and `num_posts` per user and `slot`, over rows with a user and valid timestamp."""
    timestamps_df = posts.select("user_id", epoch_millis().alias("millis")).dropna()
    return timestamps_df.groupBy(
        "user_id", time_slot(F.col("millis"), max_gap_ms).alias("slot")
    ).agg(
        F.min("millis").alias("first_ms"),
        F.max("millis").alias("last_ms"),
        F.count("*").alias("num_posts"),
    )


def with_session_start(
    spans: DataFrame, max_gap_ms: int, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Add each span's session start, `start_ms`. A gap above `max_gap_ms` starts a new session; spans may overlap."""
    window = Window.partitionBy(*keys).orderBy("first_ms", "last_ms")
    prev_max_end = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.when(
        prev_max_end.isNull() | (F.col("first_ms") - prev_max_end > max_gap_ms),
        F.col("first_ms"),
    )
    return spans.withColumn("start_ms", session_start).withColumn(
        "start_ms", F.max("start_ms").over(window)
    )


def merge_spans(
    spans: DataFrame, max_gap_ms: int, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Merge spans into one row per session."""
    sessions = with_session_start(spans, max_gap_ms, keys).groupBy(
        *keys, F.col("start_ms").alias("first_ms")
    )
    return sessions.agg(
        F.max("last_ms").alias("last_ms"), F.sum("num_posts").alias("num_posts")
    )
