"""Impute missing UTC offsets and detect implausible ones. All local times in the study depend on these offsets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spellclock.functions.clock import epoch_seconds
from spellclock.operators.lookup import Lookup
from spellclock.sources.workspace import materialize

AS_OF_KEY = ("user_id", "received_at")

# The range of real-world UTC offsets and the daylight saving time (DST) shift, both in seconds.
VALID_OFFSET_RANGE = (-12 * 3600, 14 * 3600)
DST_SHIFT_SECONDS = 3600


def impute_offsets(posts: DataFrame) -> DataFrame:
    """Impute an offset for each row that has a user but no offset.

    Uses the user's latest earlier offset, falling back to their first later one. The as-of join runs in two levels
    to avoid skew from high-volume users: offsets are forward-filled within each minute over distinct receipt times,
    and across minutes over one row per minute.
    """
    user_posts = posts.filter(F.col("user_id").isNotNull())
    receipt_offsets = (
        user_posts.groupBy(*AS_OF_KEY)
        .agg(
            F.min("utc_offset").alias("stated"),
            F.count_if(F.col("utc_offset").isNull()).alias("borrowers"),
        )
        .withColumn("minute", F.floor(epoch_seconds(F.col("received_at")) / 60))
    )

    reported_at = F.when(F.col("stated").isNotNull(), F.col("received_at"))
    minute_offsets = receipt_offsets.groupBy("user_id", "minute").agg(
        F.min_by("stated", reported_at).alias("opening"),
        F.max_by("stated", reported_at).alias("closing"),
    )
    user_window = Window.partitionBy("user_id").orderBy("minute")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fallback_offsets = minute_offsets.select(
        "user_id",
        "minute",
        F.last("closing", ignorenulls=True).over(preceding_window).alias("carried"),
        F.first("opening", ignorenulls=True)
        .over(unbounded_window)
        .alias("first_stated"),
    )

    minute_window = Window.partitionBy("user_id", "minute").orderBy("received_at")
    ffill = F.coalesce("recent", "carried")
    bfill = F.col("first_stated")
    origin = (
        F.when(ffill.isNotNull(), "earlier")
        .when(bfill.isNotNull(), "later")
        .otherwise("none")
    )
    imputed = (
        receipt_offsets.withColumn(
            "recent", F.last("stated", ignorenulls=True).over(minute_window)
        )
        .filter(F.col("borrowers") > 0)
        .join(fallback_offsets, ["user_id", "minute"])
        .select(
            *AS_OF_KEY,
            "borrowers",
            F.coalesce(ffill, bfill).alias("filled_offset"),
            origin.alias("origin")
        )
    )
    missing_df = user_posts.filter(F.col("utc_offset").isNull())
    return (
        Lookup(imputed, AS_OF_KEY, "borrowers")
        .join(missing_df)
        .select("id", *AS_OF_KEY, "filled_offset", "origin")
    )


def find_suspect_offsets(posts: DataFrame) -> DataFrame:
    """Find offsets per time zone that are out of range or more than the DST shift away from the zone's usual offset.

    A zone's `usual_offset` is the valid offset reported by the most users. Ties go to the smallest offset.
    """
    offset = F.col("utc_offset")
    is_valid = offset.between(*VALID_OFFSET_RANGE)
    offset_counts = materialize(
        posts.filter(offset.isNotNull())
        .groupBy("time_zone", "utc_offset")
        .agg(
            F.count("*").alias("num_posts"),
            F.count_distinct("user_id").alias("num_users"),
        )
    )
    modal_offset = F.min(
        F.when(is_valid, F.struct((-F.col("num_users")).alias("rarity"), offset))
    )["utc_offset"]
    zones = offset_counts.groupBy("time_zone").agg(
        modal_offset.alias("usual_offset"), F.count("*").alias("offsets")
    )
    is_outlier = F.abs(offset.cast("long") - F.col("usual_offset")) > DST_SHIFT_SECONDS
    problem = F.when(~is_valid, "impossible").when(is_outlier, "unlike_zone")
    flagged_df = (
        Lookup(zones, ["time_zone"], "offsets")
        .join(offset_counts, "left")
        .withColumn("problem", problem)
    )
    return flagged_df.dropna(subset="problem")
