"""Descriptive statistics for the mistake ratio by time of day, time awake and other dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spellclock.functions.clock import MILLIS_PER_HOUR, epoch_millis
from spellclock.operators.lookup import Lookup
from spellclock.operators.sessions import posting_spans, time_slot, with_session_start
from spellclock.rules import DECIMALS

MINUTES_PER_DAY = 1440
BOX_PLOT_PERCENTS = (10, 25, 50, 75, 90, 99)


def hourly_curve(scored: DataFrame) -> DataFrame:
    """Compute the post-level mean ratio and the user-level mean with its standard error, by language and local hour."""
    user_totals = (
        scored.dropna(subset="hour")
        .groupBy("lang", "hour", "user_id")
        .agg(F.count("*").alias("posts"), F.sum("mistake_ratio").alias("total"))
    )
    user_mean = F.col("total") / F.col("posts")
    return user_totals.groupBy("lang", "hour").agg(
        F.sum("posts").alias("num_posts"),
        F.count("*").alias("num_users"),
        (F.sum("total") / F.sum("posts")).alias("post_mean"),
        F.avg(user_mean).alias("user_mean"),
        F.round(F.stddev_samp(user_mean) / F.sqrt(F.count("*")), DECIMALS).alias(
            "std_error"
        ),
    )


def rolling_curve(scored: DataFrame, radius: int = 30) -> DataFrame:
    """Compute a centered moving average of the mistake ratio for each minute of the local day.

    The window extends `radius` minutes to either side and wraps around midnight.
    """
    minute_of_day = (60 * F.col("hour") + F.col("minute")).alias("source")
    totals = (
        scored.dropna(subset="hour")
        .groupBy(minute_of_day)
        .agg(F.count("*").alias("posts"), F.sum("mistake_ratio").alias("total"))
    )
    time_spine = scored.sparkSession.range(MINUTES_PER_DAY, numPartitions=1).select(
        F.col("id").cast("int").alias("source"),
        F.lit(0).alias("posts"),
        F.lit(0.0).alias("total"),
    )
    exploded = totals.unionByName(time_spine).withColumn(
        "offset", F.explode(F.sequence(F.lit(-radius), F.lit(radius)))
    )
    return exploded.groupBy(
        F.pmod(F.col("source") + F.col("offset"), MINUTES_PER_DAY).alias(
            "minute_of_day"
        )
    ).agg(
        F.sum(F.when(F.col("offset") == 0, F.col("posts"))).alias("num_posts"),
        F.sum("posts").alias("nearby_posts"),
        F.try_divide(F.sum("total"), F.sum("posts")).alias("smoothed_ratio"),
    )


def time_awake_curve(
    scored: DataFrame, posts: DataFrame, session_gap_hours: int = 5, max_hours: int = 18
) -> DataFrame:
    """Compute the mean mistake ratio by hours since the start of the user's session, capped at `max_hours`.

    Sessions are derived from all `posts`. A gap of at least `session_gap_hours` starts a new session.
    """
    max_gap_ms = session_gap_hours * MILLIS_PER_HOUR - 1
    spans = with_session_start(posting_spans(posts, max_gap_ms), max_gap_ms)
    session_starts = Lookup(
        spans.select("user_id", "slot", "start_ms", "num_posts"),
        ("user_id", "slot"),
        "num_posts",
    )
    slotted = scored.withColumn("millis", epoch_millis()).withColumn(
        "slot", time_slot(F.col("millis"), max_gap_ms)
    )
    hours = F.floor((F.col("millis") - F.col("start_ms")) / MILLIS_PER_HOUR)
    return (
        session_starts.join(slotted)
        .groupBy(F.least(hours, F.lit(max_hours)).cast("int").alias("hours_awake"))
        .agg(
            F.count("*").alias("num_posts"),
            F.count_distinct("user_id").alias("num_users"),
            F.avg("mistake_ratio").alias("avg_mistake_ratio"),
        )
    )


def score_cube(scored: DataFrame) -> DataFrame:
    """Build a cube of scores by day, language, time bucket and account type, with subtotals labelled `all`.

    Posts are pre-aggregated per user because the cube expands each input row into 16 grouping sets.
    """
    dimensions = ["day", "lang", "time_bucket", "account"]
    account_type = (
        F.when(F.col("verified"), "verified")
        .when(~F.col("verified"), "unverified")
        .otherwise("unknown")
    )
    user_totals = (
        scored.withColumn("account", account_type)
        .groupBy(*dimensions, "user_id")
        .agg(
            F.count("*").alias("posts"),
            *(
                F.sum(name).alias(name)
                for name in ("num_words", "num_mistakes", "mistake_ratio")
            ),
        )
    )
    cube = user_totals.cube(*dimensions).agg(
        F.sum("posts").alias("num_posts"),
        F.count_distinct("user_id").alias("num_users"),
        F.sum("num_words").alias("total_words"),
        F.sum("num_mistakes").alias("total_mistakes"),
        (F.sum("mistake_ratio") / F.sum("posts")).alias("avg_mistake_ratio"),
    )
    return cube.fillna("all", dimensions)


def ratio_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = BOX_PLOT_PERCENTS
) -> DataFrame:
    """Compute approximate mistake ratio percentiles per language and time bucket, with a 0.01% rank error."""
    quantiles = F.percentile_approx(
        "mistake_ratio", [p / 100 for p in percentiles], accuracy=10_000
    )
    aggregated = scored.groupBy("lang", "time_bucket").agg(
        F.count("*").alias("num_posts"), quantiles.alias("ratio")
    )
    labelled = aggregated.withColumn("percent", F.lit(list(percentiles)))
    exploded = labelled.select(
        "lang", "time_bucket", "num_posts", F.inline(F.arrays_zip("percent", "ratio"))
    )
    return exploded.select("lang", "time_bucket", "percent", "num_posts", "ratio")


def standardise_by_length(tokens: DataFrame) -> DataFrame:
    """Compute observed over expected mistakes per time bucket, standardised by checked words' language and length."""
    strata = tokens.groupBy(
        "time_bucket", "lang", F.length("word").alias("length")
    ).agg(F.count("*").alias("words"), F.count_if("is_mistake").alias("mistakes"))
    stratum_window = Window.partitionBy("lang", "length")
    base_rate = F.sum("mistakes").over(stratum_window) / F.sum("words").over(
        stratum_window
    )
    totals = (
        strata.withColumn("expected", F.col("words") * base_rate)
        .groupBy("time_bucket")
        .agg(
            F.sum("words").alias("num_words"),
            F.sum("mistakes").alias("num_mistakes"),
            F.sum("expected").alias("expected_mistakes"),
        )
    )
    return totals.withColumn(
        "adjusted_ratio", F.try_divide("num_mistakes", "expected_mistakes")
    )


def deletion_shares(scored: DataFrame, notices: DataFrame) -> DataFrame:
    """Compute the deletion rate per time bucket for posts with and without mistakes."""
    join_keys = ["tweet_id", "user_id"]
    posts = scored.groupBy(*join_keys, "time_bucket").agg(
        (F.max("num_mistakes") > 0).alias("has_mistake")
    )
    deleted = notices.select(
        F.col("post_id").alias("tweet_id"), "user_id", F.lit(True).alias("is_deleted")
    ).distinct()
    totals = (
        posts.join(deleted, join_keys, "left")
        .groupBy("time_bucket", "has_mistake")
        .agg(
            F.count("*").alias("num_posts"), F.count("is_deleted").alias("num_deleted")
        )
    )
    return totals.withColumn("deleted_share", F.col("num_deleted") / F.col("num_posts"))
