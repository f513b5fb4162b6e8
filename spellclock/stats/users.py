"""Per-user spelling profiles and hourly mistake ratios adjusted for user fixed effects."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.functions.clock import BUCKETS, HOURS_PER_DAY
from spellclock.operators.lookup import Lookup
from spellclock.operators.ranks import value_positions
from spellclock.rules import DECIMALS
from spellclock.sources.tables import create_literal_df
from spellclock.sources.workspace import materialize_with_metrics


def spelling_profiles(scored: DataFrame) -> DataFrame:
    """Compute each user's mean mistake ratio, the share of users with a lower ratio, and their worst time bucket."""

    def avg_ratio_if(condition: Column) -> Column:
        return F.round(F.avg(F.when(condition, F.col("mistake_ratio"))), DECIMALS)

    user_stats, metrics = materialize_with_metrics(
        scored.groupBy("user_id").agg(
            F.count("*").alias("num_posts"),
            F.count_distinct("day").alias("num_days"),
            avg_ratio_if(F.lit(True)).alias("avg_mistake_ratio"),
            F.array(
                *(avg_ratio_if(F.col("time_bucket") == name) for name in BUCKETS)
            ).alias("by_bucket"),
        ),
        num_users=F.count("*"),
    )
    percentile_ranks = value_positions(user_stats, [], "avg_mistake_ratio").select(
        F.col("value").alias("avg_mistake_ratio"),
        (F.col("below") / metrics["num_users"]).alias("share_better"),
        "size",
    )
    worst_ratio = F.array_max("by_bucket")
    worst_position = F.array_position("by_bucket", worst_ratio).cast("int")
    return (
        Lookup(percentile_ranks, ["avg_mistake_ratio"], "size")
        .join(user_stats)
        .select(
            "user_id",
            "num_posts",
            "num_days",
            "avg_mistake_ratio",
            "share_better",
            F.element_at(F.lit(list(BUCKETS)), worst_position).alias("worst_bucket"),
            worst_ratio.alias("worst_ratio"),
        )
    )


def hour_effects(scored: DataFrame) -> DataFrame:
    """Estimate each local hour's adjusted mistake ratio by least squares with user and hour fixed effects.

    Each user effect equals that user's mean residual, so it can be eliminated from the normal equations. Spark
    aggregates the remaining 24x24 system over users, and it is solved exactly on the driver.
    """
    user_hours = (
        scored.dropna(subset="hour")
        .groupBy("user_id", "hour")
        .agg(F.count("*").alias("posts"), F.sum("mistake_ratio").alias("total"))
    )
    user_stats = user_hours.groupBy("user_id").agg(
        F.sum("posts").alias("all_posts"),
        F.collect_list(F.struct("hour", "posts", "total")).alias("cells"),
    )
    hour_weight = F.col("own.posts") / F.col("all_posts")
    hour_pair_sums = (
        user_stats.withColumn("own", F.explode("cells"))
        .withColumn("other", F.explode("cells"))
        .groupBy(
            F.col("own.hour").alias("hour"), F.col("other.hour").alias("other_hour")
        )
        .agg(
            F.sum("own.posts").alias("posts"),
            F.sum("own.total").alias("total"),
            F.sum(hour_weight * F.col("other.posts")).alias("overlap"),
            F.sum(hour_weight * F.col("other.total")).alias("explained"),
        )
    )

    counts, totals, explained = np.zeros((3, HOURS_PER_DAY))
    overlap = np.zeros((HOURS_PER_DAY, HOURS_PER_DAY))
    for row in hour_pair_sums.collect():
        overlap[row.hour, row.other_hour] = row.overlap
        explained[row.hour] += row.explained
        if row.hour == row.other_hour:
            counts[row.hour], totals[row.hour] = row.posts, row.total

    hours = np.flatnonzero(counts)
    counts, totals = counts[hours], totals[hours]
    adjusted_ratios = _solve_hour_effects(
        counts, totals, explained[hours], overlap[np.ix_(hours, hours)]
    )
    rows = zip(
        hours.tolist(),
        counts.tolist(),
        (totals / counts).tolist(),
        adjusted_ratios.tolist(),
    )
    schema = "hour INT, num_posts BIGINT, raw_ratio DOUBLE, adjusted_ratio DOUBLE"
    return create_literal_df(scored.sparkSession, rows, schema)


def _solve_hour_effects(
    counts: np.ndarray, totals: np.ndarray, explained: np.ndarray, overlap: np.ndarray
) -> np.ndarray:
    """Solve the normal equations for the adjusted hourly ratios.

    Hours that share users form connected components. Effects are only identified up to a constant per component,
    so each component is constrained to preserve its mean ratio.
    """
    same_component = np.linalg.matrix_power(overlap > 0, HOURS_PER_DAY)
    component_counts = same_component @ counts
    mean_constraint = same_component * np.outer(counts / component_counts, counts)
    deviations = np.linalg.solve(
        np.diag(counts) - overlap + mean_constraint, totals - explained
    )
    return deviations + same_component @ totals / component_counts
