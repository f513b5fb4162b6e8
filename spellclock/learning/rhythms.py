"""Clustering of users by their hourly posting activity in local time."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.functions.clock import HOURS_PER_DAY
from spellclock.functions.shares import histogram
from spellclock.learning.training import ConvergenceError, repartition_deterministically
from spellclock.operators.activity import with_local_time
from spellclock.sources.workspace import materialize_with_metrics, run_concurrently

MAX_ITERATIONS = 5000


def cluster_rhythms(
    posts: DataFrame, num_clusters: int = 4, min_posts: int = 20, num_runs: int = 3
) -> DataFrame:
    """Cluster users with at least `min_posts` timestamped posts by their post distribution over the 24 local hours.

    Keeps the lowest-cost model of `num_runs` k-means runs. Uses fewer clusters only if there are fewer distinct profiles.
    """
    users, metrics = materialize_with_metrics(
        _profiles(posts, min_posts), count=F.count("*")
    )
    num_clusters = users.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return _with_centroid_distance(users.withColumn("cluster", F.lit(0)))
    features_df = repartition_deterministically(
        users.withColumn("features", array_to_vector("profile")),
        metrics["count"],
        "user_id",
    )
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="cluster"
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        posts.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    if any(model.summary.numIter >= MAX_ITERATIONS for model in models):
        raise ConvergenceError(
            f"k-means has not settled after {MAX_ITERATIONS} iterations"
        )
    return _with_centroid_distance(
        min(models, key=lambda model: model.summary.trainingCost).transform(features_df)
    )


def _profiles(posts: DataFrame, min_posts: int) -> DataFrame:
    hourly_counts = (
        with_local_time(posts)
        .dropna(subset=["user_id", "hour"])
        .groupBy("user_id", "hour")
        .count()
    )
    users = hourly_counts.groupBy("user_id").agg(
        F.sum("count").alias("num_posts"),
        histogram("hour", "count", HOURS_PER_DAY).alias("by_hour"),
    )
    return users.filter(F.col("num_posts") >= min_posts).selectExpr(
        "user_id",
        "num_posts",
        "int(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour",
        "transform(by_hour, posts -> posts / num_posts) AS profile",
    )


def _with_centroid_distance(users: DataFrame) -> DataFrame:
    """Add each user's Euclidean distance from their cluster centroid. Only one row per cluster is broadcast."""
    centroid = F.array(
        *(F.expr(f"avg(profile[{hour}])") for hour in range(HOURS_PER_DAY))
    )
    centroids = users.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return users.join(F.broadcast(centroids), "cluster").select(
        "user_id", "num_posts", "peak_hour", "cluster", distance.alias("distance")
    )
