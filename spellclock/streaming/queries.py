"""Queries that replay stored tables through the streaming jobs. Each takes a session and an input directory.

The tables are replayed in full, in `received_at` order, as several deliveries. For each delivery the job restarts
from its root directory, processes the available data and stops, as it would under a scheduler. The root is `output`,
or a new directory under the cluster's shared directory. Rerunning with the same root and tables resumes the previous
run without producing duplicates.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.inputs import load_dictionary
from spellclock.sources.archive import (
    HOUR_FOLDER_PATTERN,
    restore_archive,
    stream_archive,
)
from spellclock.sources.day_table import list_days, filter_by_days
from spellclock.sources.files import HadoopFileSystem
from spellclock.sources.schemas import TABLE_SCHEMAS
from spellclock.sources.tables import read_table
from spellclock.sources.workspace import (
    repartition_if_small,
    new_folder_path,
    scratch_folder,
)
from spellclock.streaming.deletions import DeletedPosts
from spellclock.streaming.feed import Feed, received_at_filters
from spellclock.streaming.intake import ActivePosts, ArchiveIngest, DistinctPosts
from spellclock.streaming.job import StreamJob
from spellclock.streaming.live_figures import (
    BucketAverages,
    HourlyMistakes,
    PostingSessions,
)

DEFAULT_DELIVERIES = 2


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Ingest archive files incrementally, loading each line exactly once.

    Returns one row per day of the resulting table, with row, post, user and character counts.
    """
    lines = read_table(spark, data_dir, "archive_lines").filter(
        F.col("path").rlike(rf"\A{HOUR_FOLDER_PATTERN}")
    )
    lines = lines.withColumn("day", F.substring_index("path", "/", 2))
    days = list_days(lines)
    root = output or new_folder_path(spark, "stream")
    archive_dir = f"{root}/archive"
    for i in range(deliveries):
        delivery_days = days[
            len(days) * i // deliveries : len(days) * (i + 1) // deliveries
        ]
        _restore_missing_days(lines, delivery_days, archive_dir)
        ArchiveIngest(spark, root).catch_up(stream_archive(spark, archive_dir))
    return (
        ArchiveIngest(spark, root)
        .read()
        .groupBy("day")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count("id").alias("post_rows"),
            F.count_distinct("id").alias("distinct_posts"),
            F.count_distinct("user_id").alias("distinct_users"),
            F.sum(F.zeroifnull(F.length("text"))).alias("text_chars"),
        )
    )


def stream_distinct_posts(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate the post stream so that a post's words are not counted twice.

    Returns the earliest received row for each day and ID.
    """
    return _replay(spark, data_dir, DistinctPosts, deliveries, output, "posts")


def stream_active_posts(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Apply the activity filter to the post stream.

    A post is emitted once its author has posted in a second time bucket that day. The final output matches
    `filter_active_posts`.
    """
    return _replay(spark, data_dir, ActivePosts, deliveries, output, "posts")


def stream_deleted_posts(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Detect posts deleted by their authors in time to exclude them from the study.

    Returns one row per post delivery and matching delete notice received within 48 hours of each other.
    """
    return _replay(
        spark, data_dir, DeletedPosts, deliveries, output, "posts", "delete_notices"
    )


def stream_hourly_mistakes(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Compute the post stream's mistake rate for a live chart.

    Returns one row per UTC hour and language. Late posts are assigned to hours by event time.
    """
    job_factory = partial(HourlyMistakes, dictionary=load_dictionary(spark, data_dir))
    return _replay(spark, data_dir, job_factory, deliveries, output, "posts")


def stream_user_bucket_averages(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Update per-user averages incrementally, so the statistical tests need not wait for a daily batch.

    After every micro-batch, the output matches `user_bucket_averages` over all posts so far.
    """
    job_factory = partial(BucketAverages, dictionary=load_dictionary(spark, data_dir))
    return _replay(spark, data_dir, job_factory, deliveries, output, "posts")


def stream_posting_sessions(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    output: str | None = None,
) -> DataFrame:
    """Sessionize posts with a maximum gap of 30 minutes to show when users are online.

    Returns one row per user and session, including open sessions.
    """
    return _replay(spark, data_dir, PostingSessions, deliveries, output, "posts")


def _restore_missing_days(
    lines: DataFrame, day_folders: list[str], archive_dir: str
) -> None:
    """Restore any `day_folders` missing from the archive, publishing each atomically."""
    fs = HadoopFileSystem(lines.sparkSession)
    missing = [
        folder for folder in day_folders if not fs.exists(f"{archive_dir}/{folder}")
    ]
    with scratch_folder(lines.sparkSession) as staging_dir:
        restore_archive(filter_by_days(lines, missing), staging_dir)
        for folder in missing:
            if fs.exists(f"{staging_dir}/{folder}"):
                fs.publish(f"{staging_dir}/{folder}", f"{archive_dir}/{folder}")


def _replay(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[SparkSession, str], StreamJob],
    deliveries: int,
    output: str | None,
    *table_names: str,
) -> DataFrame:
    root = output or new_folder_path(spark, "stream")
    tables = [read_table(spark, data_dir, name) for name in table_names]
    feeds = [
        Feed(spark, f"{root}/feeds/{name}", TABLE_SCHEMAS[name]) for name in table_names
    ]
    for i, interval_filter in enumerate(received_at_filters(tables, deliveries)):
        for table, feed in zip(tables, feeds):
            feed.deliver(
                repartition_if_small(table).filter(interval_filter), f"delivery-{i}"
            )
        job_factory(spark, root).catch_up(*(feed.stream() for feed in feeds))
    return job_factory(spark, root).read()
