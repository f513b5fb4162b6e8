"""Permanent removal of deleted posts from the stored scores."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.operators.lookup import Lookup
from spellclock.sources.day_table import DayTable, list_days
from spellclock.sources.files import HadoopFileSystem
from spellclock.sources.schemas import SCORED_POSTS_SCHEMA
from spellclock.sources.workspace import materialize

NOTICE_KEY = ["tweet_id", "user_id"]


class ScoredPosts(DayTable):
    """The scored posts table. Delete notices are kept as tombstones, so every write excludes deleted posts."""

    def __init__(self, spark: SparkSession, root: str, notices_folder: str) -> None:
        super().__init__(spark, root, SCORED_POSTS_SCHEMA)
        self._notices_folder = notices_folder

    def replace(self, df: DataFrame, days: Iterable[str] = ()) -> None:
        """Overwrite day partitions as in `DayTable.replace`, excluding posts that match a stored delete notice."""
        super().replace(
            self._withdrawn(df).join(df, "left_anti") if self._has_notices() else df,
            days,
        )

    def withdraw(self, notices: DataFrame) -> None:
        """Store each notice's `post_id` and `user_id`, then rewrite the days with posts matching any stored notice.

        The notices are written first, so the next call completes an interrupted one.
        """
        notice_keys = (
            notices.select("post_id", "user_id").toDF(*NOTICE_KEY).dropna().distinct()
        )
        new_keys = (
            notice_keys.join(self._notices(), NOTICE_KEY, "left_anti")
            if self._has_notices()
            else notice_keys
        )
        new_keys.write.parquet(self._notices_folder, "append")
        deleted_posts = self._withdrawn(self.read())
        if days := list_days(deleted_posts.table):
            super().replace(deleted_posts.join(self.read(days), "left_anti"), days)

    def _withdrawn(self, df: DataFrame) -> Lookup:
        post_counts = df.groupBy("day", *NOTICE_KEY).agg(F.count("*").alias("copies"))
        flagged_posts = post_counts.join(
            self._notices().withColumn("is_deleted", F.lit(True)), NOTICE_KEY, "left"
        )
        return Lookup(
            flagged_posts,
            ("day", "user_id", "tweet_id"),
            "copies",
            where=F.col("is_deleted"),
        )

    def _has_notices(self) -> bool:
        return HadoopFileSystem(self._spark).exists(self._notices_folder)

    def _notices(self) -> DataFrame:
        return self._spark.read.schema("tweet_id BIGINT, user_id BIGINT").parquet(
            self._notices_folder
        )


def remove_deleted_posts(scored_posts: ScoredPosts, notices: DataFrame) -> DataFrame:
    """Delete the stored rows that match a delete notice on both post id and user id.

    Returns the `kept` and `removed` row counts and the mean mistake ratio of the kept rows, per day and time bucket.
    """
    counts_before = materialize(
        scored_posts.read()
        .groupBy("day", "time_bucket")
        .agg(F.count("*").alias("rows_before"))
    )
    scored_posts.withdraw(notices)
    stats_after = (
        scored_posts.read()
        .groupBy("day", "time_bucket")
        .agg(
            F.count("*").alias("kept"),
            F.avg("mistake_ratio").alias("avg_mistake_ratio"),
        )
    )
    report = counts_before.join(stats_after, ["day", "time_bucket"], "left").fillna(
        0, ["kept"]
    )
    removed_count = F.col("rows_before") - F.col("kept")
    return report.select(
        "day",
        "time_bucket",
        "kept",
        removed_count.alias("removed"),
        "avg_mistake_ratio",
    )
