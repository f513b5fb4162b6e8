"""Streaming jobs that ingest, deduplicate and filter posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spellclock.functions.clock import bucket_bit
from spellclock.operators.activity import USER_DAY_KEY, eligible_posts
from spellclock.operators.lookup import build_key_lookup
from spellclock.operators.scoring import POST_KEY
from spellclock.rules import DEFAULT_RULES, StudyRules
from spellclock.sources.day_table import DayTable
from spellclock.sources.merged_table import PendingTable
from spellclock.sources.schemas import ARCHIVE_POSTS_SCHEMA
from spellclock.sources.workspace import materialize_with_metrics
from spellclock.streaming.coverage import Coverage
from spellclock.streaming.job import BatchLog, StreamJob, TableJob


class ArchiveIngest(StreamJob):
    """Appends `stream_archive` rows to a Parquet table partitioned by day. Spark's file sink is exactly-once."""

    def read(self) -> DataFrame:
        """Return the flattened posts ingested so far."""
        return DayTable(self.spark, f"{self.root}/posts", ARCHIVE_POSTS_SCHEMA).read()

    def _writer(self, posts: DataFrame) -> DataStreamWriter:
        return (
            posts.writeStream.format("parquet")
            .partitionBy("day")
            .option("path", f"{self.root}/posts")
        )


class DistinctPosts(TableJob):
    """Deduplicates posts by day and ID, keeping the earliest row. The stream must arrive in `received_at` order.

    `dropDuplicates` would keep an arbitrary row of a batch. Instead, each batch is reduced to its earliest rows
    and anti-joined against the stored keys for the same days, which are first filtered to the keys in the batch.
    """

    SCHEMA = (
        "day STRING, id BIGINT, received_at TIMESTAMP_NTZ, user_id BIGINT, text STRING"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._passed = BatchLog(spark, f"{root}/posts", self.SCHEMA)

    def read(self) -> DataFrame:
        """Return the deduplicated posts written so far."""
        return self._passed.read()

    def process(self, posts: DataFrame, batch_id: int) -> None:
        """Append the posts whose day and ID did not appear in an earlier batch."""
        earliest = F.min(F.struct("received_at", "user_id", "text")).alias("earliest")
        deduped = (
            posts.filter(F.col("id").isNotNull())
            .groupBy(*POST_KEY)
            .agg(earliest)
            .select(*POST_KEY, "earliest.*")
        )
        deduped, metrics = materialize_with_metrics(
            deduped, days=F.collect_set("day"), least=F.min("id"), greatest=F.max("id")
        )
        stored_keys = self._passed.read(metrics["days"], before=batch_id).select(
            *POST_KEY
        )
        keys_in_range = stored_keys.filter(
            F.col("id").between(F.lit(metrics["least"]), F.lit(metrics["greatest"]))
        )
        duplicate_keys = build_key_lookup(deduped, POST_KEY).join(
            keys_in_range, "left_semi"
        )
        self._passed.append(
            build_key_lookup(duplicate_keys, POST_KEY).join(deduped, "left_anti"),
            batch_id,
        )


class ActivePosts(TableJob):
    """Streaming activity filter that buffers a user's posts until they cover enough time buckets of the day.

    Pending rows are stored in a table, so there is no per-user limit. They are emitted in the batch in which the
    user became active according to the coverage table, and are removed at the next compaction of their day partition.
    """

    SCHEMA = (
        "day STRING, id BIGINT, user_id BIGINT, ts TIMESTAMP_NTZ, time_bucket STRING"
    )

    def __init__(
        self, spark: SparkSession, root: str, rules: StudyRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, root)
        self._rules = rules
        self._coverage = Coverage(spark, f"{root}/coverage", rules.min_buckets)
        self._held = PendingTable(spark, f"{root}/held", self.SCHEMA, F.col("day"))
        self._released = BatchLog(spark, f"{root}/released", self.SCHEMA)

    def read(self) -> DataFrame:
        """Return the rows emitted so far."""
        return self._released.read()

    def process(self, posts: DataFrame, batch_id: int) -> None:
        """Emit new rows of active users and pending rows of newly active users, and buffer the rest."""
        # Pending rows are committed last. After that the batch is complete and the rows it emitted may be compacted away.
        if self._held.has(batch_id):
            return
        eligible = eligible_posts(posts, self._rules.exact_languages)
        with_coverage = eligible.withColumns(
            {"buckets": bucket_bit(F.col("hour")), "num_posts": F.lit(1)}
        )
        new_posts, metrics = materialize_with_metrics(
            with_coverage.select(
                *USER_DAY_KEY, "id", "ts", "time_bucket", "buckets", "num_posts"
            ),
            days=F.collect_set("day"),
        )
        days = metrics["days"]
        self._coverage.add(new_posts, days, batch_id)

        active_users = self._coverage.active_among(new_posts, days)
        released = active_users.join(self._held.read(days)).filter(
            F.col("active_since") == batch_id
        )
        self._released.append(
            active_users.join(new_posts.drop("buckets", "num_posts")).unionByName(
                released
            ),
            batch_id,
        )
        self._held.add(
            batch_id,
            active_users.join(new_posts, "left_anti"),
            days,
            self._of_inactive_users,
        )

    def _of_inactive_users(self, pending: DataFrame, days: list[str]) -> DataFrame:
        return self._coverage.active_among(pending, days).join(pending, "left_anti")
