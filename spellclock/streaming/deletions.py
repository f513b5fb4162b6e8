"""Match delete notices to posts with a stream-stream join."""

import logging
import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from spellclock.functions.clock import ntz_to_timestamp, seconds_between
from spellclock.sources.files import CommitLog
from spellclock.sources.workspace import get_task_count
from spellclock.streaming.job import StreamJob

_log = logging.getLogger(__name__)
_progress_lock = threading.Lock()


class DeletedPosts(StreamJob):
    """Joins delete notices to posts received at most `max_hours` before or after them.

    Both streams arrive in `received_at` order, so watermarks let the join evict state that can no longer match.
    The join key is salted to reduce skew: a post's rows are spread over `num_salts` values, and the much smaller
    notice stream is replicated for each value.

    Rows that arrive more than `watermark_delay` late cannot be matched. They are logged as a warning and counted
    in `late_rows`; if there are any, apply that period's notices to the stored scores in a batch job.
    """

    SCHEMA = """
        id BIGINT, user_id BIGINT, post_received_at TIMESTAMP_NTZ, notice_received_at TIMESTAMP_NTZ,
        delay_seconds BIGINT
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_hours: int = 48,
        watermark_delay: str = "1 hour",
        num_salts: int = 8,
    ) -> None:
        super().__init__(spark, root)
        self._max_hours = max_hours
        self._disorder = watermark_delay
        self._salts = num_salts

    def read(self) -> DataFrame:
        """Return the matches found so far."""
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.root}/matches")

    def late_rows(self) -> dict[int, int]:
        """Return the number of rows dropped by the watermark per batch ID, omitting batches with none."""
        return {
            int(batch_id): count
            for batch_id, count in self._late_journal().state.items()
        }

    def start(
        self, *streams: DataFrame, interval: str = "10 minutes"
    ) -> StreamingQuery:
        """Start a query that runs until stopped, reporting late rows after each micro-batch."""
        self.spark.streams.addListener(
            _ProgressListener(self.spark, self.root, self._report_late_rows)
        )
        return super().start(*streams, interval=interval)

    def catch_up(self, *streams: DataFrame) -> StreamingQuery:
        """Process all new data since the last run, report late rows, and return the terminated query."""
        query = super().catch_up(*streams)
        for progress in query.recentProgress:
            self._report_late_rows(progress)
        return query

    def _report_late_rows(self, progress: StreamingQueryProgress) -> None:
        if dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            _log.warning(
                "%d rows of batch %d in %s came too late to be matched",
                dropped,
                progress.batchId,
                self.root,
            )
            with _progress_lock:
                self._late_journal().commit(**{str(progress.batchId): dropped})

    def _late_journal(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/late_rows")

    def _settings(self) -> dict[str, str]:
        # Every state store partition commits files in every micro-batch, even one that only evicts old state.
        return {
            "spark.sql.shuffle.partitions": str(
                max(get_task_count(self.spark), self._salts)
            ),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }

    def _writer(self, posts: DataFrame, notices: DataFrame) -> DataStreamWriter:
        post_ts = F.col("post_received_at")
        notice_ts = F.col("notice_received_at")
        post_salt = F.pmod(F.xxhash64(post_ts), self._salts)
        notice_salt = F.explode(F.lit(list(range(self._salts))))
        salted_posts = self._distinct_receipts(posts, "id", "post").withColumn(
            "post_salt", post_salt
        )
        salted_notices = self._distinct_receipts(
            notices, "post_id", "notice"
        ).withColumn("notice_salt", notice_salt)
        max_gap = F.expr(f"INTERVAL {self._max_hours} HOURS")
        matches = salted_posts.join(
            salted_notices,
            (F.col("post_id") == F.col("notice_id"))
            & (F.col("post_user") == F.col("notice_user"))
            & (F.col("post_salt") == F.col("notice_salt"))
            & F.col("notice_time").between(
                F.col("post_time") - max_gap, F.col("post_time") + max_gap
            ),
        ).select(
            F.col("post_id").alias("id"),
            F.col("post_user").alias("user_id"),
            post_ts,
            notice_ts,
            seconds_between(post_ts, notice_ts).alias("delay_seconds"),
        )
        return (
            matches.writeStream.queryName(self.root)
            .format("parquet")
            .option("path", f"{self.root}/matches")
        )

    def _distinct_receipts(self, df: DataFrame, id_col: str, prefix: str) -> DataFrame:
        events = _deduplicate_within_batches(
            df.select(id_col, "user_id", "received_at").dropna()
        )
        timestamped = events.withColumn("time", ntz_to_timestamp(F.col("received_at")))
        prefixed = timestamped.toDF(
            f"{prefix}_id", f"{prefix}_user", f"{prefix}_received_at", f"{prefix}_time"
        )
        return prefixed.withWatermark(f"{prefix}_time", self._disorder).dropDuplicates()


class _ProgressListener(StreamingQueryListener):
    """Forwards progress from the named query's next run to a callback, and unregisters when that run ends."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        on_progress: Callable[[StreamingQueryProgress], None],
    ) -> None:
        self._spark = spark
        self._name = name
        self._report = on_progress
        self._run = None

    def onQueryStarted(self, event) -> None:
        if event.name == self._name and self._run is None:
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.runId == self._run:
            self._report(event.progress)

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self._spark.streams.removeListener(self)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch. Streaming `dropDuplicates` alone would shuffle all copies of a row to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
