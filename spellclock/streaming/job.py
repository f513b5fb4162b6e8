"""Base classes for checkpointed streaming jobs, and an idempotent micro-batch sink."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spellclock.session import session_settings
from spellclock.sources.files import HadoopFileSystem, partition_folder
from spellclock.sources.tables import column_names, create_empty_df


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start(
        self, *streams: DataFrame, interval: str = "10 minutes"
    ) -> StreamingQuery:
        """Start a query that triggers every `interval` until stopped."""
        return self._start(self._writer(*streams).trigger(processingTime=interval))

    def catch_up(self, *streams: DataFrame) -> StreamingQuery:
        """Process all new data since the last run and return the terminated query."""
        query = self._start(self._writer(*streams).trigger(availableNow=True))
        query.awaitTermination()
        return query

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query and configure its sink."""

    def _settings(self) -> dict[str, str]:
        """Return session config overrides for this query only. A query copies the session config when it starts."""
        return {}

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        with session_settings(self.spark, self._settings()):
            return writer.option(
                "checkpointLocation", f"{self.root}/checkpoint"
            ).start()


class TableJob(StreamJob):
    """A job that keeps its state in tables instead of the state store.

    This suits results that must include arbitrarily late data: no watermark could ever evict their state, whereas
    old table partitions cost nothing until a late row updates them.
    """

    @abstractmethod
    def process(self, posts: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, since the last batch may be replayed after a restart."""

    def _writer(self, posts: DataFrame) -> DataStreamWriter:
        return posts.writeStream.foreachBatch(self.process)


class BatchLog:
    """An append log partitioned by day and batch ID. A replayed batch overwrites its own partitions."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema
        self._columns = column_names(schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch."""
        writer = (
            df.select(*self._columns, F.lit(batch_id).alias("batch"))
            .hint("rebalance", "day")
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._root, "overwrite", ["day", "batch"]
        )

    def read(
        self, days: Iterable[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the log, optionally filtered to `days` and to batch IDs lower than `before`."""
        paths = (
            [self._root]
            if days is None
            else [partition_folder(self._root, "day", day) for day in days]
        )
        existing_paths = list(filter(HadoopFileSystem(self._spark).exists, paths))
        if not existing_paths:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(f"{self._schema}, batch BIGINT").option(
            "basePath", self._root
        )
        df = reader.parquet(*existing_paths)
        return (df if before is None else df.filter(F.col("batch") < before)).select(
            *self._columns
        )
