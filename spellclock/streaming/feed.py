"""Parquet streaming sources and helpers for replaying stored tables through them."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.functions.clock import epoch_seconds
from spellclock.sources.files import HadoopFileSystem


class Feed:
    """A landing directory of Parquet files that serves as a streaming source."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def deliver(self, df: DataFrame, name: str | None = None) -> None:
        """Atomically append rows to the feed. Skip the write if a delivery called `name` already exists."""
        fs = HadoopFileSystem(self._spark)
        write_id = uuid.uuid4().hex
        staging_path = f"{self._folder}/_{write_id}"
        target_path = f"{self._folder}/{name or write_id}"
        if not fs.exists(target_path):
            df.write.parquet(staging_path)
            fs.publish(staging_path, target_path)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future deliveries."""
        return self._spark.readStream.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )


def received_at_filters(
    tables: Sequence[DataFrame], num_intervals: int
) -> list[Column]:
    """Return filters that split the tables into `num_intervals` equal, consecutive `received_at` intervals."""
    received_seconds = epoch_seconds(F.col("received_at"))
    timestamps = reduce(
        DataFrame.union, (table.select("received_at") for table in tables)
    )
    min_seconds, max_seconds = (
        timestamps.agg(F.min(received_seconds), F.max(received_seconds))
        .fillna(0)
        .first()
    )
    interval_index = F.floor(
        (received_seconds - min_seconds)
        * num_intervals
        / (max_seconds - min_seconds + 1)
    )
    return [interval_index == i for i in range(num_intervals)]
