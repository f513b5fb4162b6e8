"""Parquet result tables partitioned by archive day."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.sources.files import HadoopFileSystem, partition_folder
from spellclock.sources.tables import column_names, create_empty_df


def list_days(df: DataFrame) -> list[str]:
    """Return the distinct archive days in ascending order."""
    return sorted(row.day for row in df.select("day").distinct().collect())


def filter_by_days(df: DataFrame, days: Iterable[str]) -> DataFrame:
    """Filter rows to the given archive days."""
    return df.filter(F.col("day").isin(list(days)))


def count_rows_per_day(*dfs: DataFrame) -> list[tuple]:
    """Return `(day, count, ...)` tuples sorted by archive day, with one row count per DataFrame."""
    tagged_dfs = (
        df.select("day", F.lit(index).alias("source")) for index, df in enumerate(dfs)
    )
    counts = [F.count_if(F.col("source") == index) for index in range(len(dfs))]
    return sorted(
        map(
            tuple,
            reduce(DataFrame.union, tagged_dfs).groupBy("day").agg(*counts).collect(),
        )
    )


class DayTable:
    """A Parquet table whose day partitions are overwritten independently.

    Each task writes one file per day it holds. Set `narrow` to rebalance by day before writing, which is a cheap
    shuffle for narrow rows and reduces the number of output files.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, narrow: bool = False
    ) -> None:
        self.root = root
        self._narrow = narrow
        self._spark = spark
        self._schema = schema
        self._columns = column_names(schema)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given days."""
        if not HadoopFileSystem(self._spark).exists(self.root):
            return create_empty_df(self._spark, self._schema)
        df = (
            self._spark.read.schema(self._schema)
            .parquet(self.root)
            .select(*self._columns)
        )
        return df if days is None else filter_by_days(df, days)

    def replace(self, df: DataFrame, days: Iterable[str] = ()) -> None:
        """Overwrite the day partitions in `df` and truncate any of `days` missing from it. Other days are unchanged."""
        fs = HadoopFileSystem(self._spark)
        partition_paths = [partition_folder(self.root, "day", day) for day in days]
        old_files = {path: fs.any_match(f"{path}/part-*") for path in partition_paths}
        df = (
            df.select(*self._columns).hint("rebalance", "day")
            if self._narrow
            else df.select(*self._columns)
        )
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.root, "overwrite", partitionBy="day")
        # Dynamic overwrite only replaces partitions that receive rows, so one that still has an old file received none.
        for path, old_file in old_files.items():
            if old_file and fs.exists(old_file):
                create_empty_df(self._spark, self._schema).drop("day").write.parquet(
                    path, "overwrite"
                )
