"""Track which users have posted in enough time buckets per day to count as active, and since which micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.operators.activity import USER_DAY_KEY
from spellclock.operators.lookup import Lookup, build_key_lookup
from spellclock.sources.merged_table import DeltaTable


class Coverage:
    """Time bucket coverage state per user-day. Each micro-batch shuffles and writes rows only for its own users."""

    SCHEMA = (
        "day STRING, user_id BIGINT, buckets INT, num_posts BIGINT, active_since BIGINT"
    )

    def __init__(self, spark: SparkSession, table_path: str, min_buckets: int) -> None:
        aggregates = {"buckets": F.bit_or, "num_posts": F.sum, "active_since": F.min}
        self._table = DeltaTable(
            spark, table_path, self.SCHEMA, F.col("day"), USER_DAY_KEY, **aggregates
        )
        self._min_buckets = min_buckets

    def add(self, batch_df: DataFrame, days: list[str], batch_id: int) -> None:
        """Idempotently merge a micro-batch's `buckets` bitmasks and `num_posts` into the state for the given days."""
        if self._table.has(batch_id):
            return
        updates = batch_df.select(*USER_DAY_KEY, "buckets", "num_posts")
        existing = self._deltas_of(updates, days).select(
            *USER_DAY_KEY, "buckets", F.lit(0)
        )
        bucket_mask = F.zeroifnull(F.bit_or("buckets"))
        active_since = F.when(
            F.bit_count(bucket_mask) >= self._min_buckets, batch_id
        ).cast("long")
        deltas = (
            updates.union(existing)
            .groupBy(*USER_DAY_KEY)
            .agg(
                bucket_mask.alias("buckets"),
                F.sum("num_posts").alias("num_posts"),
                active_since.alias("active_since"),
            )
        )
        self._table.add(batch_id, deltas, days)

    def active_among(self, df: DataFrame, days: list[str]) -> Lookup:
        """Return a lookup of the active user-days in `df`, with their `active_since` batch ID."""
        user_days = self._table.combine(self._deltas_of(df, days)).drop("buckets")
        return Lookup(
            user_days,
            USER_DAY_KEY,
            "num_posts",
            where=F.col("active_since").isNotNull(),
        )

    def newly_active(self, df: DataFrame, days: list[str], batch_id: int) -> Lookup:
        """Return a lookup of the user-days in `df` that became active in the given micro-batch."""
        user_days = self._table.combine(self._deltas_of(df, days))
        return Lookup(
            user_days,
            USER_DAY_KEY,
            "num_posts",
            where=F.col("active_since") == batch_id,
        )

    def _deltas_of(self, df: DataFrame, days: list[str]) -> DataFrame:
        return build_key_lookup(df, USER_DAY_KEY).join(
            self._table.deltas(days), "left_semi"
        )
