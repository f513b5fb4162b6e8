"""Skew-aware lookup joins for data where a single key may account for a third of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from spellclock.sources.workspace import materialize_with_metrics

BROADCAST_LIMIT_KEY = "spark.spellclock.broadcastLimitBytes"
MAX_DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# Building a broadcast holds several copies in memory, and multiple broadcasts may be live at once.
HEAP_TO_BROADCAST_RATIO = 64

# A key with fewer rows than this cannot cause task skew.
MIN_HOT_KEY_WEIGHT = 100

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8
_BYTES_PER_ELEMENT = 16

# Reserved salts: one shared by both sides of the shuffle join, and one for hot lookup keys that matches no row.
_MEETING_LANE, _EMPTY_LANE = -1, -2


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the per-join broadcast limit in bytes: the configured value, or a default based on JVM heap size."""
    if configured_limit := spark.conf.get(BROADCAST_LIMIT_KEY, None):
        return int(configured_limit)
    heap_bytes = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return min(MAX_DEFAULT_BROADCAST_BYTES, heap_bytes // HEAP_TO_BROADCAST_RATIO)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row in a hash relation."""
    size_exprs = [f"{_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)}L"]
    for field in df.schema:
        data_type = field.dataType
        is_numeric_array = isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        )
        if (
            isinstance(data_type, (StringType, ArrayType, MapType, StructType))
            and not is_numeric_array
        ):
            size_exprs.append(f"coalesce(octet_length(string({field.name})), 0)")
        if isinstance(data_type, ArrayType):
            size_exprs.append(
                f"coalesce(array_size({field.name}), 0) * {_BYTES_PER_ELEMENT}"
            )
    return F.expr(" + ".join(size_exprs))


class Lookup:
    """A lookup table with one row per key, materialized with size metrics for joining to skewed data.

    A table within the broadcast limit is broadcast in full. Otherwise only the hot keys are broadcast, and the rest
    use a shuffle join. Rows with a hot or null key pass through that shuffle salted by their integer columns and
    source partition ID, so they stay distributed and the input is scanned only once. A key is hot if its share of
    the rows exceeds its lookup entry's share of the broadcast limit. The hot keys therefore always fit within the
    limit, and at 128 MB no unsalted key of typical width accounts for more than a millionth of the rows.

    Args:
        table: every key of the rows to be joined, with its value columns and weight.
        keys: the join keys, from lowest to highest cardinality.
        weight: the column holding each key's row count. It is excluded from join output.
        where: a predicate selecting the keys that can match. Filtering here rather than upstream prevents a hot
            key that fails the predicate from being shuffled to a single task.

    Attributes:
        table: the keys that satisfy `where`, with their value columns and weights.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        weight: str,
        where: Column | None = None,
    ) -> None:
        is_found = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
        row_bytes = estimate_row_bytes(table)
        is_frequent = F.col(weight) > MIN_HOT_KEY_WEIGHT
        density = F.when(is_frequent, F.col(weight) / row_bytes).otherwise(0.0)
        self._all_keys, metrics = materialize_with_metrics(
            table.filter(is_found | is_frequent),
            size=F.sum(row_bytes),
            weight=F.sum(weight),
            density=F.max(density),
        )
        self.table = self._all_keys.filter(is_found)
        # A sort-merge join sorts by a prefix of its first key, so put the highest-cardinality key first.
        self._keys = list(reversed(keys))
        self._weight = weight
        self._is_found = is_found
        self._density = density

        broadcast_limit = get_broadcast_limit(table.sparkSession)
        self._fits = (metrics["size"] or 0) <= broadcast_limit
        self._heavy_above = (metrics["weight"] or 0) / max(broadcast_limit, 1)
        self._has_heavy = (metrics["density"] or 0) > self._heavy_above

    @property
    def is_broadcast(self) -> bool:
        """Whether the whole table is within the broadcast limit, so joins need no shuffle."""
        return self._fits

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to the lookup table. `how` is `inner`, `left`, `left_semi` or `left_anti`."""
        keys, weight = self._keys, self._weight
        if self._fits:
            return rows.join(F.broadcast(self.table.drop(weight)), keys, how)
        if not self._has_heavy and how in ("inner", "left_semi"):
            return rows.join(self.table.drop(weight), keys, how)

        value_cols = [
            name for name in self.table.columns if name not in (*keys, weight)
        ]
        left_cols = [*keys, *(name for name in rows.columns if name not in keys)]
        joined_df = self._salted_join(rows, F.struct(weight, *value_cols))
        is_matched = F.col("key_facts").isNotNull()
        if how in ("left_semi", "left_anti"):
            return joined_df.filter(
                is_matched if how == "left_semi" else ~is_matched
            ).select(*left_cols)
        result_df = joined_df.filter(is_matched) if how == "inner" else joined_df
        return result_df.select(
            *left_cols, *(F.col("key_facts")[name].alias(name) for name in value_cols)
        )

    def without(self, rows: DataFrame, **keys: Column) -> DataFrame:
        """Anti-join `rows` to the lookup table, returning them unchanged regardless of their column names.

        Pass any join key that is not a column of `rows` as a keyword expression over its columns.
        """
        keyed_df = rows.select(
            *(keys.get(key, F.col(key)).alias(key) for key in self._keys),
            F.struct("*").alias("row"),
        )
        return self.join(keyed_df, "left_anti").select("row.*")

    def _salted_join(self, rows: DataFrame, values: Column) -> DataFrame:
        """Left-join `values` to `rows` as the struct `key_facts`, which is null for unmatched keys."""
        keys = self._keys
        is_hot = self._density > self._heavy_above
        broadcast_df = self._all_keys.filter(is_hot).select(
            *keys,
            F.lit(True).alias("has_heavy_key"),
            F.when(self._is_found, values).alias("heavy_facts"),
        )
        shuffle_df = self.table.select(
            *keys,
            F.when(is_hot, _EMPTY_LANE).otherwise(_MEETING_LANE).alias("key_lane"),
            values.alias("light_facts"),
        )
        needs_shuffle_join = reduce(
            and_,
            (F.col(key).isNotNull() for key in keys),
            F.col("has_heavy_key").isNull(),
        )
        # The salt is independent of row order, which may change when a task is retried.
        integer_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, IntegralType)
        ]
        salt = F.hash(F.spark_partition_id(), *integer_cols).bitwiseAND(0x7FFFFFFF)
        return (
            rows.join(F.broadcast(broadcast_df), keys, "left")
            .withColumn(
                "key_lane", F.when(needs_shuffle_join, _MEETING_LANE).otherwise(salt)
            )
            .join(shuffle_df, [*keys, "key_lane"], "left")
            .withColumn("key_facts", F.coalesce("heavy_facts", "light_facts"))
        )


def build_key_lookup(rows: DataFrame, keys: Sequence[str]) -> Lookup:
    """Build a lookup of the distinct keys in `rows`, to filter a large stored table with a map-side semi join."""
    return Lookup(rows.groupBy(*keys).agg(F.count("*").alias("rows")), keys, "rows")
