"""Exact ranking of ratios and their differences, without sorting a whole group in one task.

Ties are aggregated first, so even the most frequent value is a single row. The range from -1 to 1 is then split
into narrow bins. A value's rank is its rank within its bin plus the row count of all lower bins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values have 12 decimal places, so a bin holds at most ten million distinct values, regardless of input size.
BINS_PER_UNIT = 100_000


def rank_sums(
    df: DataFrame, group_cols: Sequence[str], value: Column, is_marked: Column
) -> DataFrame:
    """Rank each group's non-null values in ascending order from 1, assigning ties their average rank.

    Returns per group: `n_rows`; `n`, the non-null count; `n_distinct` values; `n_marked` ranked rows that satisfy
    `is_marked` and their `rank_sum`; and `tie_term`, the sum of t^3 - t over ties of size t.
    """
    size = F.col("size")
    value_counts_df = (
        df.select(*group_cols, value.alias("value"), is_marked.alias("marked"))
        .groupBy(*group_cols, "value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("size"),
            F.count_if(F.col("marked") & F.col("value").isNotNull()).alias("n_marked"),
        )
        .withColumn("band", _value_bin())
    )
    bins_df = (
        value_counts_df.withColumn(
            "rank",
            _preceding_row_count([*group_cols, "band"], "value") + (size + 1) / 2,
        )
        .groupBy(*group_cols, "band")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "size", "n_marked")),
            F.count("value").alias("n_distinct"),
            F.sum(F.col("n_marked") * F.col("rank")).alias("rank_sum"),
            F.sum(F.pow(size, 3) - size).alias("tie_term"),
        )
    )
    bin_offset = _preceding_row_count(group_cols, "band").cast("double")
    return (
        bins_df.withColumns(
            {"n": size, "rank_sum": F.col("rank_sum") + F.col("n_marked") * bin_offset}
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "n_rows",
                    "n",
                    "n_distinct",
                    "n_marked",
                    "rank_sum",
                    "tie_term",
                )
            )
        )
    )


def value_positions(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with their row count (`size`) and the number of lower rows (`below`)."""
    value_counts_df = df.groupBy(*group_cols, F.col(value_col).alias("value")).agg(
        F.count("*").alias("size")
    )
    binned_df = value_counts_df.withColumn("band", _value_bin())
    offsets_df = (
        binned_df.groupBy(*group_cols, "band")
        .agg(F.sum("size").alias("size"))
        .select(
            *group_cols,
            "band",
            _preceding_row_count(group_cols, "band").alias("offset"),
        )
    )
    ranked_df = binned_df.withColumn(
        "within", _preceding_row_count([*group_cols, "band"], "value")
    ).join(offsets_df, [*group_cols, "band"])
    return ranked_df.select(
        *group_cols, "value", "size", (F.col("offset") + F.col("within")).alias("below")
    )


def _value_bin() -> Column:
    return F.floor(F.col("value") * BINS_PER_UNIT)


def _preceding_row_count(partition_cols: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")
