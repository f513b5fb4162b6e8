"""The Wilcoxon signed-rank test as a distributed aggregation, without collecting differences to the driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.functions.clock import BUCKET_PAIRS
from spellclock.functions.distributions import normal_cdf, signed_rank_cdf
from spellclock.operators.ranks import rank_sums
from spellclock.sources.tables import create_literal_df

# The p-value is exact for up to this many differences, provided there are no zeros or ties.
EXACT_LIMIT = 50


def signed_rank_statistics(
    differences: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate `diff` per group: `n_rows`, non-zero count `n`, positive rank sum `statistic`, `z` and `tie_term`."""
    diff, n = F.col("diff"), F.col("n").cast("double")
    rank_sums_df = rank_sums(
        differences, group_cols, F.when(diff != 0, F.abs(diff)), diff > 0
    )
    variance = n * (n + 1) * (2 * n + 1) / 24 - F.col("tie_term") / 48
    z = F.when(n > 0, (F.col("rank_sum") - n * (n + 1) / 4) / F.sqrt(variance))
    return rank_sums_df.select(
        *group_cols,
        "n_rows",
        "n",
        F.col("rank_sum").alias("statistic"),
        z.alias("z"),
        "tie_term"
    )


def signed_rank_test(differences: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Run a one-sided test of whether the differences tend to be negative, for each row of `comparisons`.

    The columns of `comparisons` are the grouping keys. A group with no differences has zero counts and a null p-value.
    """
    group_cols = comparisons.columns
    stats_df = comparisons.join(
        signed_rank_statistics(differences, group_cols), group_cols, "left"
    )
    n = F.col("n")
    is_exact = (
        n.between(1, EXACT_LIMIT) & (n == F.col("n_rows")) & (F.col("tie_term") == 0)
    )
    p_value = F.when(is_exact, signed_rank_cdf(n, F.col("statistic"))).otherwise(
        normal_cdf(F.col("z"))
    )
    zero_fill_cols = ["n_rows", "n", "statistic"]
    return stats_df.select(
        *group_cols, *zero_fill_cols, "z", p_value.alias("p_value")
    ).fillna(0, zero_fill_cols)


def bucket_pairs(spark: SparkSession) -> DataFrame:
    """Return the six time bucket pairs compared in the study."""
    return create_literal_df(spark, BUCKET_PAIRS, "bucket_1 STRING, bucket_2 STRING")


def compare_buckets(differences: DataFrame) -> DataFrame:
    """Test whether the same users make fewer mistakes in `bucket_1` than in `bucket_2`, for all six pairs."""
    return signed_rank_test(differences, bucket_pairs(differences.sparkSession))
