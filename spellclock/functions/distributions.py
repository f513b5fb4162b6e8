"""Probability distribution functions for the significance tests."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities below this are reported as 0.
MIN_PROBABILITY = 1e-300


def normal_cdf(z: Column) -> Column:
    """Return the standard normal CDF at `z`."""
    return _flush_to_zero(_erfc(-z / math.sqrt(2)) / 2)


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value for a z-score."""
    return _flush_to_zero(_erfc(F.abs(z) / math.sqrt(2)))


def chi_squared_3_sf(statistic: Column) -> Column:
    """Return the chi-squared survival function at `statistic`, with three degrees of freedom."""
    return _flush_to_zero(
        _erfc(F.sqrt(statistic / 2))
        + F.sqrt(2 * statistic / math.pi) * F.exp(-statistic / 2)
    )


def signed_rank_cdf(n: Column, statistic: Column) -> Column:
    """Return the exact Wilcoxon signed-rank CDF, P(W+ <= `statistic`), over all 2^n sign assignments."""

    def add_rank(counts_by_sum: Column, rank: Column) -> Column:
        padding = F.array_repeat(F.lit(0.0), rank)
        negative = F.concat(counts_by_sum, padding)
        positive = F.concat(padding, counts_by_sum)
        return F.zip_with(negative, positive, lambda x, y: x + y)

    rank_sum_counts = F.aggregate(
        F.sequence(F.lit(1), n.cast("int")), F.array(F.lit(1.0)), add_rank
    )
    lower_tail = F.slice(rank_sum_counts, 1, statistic.cast("int") + 1)
    return F.aggregate(lower_tail, F.lit(0.0), lambda acc, count: acc + count) / F.pow(
        2.0, n
    )


def _erfc(x: Column) -> Column:
    """Compute the complementary error function with Spark's bundled Commons Math, as Spark SQL has no built-in."""
    value = F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        F.coalesce(x, F.lit(0.0)),
    )
    return F.when(x.isNotNull(), value.cast("double"))


def _flush_to_zero(probability: Column) -> Column:
    return F.when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)
