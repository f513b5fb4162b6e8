"""Effect sizes and confidence intervals computed from the paired differences between time buckets."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.operators.pairing import PAIR_KEY
from spellclock.operators.ranks import value_positions
from spellclock.operators.signed_rank import signed_rank_statistics
from spellclock.rules import DECIMALS
from spellclock.sources.workspace import materialize, repartition_by_keys

# The Poisson(1) tail probability beyond this count is below the resolution of a 64-bit random number.
MAX_DRAWS = 20

# Chunk size that bounds the memory used by the users-by-resamples weight matrix.
USERS_PER_BLOCK = 64


def effect_sizes(differences: DataFrame) -> DataFrame:
    """Compute summary statistics and effect sizes for each bucket pair.

    Includes sign counts, mean, exact median, standard deviation, Cohen's d and rank-biserial correlation.
    """
    differences = materialize(differences.select(*PAIR_KEY, "diff"))
    diff = F.col("diff")
    has_variance = F.min(diff) < F.max(diff)
    summary = differences.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(diff < 0).alias("n_lower"),
        F.count_if(diff > 0).alias("n_higher"),
        F.avg(diff).alias("mean_diff"),
        F.stddev_samp(diff).alias("sd_diff"),
        F.when(has_variance, F.try_divide(F.avg(diff), F.stddev_samp(diff))).alias(
            "cohens_d"
        ),
    )

    num_below = F.col("below")
    midpoint = F.col("n_rows") / 2
    with_medians = (
        value_positions(differences, PAIR_KEY, "diff")
        .join(F.broadcast(summary), list(PAIR_KEY))
        .where((num_below <= midpoint) & (num_below + F.col("size") >= midpoint))
        .groupBy(*summary.columns)
        .agg(F.avg("value").alias("median_diff"))
    )

    total_rank_sum = F.col("n") * (F.col("n") + 1.0) / 2
    correlations = signed_rank_statistics(differences, PAIR_KEY).select(
        *PAIR_KEY,
        F.try_divide(2 * F.col("statistic") - total_rank_sum, total_rank_sum).alias(
            "rank_biserial"
        ),
    )
    return with_medians.join(correlations, list(PAIR_KEY)).select(
        *PAIR_KEY,
        "n_rows",
        "n_lower",
        "n_higher",
        "mean_diff",
        "median_diff",
        "sd_diff",
        "cohens_d",
        "rank_biserial",
    )


def hodges_lehmann_shifts(
    differences: DataFrame, bins_per_unit: int = 10_000
) -> DataFrame:
    """Estimate the Hodges-Lehmann shift per bucket pair: the median of the differences' pairwise (Walsh) averages.

    To avoid materializing all n(n+1)/2 averages, Spark bins the differences into a fixed-size histogram over
    [-1, 1], and the median is found by binary search. Binning introduces an error of at most half a bin width.
    """

    def estimate_shift(pair: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("step")
        bins = histogram["step"].to_numpy()
        counts = histogram["count"].to_numpy().astype(object)
        cumulative_counts = np.concatenate([[0], counts.cumsum()])

        def count_sums_up_to(bound: int) -> int:
            num_ordered_pairs = (
                counts
                @ cumulative_counts[np.searchsorted(bins, bound - bins, side="right")]
            )
            return (
                num_ordered_pairs
                + cumulative_counts[np.searchsorted(2 * bins, bound, side="right")]
            ) // 2

        def find_sum_at_rank(rank: int) -> int:
            low, high = 2 * int(bins[0]), 2 * int(bins[-1])
            while low < high:
                mid = (low + high) // 2
                low, high = (
                    (low, mid) if count_sums_up_to(mid) >= rank else (mid + 1, high)
                )
            return low

        n = cumulative_counts[-1]
        num_sums = n * (n + 1) // 2
        shift = (
            find_sum_at_rank((num_sums + 1) // 2) + find_sum_at_rank(num_sums // 2 + 1)
        ) / (4 * bins_per_unit)
        return pd.DataFrame([(*pair, n, shift)])

    histograms = differences.groupBy(
        *PAIR_KEY, F.rint(F.col("diff") * bins_per_unit).cast("long").alias("step")
    ).count()
    schema = "bucket_1 STRING, bucket_2 STRING, n_rows BIGINT, shift DOUBLE"
    return histograms.groupBy(*PAIR_KEY).applyInPandas(estimate_shift, schema)


def bootstrap_intervals(
    differences: DataFrame,
    num_resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute a percentile bootstrap confidence interval for each bucket pair's mean difference, clustered by user.

    Uses the Poisson bootstrap. Weights are derived from a hash of the user and the resample index, so tasks need
    no coordination and retries are deterministic. Each task emits only one sum and count per pair and resample.
    """
    user_totals = materialize(
        differences.groupBy(*PAIR_KEY, "user_id")
        .agg(F.sum("diff").alias("total"), F.count("*").alias("rows"))
        .withColumn("stream", F.xxhash64(F.lit(seed), "user_id"))
    )
    resample_means = (
        _resampled_totals(repartition_by_keys(user_totals, "user_id"), num_resamples)
        .groupBy(*PAIR_KEY, "resample")
        .agg(
            F.round(F.try_divide(F.sum("total"), F.sum("rows")), DECIMALS).alias("mean")
        )
    )
    intervals = resample_means.groupBy(*PAIR_KEY).agg(
        F.percentile("mean", (1 - confidence) / 2).alias("ci_low"),
        F.percentile("mean", (1 + confidence) / 2).alias("ci_high"),
    )
    observed = user_totals.groupBy(*PAIR_KEY).agg(
        F.sum("rows").alias("n_rows"),
        F.count("*").alias("num_users"),
        (F.sum("total") / F.sum("rows")).alias("mean_diff"),
    )
    return observed.join(intervals, list(PAIR_KEY))


def _resampled_totals(user_totals: DataFrame, num_resamples: int) -> DataFrame:
    """Compute per-partition, Poisson-weighted sums of `total` and `rows` for each bucket pair and resample."""
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(k) for k in range(MAX_DRAWS)]
    )

    def generate_uniforms(seeds: np.ndarray) -> np.ndarray:
        """Return the first `num_resamples` SplitMix64 (Steele et al., 2014) outputs per seed, scaled to [0, 1]."""
        state = seeds[:, None] + np.arange(
            1, num_resamples + 1, dtype=np.uint64
        ) * np.uint64(0x9E3779B97F4A7C15)
        state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (state ^ (state >> np.uint64(31))) / 2.0**64

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_sums = {}
        for batch in batches:
            for pair, group in batch.groupby(list(PAIR_KEY)):
                seeds = group["stream"].to_numpy().astype(np.uint64)
                values = group[["total", "rows"]].to_numpy(dtype=float)
                for start in range(0, len(group), USERS_PER_BLOCK):
                    block = slice(start, start + USERS_PER_BLOCK)
                    weights = np.searchsorted(
                        poisson_cdf, generate_uniforms(seeds[block])
                    ).astype(float)
                    partial_sums[pair] = partial_sums.get(pair, 0) + np.einsum(
                        "uv,ur->vr", values[block], weights
                    )
        for pair, (totals, counts) in partial_sums.items():
            yield pd.DataFrame(
                {
                    **dict(zip(PAIR_KEY, pair)),
                    "resample": range(num_resamples),
                    "total": totals,
                    "rows": counts,
                }
            )

    return user_totals.mapInPandas(
        resample_partition,
        "bucket_1 STRING, bucket_2 STRING, resample INT, total DOUBLE, rows DOUBLE",
    )
