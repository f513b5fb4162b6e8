"""Linear mixed model of the time-of-day effect on mistakes, with crossed random effects for users and words.

This is a linear probability model: time bucket + user + intended word + residual. Random effects alone would
confound the night effect with poor spellers who post late, so each user's share of observations per time bucket
is also included as a covariate (Mundlak, 1978).

Effects and standard errors are generalised least squares estimates computed by backfitting (Ghosh, Hastie and Owen,
2022): shrunken user and word effects are fitted to the terms alternately, with one join and one aggregation per
update. No matrix over users or words is ever built. The three variance components are re-estimated before each
pass using Henderson's method of moments.

Observations are partitioned by user once and never reshuffled. User effects are computed and applied within each
partition, so a pass only transfers per-word sums and effects, which are bounded by the dictionary size.
"""

from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.functions.clock import BUCKETS
from spellclock.functions.distributions import normal_two_sided_p_value
from spellclock.learning.training import ConvergenceError
from spellclock.operators.dictionary import WORD_KEY, Dictionary
from spellclock.operators.lookup import Lookup
from spellclock.operators.matching import closest_spellings, with_correct_uses
from spellclock.operators.vocabulary import get_checkable_tokens, vocabulary
from spellclock.rules import DEFAULT_MATCH
from spellclock.sources.tables import create_literal_df
from spellclock.sources.workspace import (
    materialize,
    materialize_with_metrics,
    repartition_by_keys,
)

USER, WORD = FACTORS = ("user_id", "meant")
RESULT_SCHEMA = """
    time_bucket STRING, num_words BIGINT, raw_rate DOUBLE, effect DOUBLE, std_error DOUBLE,
    user_sd DOUBLE, user_sd_given_hours DOUBLE, word_sd DOUBLE, residual_sd DOUBLE
"""

# Non-positive variance estimates are clamped to this value, which shrinks the corresponding effects to zero.
MIN_VARIANCE = 1e-12

# Relative tolerance for treating terms as collinear, as the shares are when all users post at the same hours.
COLLINEARITY_TOLERANCE = 1e-10

# Each task shuffles one row per word on every pass, so use as few tasks as possible while keeping their size safe.
ROWS_PER_TASK = 500_000


def build_token_observations(
    cleaned_df: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Return each checked token with its user, time bucket, `is_mistake` flag and intended word (`meant`).

    The intended word is the most frequent closest spelling. Attributing mistakes to a rare word would inflate its error rate.
    """
    word_counts = materialize(
        vocabulary(cleaned_df, min_length=DEFAULT_MATCH.min_word_len)
    )
    candidates = closest_spellings(word_counts, dictionary).withColumn(
        "correct_word", F.explode_outer("correct_words")
    )
    most_frequent = F.min_by(
        "correct_word", F.struct(-F.col("correct_uses"), "correct_word")
    )
    labelled_words = (
        with_correct_uses(candidates, word_counts, dictionary)
        .groupBy(
            "word",
            "lang",
            "occurrences",
            (F.col("edit_distance") > 0).alias("is_mistake"),
        )
        .agg(F.concat_ws(" ", "lang", most_frequent).alias(WORD))
    )
    label_lookup = Lookup(
        labelled_words, WORD_KEY, "occurrences", where=F.col("is_mistake").isNotNull()
    )
    return label_lookup.join(get_checkable_tokens(cleaned_df, USER, "time_bucket"))


def fit_crossed_effects(
    observations: DataFrame, tolerance: float = 0.005, max_passes: int = 1000
) -> DataFrame:
    """Estimate each time bucket's `effect` on mistake probability relative to the first bucket present, normally morning.

    `user_sd` is the between-user standard deviation, and `user_sd_given_hours` is the same conditional on bucket shares.
    The fit converges once no effect or standard error changes by more than `tolerance` standard errors. Raises
    `ConvergenceError` if it does not converge within `max_passes`.
    """
    counts_df, metrics = materialize_with_metrics(
        observations.groupBy(*FACTORS, "time_bucket", "is_mistake").agg(
            F.count("*").alias("size")
        ),
        links=F.count("*"),
        **{
            name: F.expr(f"sum(if(time_bucket = '{name}', size, 0))")
            for name in BUCKETS
        },
    )
    buckets = [name for name in BUCKETS if metrics[name]]
    rows = []
    if buckets:
        num_partitions = max(
            observations.sparkSession.sparkContext.defaultParallelism,
            metrics["links"] // ROWS_PER_TASK,
        )
        with ExitStack() as exit_stack:
            design = _DesignMatrix(
                repartition_by_keys(counts_df, USER, tasks=num_partitions),
                buckets,
                exit_stack,
            )
            estimates, variances = _backfit(design, len(buckets), tolerance, max_passes)
        for name, mistakes, estimate in zip(
            buckets, design.products[-1].tolist(), estimates.T.tolist()
        ):
            rows.append(
                (
                    name,
                    metrics[name],
                    mistakes / metrics[name],
                    *estimate,
                    *np.sqrt(variances).tolist(),
                )
            )
    result = create_literal_df(
        observations.sparkSession, rows, RESULT_SCHEMA
    ).withColumn("z", F.try_divide("effect", "std_error"))
    return result.withColumn("p_value", normal_two_sided_p_value(F.col("z")))


class _DesignMatrix:
    """Aggregated model inputs. Observations must be partitioned by user and stay cached until `exit_stack` closes.

    Attributes:
        terms: an indicator for each bucket, followed by the user's share of each bucket except the first.
        columns: the terms followed by the response, `mistakes`.
        links: (user, word, `size`) rows, still partitioned by user, where `size` is the observation count.
        levels: for each factor, one row per user or word with its row count in `links` (`rows`), its `size`, the sum of
            each column, and the sum of its squared co-occurrence counts with the other factor's levels (`squares`).
        products: the cross-product (Gram) matrix of the columns over all observations.
        sums: the sum of each column over all observations.
        size: the number of observations.
    """

    def __init__(
        self, counts_df: DataFrame, buckets: list[str], exit_stack: ExitStack
    ) -> None:
        shares = {
            f"{name}_share": F.expr(f"sum(size * {name}) / sum(size)")
            for name in buckets[1:]
        }
        self.terms = [*buckets, *shares]
        self.columns = [*self.terms, "mistakes"]

        counts_df = _cache(counts_df.dropna(subset=USER), exit_stack)
        self.links = counts_df.select(*FACTORS, "size")
        indicators = [f"double(time_bucket = '{name}') AS {name}" for name in buckets]
        encoded_df = counts_df.selectExpr(
            *FACTORS, "size", *indicators, "double(is_mistake) AS mistakes"
        )
        users = encoded_df.groupBy(USER).agg(
            F.count("*").alias("rows"), *(shares[name].alias(name) for name in shares)
        )
        observations = _hash_join(encoded_df, users.drop("rows"), USER)
        weighted_sums = [
            F.expr(f"sum(size * {name}) AS {name}") for name in self.columns
        ]
        user_word_sums = observations.groupBy(*FACTORS).agg(
            F.count("*").alias("rows"), F.sum("size").alias("size"), *weighted_sums
        )
        totals = [F.sum(name).alias(name) for name in ("rows", "size", *self.columns)]
        users, words = (
            user_word_sums.groupBy(key).agg(
                *totals, F.expr("sum(pow(size, 2)) AS squares")
            )
            for key in FACTORS
        )
        self.levels = {USER: _cache(users, exit_stack), WORD: materialize(words)}
        self.products = _sum_products(observations, "size", self.columns, self.columns)
        self.sums = self.products[: len(buckets)].sum(axis=0)
        self.size = self.sums[: len(buckets)].sum()

    def centred(self, products: np.ndarray) -> np.ndarray:
        """Return the cross products centred on the column means."""
        return products - np.outer(self.sums, self.sums) / self.size


@dataclass
class _FactorEffects:
    """One factor's fitted effects per level and term, and their cross products with the design columns.

    `links` extends the design's links with an `effect_<term>` column for each term. `products` has one row per
    design column and one column per effect.
    """

    links: DataFrame
    products: np.ndarray


class _Moments:
    """Between-user, between-word and total residual sums of squares, as functions of the coefficients."""

    def __init__(self, design: _DesignMatrix) -> None:
        levels = [design.levels[factor] for factor in FACTORS]
        between_products = [
            _sum_products(df, "1 / size", design.columns, design.columns)
            for df in levels
        ]
        self._products = design.centred(np.array([*between_products, design.products]))

        stat_exprs = (
            "count(*) AS levels",
            "sum(squares / size) AS crossing",
            "sum(pow(size, 2)) / sum(size) AS imbalance",
        )
        user_stats, word_stats = (df.selectExpr(*stat_exprs).first() for df in levels)
        n = design.size
        expected = np.array(
            [
                [n, user_stats.crossing, user_stats.levels],
                [word_stats.crossing, n, word_stats.levels],
                [n, n, n],
            ]
        )
        self._expected = expected - [user_stats.imbalance, word_stats.imbalance, 1]

    def variances(self, coefficients: np.ndarray) -> np.ndarray:
        """Estimate the user, word and residual variances by equating observed and expected sums of squares."""
        residual_weights = np.append(-coefficients, 1)
        observed = self._products @ residual_weights @ residual_weights
        return np.maximum(
            np.linalg.lstsq(self._expected, observed, rcond=None)[0], MIN_VARIANCE
        )


def _backfit(
    design: _DesignMatrix, num_buckets: int, tolerance: float, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the effects relative to the first bucket with their standard errors, and the four reported variances."""
    indicators = np.eye(num_buckets, len(design.terms))
    moments = _Moments(design)
    contrasts = indicators - indicators[0]
    coefficients, _ = _solve_normal_equations(design.products[:, :-1])
    word_effects, estimates = None, np.inf
    for _ in range(max_passes):
        variances = user_variance, word_variance, residual_variance = moments.variances(
            coefficients
        )
        user_effects = _fit_factor_effects(
            design, USER, residual_variance / user_variance, word_effects
        )
        word_effects = _fit_factor_effects(
            design, WORD, residual_variance / word_variance, user_effects
        )
        coefficients, inverse = _solve_normal_equations(
            design.products[:, :-1] - user_effects.products - word_effects.products
        )
        std_errors = np.sqrt(
            np.abs(residual_variance * np.diag(contrasts @ inverse @ contrasts.T))
        )
        previous = estimates
        estimates = np.array([contrasts @ coefficients, std_errors])
        if (np.abs(estimates - previous) <= tolerance * std_errors).all():
            break
    else:
        raise ConvergenceError(
            f"the mixed model has not settled after {max_passes} passes"
        )
    share_terms = slice(num_buckets, len(design.terms))
    explained_sum_squares = (
        coefficients[share_terms]
        @ design.centred(design.products)[share_terms, share_terms]
        @ coefficients[share_terms]
    )
    return estimates, np.append(
        user_variance + abs(explained_sum_squares) / design.size, variances
    )


def _solve_normal_equations(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients and the system's pseudoinverse. The last row of `products` is the right-hand side."""
    inverse = np.linalg.pinv(products[:-1].T, COLLINEARITY_TOLERANCE)
    return inverse @ products[-1], inverse


def _fit_factor_effects(
    design: _DesignMatrix,
    factor: str,
    shrinkage: float,
    other_effects: _FactorEffects | None,
) -> _FactorEffects:
    """Fit one factor's shrunken, sum-to-zero effects to the terms after subtracting the other factor's effects."""
    levels, residual_exprs = design.levels[factor], design.terms
    if other_effects is not None:
        explained_sums = [
            F.expr(f"sum(size * effect_{name}) AS taken_{name}")
            for name in design.terms
        ]
        levels = _hash_join(
            levels, other_effects.links.groupBy(factor).agg(*explained_sums), factor
        )
        residual_exprs = [
            f"{name} - coalesce(taken_{name}, 0)" for name in design.terms
        ]
    residual_cols = {
        f"left_{name}": F.expr(expression)
        for name, expression in zip(design.terms, residual_exprs)
    }
    levels = levels.withColumns(
        {**residual_cols, "gain": 1 / (F.col("size") + float(shrinkage))}
    )
    if factor == WORD:
        levels = materialize(
            levels.select(WORD, "rows", "gain", *design.columns, *residual_cols)
        )

    # Append a constant to both lists so the last row and column hold the column sums needed for centring.
    sums = _sum_products(levels, "gain", [*design.columns, "1"], [*residual_cols, "1"])
    means = sums[-1, :-1] / sums[-1, -1]
    effect_exprs = [
        f"gain * (left_{name} - double('{mean!r}')) AS effect_{name}"
        for name, mean in zip(design.terms, means.tolist())
    ]
    if factor == WORD:
        links = Lookup(
            levels.selectExpr(WORD, "rows", *effect_exprs), [WORD], "rows"
        ).join(design.links)
    else:
        links = _hash_join(design.links, levels.selectExpr(USER, *effect_exprs), USER)
    return _FactorEffects(links, sums[:-1, :-1] - np.outer(sums[:-1, -1], means))


def _cache(df: DataFrame, exit_stack: ExitStack) -> DataFrame:
    """Eagerly cache `df`. Unlike a checkpoint, a populated cache exposes its partitioning to the planner."""
    exit_stack.callback(df.persist().unpersist)
    df.count()
    return df


def _hash_join(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    """Left join with a shuffle hash hint to avoid a sort. No shuffle occurs if both sides are partitioned by the key."""
    return left_df.join(right_df.hint("shuffle_hash"), join_key, "left")


def _sum_products(
    df: DataFrame, weight: str, left_cols: list[str], right_cols: list[str]
) -> np.ndarray:
    """Return the weighted cross-product matrix of `left_cols` and `right_cols`."""
    sums = ", ".join(
        f"sum({weight} * {left} * {right})"
        for left in left_cols
        for right in right_cols
    )
    return np.reshape(
        df.selectExpr(f"array({sums})").first(), (len(left_cols), len(right_cols))
    )
