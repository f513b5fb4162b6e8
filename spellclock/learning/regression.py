"""Token-level regression of mistakes on time of day. Spark aggregates the data, so the driver only solves small systems."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.functions.clock import BUCKETS
from spellclock.learning.training import ConvergenceError
from spellclock.sources.tables import create_literal_df

MAX_NEWTON_STEPS = 1000
# Newton's method converges quadratically, so a step this small leaves only rounding error.
CONVERGENCE_TOLERANCE = 1e-7


def estimate_odds_ratios(checked_tokens: DataFrame) -> DataFrame:
    """Fit a logistic regression of `is_mistake` on time bucket (relative to morning), language, account type and word length.

    Observations with identical covariates are aggregated losslessly into at most sixteen groups per word length.
    A term that never occurs has a null odds ratio. All odds ratios are null if there is no unique finite fit.
    """
    terms: dict[str, Column] = {
        "intercept": F.lit(1),
        **{name: F.col("time_bucket") == name for name in BUCKETS[1:]},
        "dutch": F.col("lang") == "nl",
        "verified": F.col("verified").eqNullSafe(True),
        "word_length": F.length("word"),
    }
    observations = checked_tokens.select(
        "is_mistake", *(term.cast("int").alias(name) for name, term in terms.items())
    )
    grouped_rows = (
        observations.groupBy(*terms)
        .agg(F.count("*"), F.count_if("is_mistake"))
        .collect()
    )
    table = np.array(sorted(grouped_rows), dtype=float).reshape(-1, len(terms) + 2)
    design = table[:, :-2]
    counts = table[:, -2]
    mistakes = table[:, -1]

    is_present = design.any(axis=0)
    coefficients = (
        _fit_logistic(design[:, is_present], counts, mistakes) if grouped_rows else None
    )
    odds_ratios = (
        {}
        if coefficients is None
        else dict(zip(np.array(list(terms))[is_present], np.exp(coefficients).tolist()))
    )
    rows = [(name, odds_ratios.get(name), int(counts.sum())) for name in terms]
    return create_literal_df(
        checked_tokens.sparkSession,
        rows,
        "term STRING, odds_ratio DOUBLE, num_cases BIGINT",
    )


def _fit_logistic(
    design: np.ndarray, counts: np.ndarray, successes: np.ndarray
) -> np.ndarray | None:
    """Return the maximum-likelihood coefficients, or None if there is no unique finite solution.

    Uses Newton's method with step halving so the likelihood never decreases. If the outcomes are separable, the
    coefficients diverge until the information matrix becomes singular.
    """

    def negative_log_likelihood(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return successes @ np.logaddexp(0, -logits) + (
            counts - successes
        ) @ np.logaddexp(0, logits)

    coefficients = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ coefficients / 2)) / 2
        fisher_information = design.T @ (
            design * (counts * probabilities * (1 - probabilities))[:, None]
        )
        if np.linalg.matrix_rank(fisher_information) < len(coefficients):
            return None
        step = np.linalg.solve(
            fisher_information, design.T @ (successes - counts * probabilities)
        )
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return coefficients + step
        while negative_log_likelihood(coefficients + step) > negative_log_likelihood(
            coefficients
        ) * (1 + 1e-12):
            step /= 2
        coefficients += step
    raise ConvergenceError(
        f"the logistic regression has not settled after {MAX_NEWTON_STEPS} steps"
    )
