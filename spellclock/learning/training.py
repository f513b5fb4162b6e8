"""Shared training utilities: the holdout split and reproducible model fitting."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.sources.workspace import materialize, new_folder_path

HOLDOUT_MODULUS = 5
ROWS_PER_PARTITION = 50_000


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit. The estimates are discarded, as they may be far from the optimum."""


def is_held_out(key_col: str) -> Column:
    """Return whether a row's label is excluded from training and reserved for evaluation. All rows are still scored."""
    return F.col(key_col) % HOLDOUT_MODULUS == 0


def repartition_deterministically(
    df: DataFrame, num_rows: int, *key_cols: str
) -> DataFrame:
    """Repartition and sort `df` so that its layout depends only on `num_rows` and the key columns.

    Spark ML seeds its random number generators per partition, so reproducible models require a deterministic layout.
    """
    return materialize(
        df.repartition(
            num_rows // ROWS_PER_PARTITION + 1, *key_cols
        ).sortWithinPartitions(*key_cols)
    )


def fit_weighted_classifier(
    estimator_factory: Callable[[int], Estimator],
    df: DataFrame,
    key_cols: Sequence[str],
) -> Model | None:
    """Fit a classifier on `features` and `votes` (the counts of labels 0 and 1), or return None if there are no labels.

    Each row yields one example per label, weighted by its count. `estimator_factory` receives the number of examples.
    """
    train_df = df.select(
        *key_cols, "features", F.posexplode("votes").alias("label", "weight")
    ).filter("weight > 0")
    num_examples = train_df.count()
    if not num_examples:
        return None
    model = estimator_factory(num_examples).fit(
        repartition_deterministically(train_df, num_examples, *key_cols, "label")
    )
    if (
        isinstance(model, LogisticRegressionModel)
        and model.summary.totalIterations >= model.getMaxIter()
    ):
        raise ConvergenceError(
            f"the logistic regression has not settled after {model.getMaxIter()} iterations"
        )
    # Save and reload the model to drop its training summary. The summary references the session, which Spark
    # cannot serialize to the executors once it has observed metrics.
    model_path = new_folder_path(df.sparkSession, "model")
    model.save(model_path)
    return type(model).load(model_path)
