"""Linear toxicity classifier trained on soft labels that a generative model infers from labelling function votes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.llm.arrays import lengths_to_parent_indices, sigmoid, to_list_array
from spellclock.llm.tasks import (
    bounded_sample,
    map_in_chunks,
    make_text_udf,
    select_doc_texts,
)
from spellclock.llm.toxicity.label_model import LabelModel
from spellclock.llm.toxicity.terms import Terms
from spellclock.llm.toxicity.voters import Voters
from spellclock.operators.lookup import Lookup
from spellclock.sources.workspace import (
    repartition_if_small,
    materialize,
    repartition_by_keys,
)

_VOTES_SCHEMA = (
    "doc_id long, draw long, votes long, columns array<int>, strengths array<float>"
)
# Gradient descent stops once no component of the mean gradient exceeds this in magnitude.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SupervisionSettings:
    """Sample size limits and regularization for training. The label model is fitted on the votes of all documents.

    Attributes:
        max_labelled: maximum number of labelled texts used to mine lexicons. Their labels are broadcast.
        max_candidates, max_terms: maximum number of terms evaluated, and selected in addition to the word lists.
        max_examples: maximum number of training examples for the classifier.
        penalty: L2 penalty on the classifier weights, per example.
    """

    max_labelled: int = 20_000
    max_candidates: int = 50_000
    max_terms: int = 1000
    max_examples: int = 50_000
    penalty: float = 1e-4


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression on word and stem features, with the labelling functions and label model used to train it."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: SupervisionSettings = SupervisionSettings(),
    ) -> "ToxicityClassifier":
        """Train on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic`). Labels may be partial or empty.

        Null labels and labels without a matching document are ignored. Conflicting labels for an id resolve to toxic.
        Samples are deduplicated by text. If `docs` is empty, the model gives every text the same low score.
        """
        labels_by_id = labels.filter(F.col("toxic").isNotNull()).groupBy(
            F.col("doc_id").cast("long").alias("doc_id")
        )
        any_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
        label_lookup = Lookup(
            labels_by_id.agg(any_toxic, F.count("*").alias("rows")), ["doc_id"], "rows"
        )
        texts = select_doc_texts(docs)
        sampled_labels = bounded_sample(
            label_lookup.table,
            label_lookup.table.count(),
            settings.max_labelled,
            "doc_id",
        )
        sample = repartition_by_keys(
            texts.join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("text")
            .agg(any_toxic)
        )
        voters = Voters.mine(
            materialize(sample), settings.max_candidates, settings.max_terms
        )

        doc_votes = materialize(
            label_lookup.join(
                _extract_votes_and_features(repartition_if_small(texts), voters), "left"
            ).drop("doc_id")
        )
        vote_counts = (
            doc_votes.groupBy("votes", "toxic")
            .count()
            .orderBy("votes", "toxic")
            .toArrow()
        )
        counts = vote_counts["count"].to_numpy()
        label_model = LabelModel.fit(
            _vote_matrix(vote_counts, voters), counts, _labels(vote_counts)
        )

        deduplicated = doc_votes.groupBy("draw").agg(
            F.max(F.struct(*doc_votes.columns)).alias("ballot")
        )
        examples = (
            bounded_sample(deduplicated, counts.sum(), settings.max_examples, "draw")
            .select("ballot.*")
            .toArrow()
        )
        known_labels = _labels(examples)
        soft_labels = label_model.posterior(_vote_matrix(examples, voters))
        targets = np.where(np.isnan(known_labels), soft_labels, known_labels)
        return cls(
            voters,
            label_model,
            *_fit_logistic_regression(
                examples, targets, len(voters.vocabulary), settings.penalty
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a toxicity `score` in [0, 1] for each input row, based only on its text.

        Null and empty texts score the same as texts with no vocabulary terms. Texts are never truncated, and identical
        texts get identical scores. Ids are passed through, so they may be null or duplicated. Other columns are
        ignored, and empty input produces empty output.
        """
        score = make_text_udf(docs.sparkSession, self._scores, "double")("text")
        return repartition_if_small(docs.select("doc_id", "text")).select(
            "doc_id", score.alias("score")
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        term_counts = Terms(texts).counts(self.voters.vocabulary)
        sums = np.bincount(
            term_counts.rows,
            self.weights[term_counts.columns] * term_counts.strengths(),
            len(texts),
        )
        return pa.array(sigmoid(sums + self.intercept))


def _extract_votes_and_features(texts: DataFrame, voters: Voters) -> DataFrame:
    """Return each document's id, text hash, vote bitmask and sparse term features."""

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        term_counts = Terms(batch["text"]).counts(voters.vocabulary)
        offsets = np.searchsorted(term_counts.rows, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "draw": batch["draw"],
                "votes": voters.votes(batch["text"], term_counts),
                "columns": to_list_array(term_counts.columns.astype(np.int32), offsets),
                "strengths": to_list_array(
                    term_counts.strengths().astype(np.float32), offsets
                ),
            }
        )

    return map_in_chunks(
        texts.withColumn("draw", F.xxhash64("text")), process_batch, _VOTES_SCHEMA
    )


def _vote_matrix(table: pa.Table, voters: Voters) -> np.ndarray:
    return table["votes"].to_numpy()[:, None] >> np.arange(len(voters.names)) & 1


def _labels(table: pa.Table) -> np.ndarray:
    return table["toxic"].cast(pa.float64()).fill_null(np.nan).to_numpy()


def _fit_logistic_regression(
    examples: pa.Table, targets: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize L2-regularized cross-entropy against soft targets.

    Uses Nesterov accelerated gradient descent with restarts, preconditioned by a diagonal bound on the Hessian to
    prevent divergence. One empty non-toxic example is appended to keep the intercept finite for any input.
    """
    n_rows = len(examples) + 1
    targets = np.append(targets, 0.05)
    rows = np.append(
        lengths_to_parent_indices(pc.list_value_length(examples["columns"]).to_numpy()),
        np.arange(n_rows),
    )
    columns = np.append(
        pc.list_flatten(examples["columns"]).to_numpy(), np.full(n_rows, n_features)
    )
    values = np.append(
        pc.list_flatten(examples["strengths"]).to_numpy(), np.ones(n_rows)
    )
    penalties = np.append(np.full(n_features, penalty * n_rows), 0)
    curvature = (
        np.bincount(columns, values * np.bincount(rows, values)[rows]) / 4 + penalties
    )
    weights = np.zeros(n_features + 1)
    velocity = np.zeros(n_features + 1)
    momentum_steps = 0
    while True:
        lookahead = weights + momentum_steps / (momentum_steps + 3) * velocity
        errors = sigmoid(np.bincount(rows, lookahead[columns] * values)) - targets
        gradient = np.bincount(columns, errors[rows] * values) + penalties * lookahead
        if np.abs(gradient).max() <= _TOLERANCE * n_rows:
            return lookahead[:-1], float(lookahead[-1])
        velocity = lookahead - gradient / curvature - weights
        weights = weights + velocity
        momentum_steps = 0 if gradient @ velocity > 0 else momentum_steps + 1
