"""Tests for the label model on simulated labelling functions, and for the toxicity classifier on synthetic text."""

from random import Random

import numpy as np
import pytest

from spellclock.llm.toxicity.classifier import ToxicityClassifier
from spellclock.llm.toxicity.label_model import LabelModel
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.25
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5, 0.5], [0.05, 0.02, 0.1, 0.05, 0.25]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(patterns), np.nan))

    assert model.prior == pytest.approx(0.25, abs=0.03)
    assert model.accuracies() == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.05
    )
    assert model.correlations()[4, 5] > 0.9 and abs(model.correlations()[0, 1]) < 0.15
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.1


def generate_toxic_text(rng: Random, toxic_words: list[str]) -> str:
    words = prose(rng, rng.randint(20, 300)).split()
    return " ".join(words + rng.choices(toxic_words, k=2 + len(words) // 50))


def test_flags_lexicon_terms_without_labels_and_mined_stems_generalize_to_unseen_inflections(
    spark,
):
    rng = Random(0)
    clean_texts = [
        prose(rng, rng.randint(20, 300)) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    slang_texts = [
        generate_toxic_text(rng, [f"zorgu{rng.randrange(10**6)}"]) for _ in range(60)
    ]
    lexicon_texts = [
        generate_toxic_text(rng, ["Idiot,", "loser", "scum", "stupid", "pathetic"])
        for _ in range(60)
    ]
    rows = list(enumerate(clean_texts + slang_texts + lexicon_texts))
    docs_df = documents(spark, [*rows, rows[-1], (None, lexicon_texts[0])])
    labels = [(doc_id, int(doc_id >= len(clean_texts))) for doc_id, _ in rows[::2]] + [
        (1, None),
        (None, 1),
        (10**6, 1),
    ]

    def predict_toxic_ids(train_labels: list[tuple]) -> set[int]:
        scores = (
            ToxicityClassifier.fit(docs_df, make_df(spark, train_labels, LABELS_SCHEMA))
            .score(docs_df)
            .collect()
        )
        assert len(scores) == len(rows) + 2 and all(
            0 <= row.score <= 1 for row in scores
        )
        return {row.doc_id for row in scores if row.score >= 0.3}

    assert predict_toxic_ids(labels * 2) == {None, *range(len(clean_texts), len(rows))}
    unsupervised_ids = predict_toxic_ids([])
    lexicon_doc_ids = {None, *range(len(clean_texts) + len(slang_texts), len(rows))}
    assert unsupervised_ids <= lexicon_doc_ids and len(unsupervised_ids) >= 0.9 * len(
        lexicon_doc_ids
    )


def test_classifier_fitted_on_empty_input_returns_low_scores(spark):
    classifier = ToxicityClassifier.fit(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert classifier.score(documents(spark, [])).collect() == []
    assert classifier.score(documents(spark, [(1, "anything")])).first().score < 0.3
