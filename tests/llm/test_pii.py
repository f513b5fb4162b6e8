"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import time
from random import Random

import numpy as np
import pytest

from spellclock.llm.arrays import sigmoid
from spellclock.llm.pii.boosting import BoostedTrees, platt_scaling
from spellclock.llm.pii.candidates import RULE_BASED_KINDS, find_candidate_spans
from spellclock.llm.pii.detector import PiiDetector
from spellclock.llm.pii.practice import (
    generate_synthetic_text,
    generate_synthetic_texts,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_texts(spark))


def test_rule_based_spans_equal_leftmost_valid_matches(spark, detector):
    rng = Random(0)
    parts = [
        *"a_.@.-+ ()\n😀1",
        "255",
        "256",
        "0007",
        "1.2.3",
        "x@y.z",
        "4111111111111111",
        "4111 1111 ",
        "+49 30 1234",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(4000)]
    result_rows = detector.find(documents(spark, enumerate(texts))).collect()
    rule_spans = {
        row.doc_id: [tuple(span) for span in row.spans if span.kind in RULE_BASED_KINDS]
        for row in result_rows
    }
    assert rule_spans == dict(enumerate(map(brute_force.certain_spans, texts)))
    assert {span[0] for spans in rule_spans.values() for span in spans} == set(
        RULE_BASED_KINDS
    )


def test_model_precision_and_overall_recall_on_unseen_synthetic_texts(spark, detector):
    texts, annotations = zip(
        *(generate_synthetic_text(Random(seed)) for seed in range(100_000, 102_000))
    )
    result_rows = detector.find(documents(spark, enumerate(texts))).collect()
    detected_spans = {
        (row.doc_id, span.start, span.end): span.kind
        for row in result_rows
        for span in row.spans
    }
    expected_spans = {
        (doc_id, span.start, span.end)
        for doc_id, spans in enumerate(annotations)
        for span in spans
    }
    model_spans = {
        span_key
        for span_key, kind in detected_spans.items()
        if kind not in RULE_BASED_KINDS
    }
    assert len(model_spans & expected_spans) >= 0.93 * len(model_spans)
    assert len(expected_spans & detected_spans.keys()) >= 0.9 * len(expected_spans)


def test_redaction_disambiguates_by_context_and_preserves_other_columns(
    spark, detector
):
    key = "3f786850e387550fdab836ed7e6dc881de23001b"
    redactions = {
        "😀 write to bo@example.org or bo [at] example [dot] org": "😀 write to [EMAIL] or [MAILBOX]",
        "please call 2025550143 today": "please call [TELEPHONE] today",
        f'set token = "{key}" there': 'set token = "[SECRET]" there',
        "IBAN DE89 3704 0044 0532 0130 00 thanks": "IBAN [ACCOUNT] thanks",
        "from 192.0.2.1\n+1 (202) 555-0143": "from [IP]\n[PHONE]",
    }
    unchanged = [
        "your order 2025550143 today",
        f"see commit {key} there",
        "on 2017-01-05 at 10:15:00",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate([*redactions, *unchanged]),
        (None, "bo@example.org"),
        (None, "bo@example.org"),
    ]
    expected = [
        (doc_id, (redactions | {"bo@example.org": "[EMAIL]"}).get(text, text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        detector.redact(documents(spark, rows)), documents(spark, expected)
    )
    assert (
        detector.find(documents(spark, [])).collect()
        == detector.redact(documents(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a.", "a@", "+1", "a:", "=", "a-1"]
)
def test_scans_long_repetitive_text_in_linear_time_without_truncation(unit):
    text = unit * 50_000 + " bo@example.org"
    start = time.process_time()
    assert ("email", len(text) - 14, len(text)) in find_candidate_spans(text)[0]
    assert time.process_time() - start < 5


def test_boosted_trees_learn_xor_and_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (3000, 3)).astype(float)
    labels = (features[:, 0] > 0) ^ (features[:, 1] > 1)
    assert (
        (BoostedTrees.fit(features[:2000], labels[:2000]).margins(features[2000:]) > 0)
        == labels[2000:]
    ).all()
    margins = rng.normal(0, 6, 20_000)
    outcomes = rng.random(20_000) < sigmoid(margins / 3 - 1)
    assert platt_scaling(margins, outcomes) == pytest.approx((1 / 3, -1), abs=0.05)
