"""Classify candidate spans with calibrated gradient-boosted trees and redact the detected PII."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.llm.arrays import sigmoid
from spellclock.llm.pii.boosting import BoostedTrees, platt_scaling
from spellclock.llm.pii.candidates import (
    MODEL_SCORED_KINDS,
    KINDS,
    TRIGGER,
    Span,
    features,
    find_candidate_spans,
)
from spellclock.llm.tasks import (
    bounded_sample,
    map_in_chunks,
    make_text_udf,
    sanitize_text,
)
from spellclock.sources.workspace import repartition_if_small, materialize_with_metrics

# Hold out about one in N labelled texts from training for calibration.
CALIBRATION_MODULUS = 4
CANDIDATES_PER_BATCH = 8192

_EXAMPLE_SCHEMA = (
    "kind string, features array<float>, is_personal boolean, calibrates boolean"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class PiiDetector:
    """PII detector built from boosted trees, Platt scaling coefficients and per-kind probability thresholds.

    Plain email addresses, IPv4 addresses, card numbers and international phone numbers are always redacted. The
    model also detects their obfuscated, local or context-dependent forms, as well as bank accounts, social security
    numbers and secrets.
    """

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        target_precision: float = 0.95,
        max_examples: int = 100_000,
    ) -> "PiiDetector":
        """Train on rows with `text` and PII `spans` (`start`, `end`), such as those from `generate_synthetic_texts`.

        Candidates are generated for all rows, then at most `max_examples` are sampled for fitting. Each kind's
        threshold is the lowest probability, at least 0.5, at which its held-out candidates reach `target_precision`.
        """
        is_calibration = (
            F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_MODULUS)) == 0
        ).alias("calibrates")
        examples = map_in_chunks(
            labelled_df.select(sanitize_text(), "spans", is_calibration),
            _build_training_examples,
            _EXAMPLE_SCHEMA,
        )
        examples, metrics = materialize_with_metrics(examples, count=F.count("*"))
        sample = bounded_sample(
            examples, metrics["count"], max_examples, *examples.columns
        ).toArrow()
        kinds, labels, held_out = (
            sample[name].to_numpy() for name in ("kind", "is_personal", "calibrates")
        )
        if held_out.all() or not held_out.any():
            raise ValueError("the labelled texts hold too few candidates to learn from")
        feature_matrix = (
            pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
        )
        trees = BoostedTrees.fit(feature_matrix[~held_out], labels[~held_out])
        margins, kinds, labels = (
            trees.margins(feature_matrix[held_out]),
            kinds[held_out],
            labels[held_out],
        )
        slope, intercept = platt_scaling(margins, labels)
        probs = sigmoid(slope * margins + intercept)
        thresholds = {
            kind: _find_threshold_for_precision(
                probs[kinds == kind], labels[kinds == kind], target_precision
            )
            for kind in MODEL_SCORED_KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and PII `spans` (`kind`, `start`, `end`) for each row, with spans sorted by start, then kind.

        Offsets are in code points and `end` is exclusive. Overlapping candidates are resolved by highest probability
        (rounded to one decimal), then longest span, then earliest start. Candidates fully covered by rule-based spans
        are dropped.

        Null text is treated as empty and has no spans, and long texts are not truncated. `doc_id` is passed through,
        so it may be null or duplicated. Other columns are ignored, and empty input returns an empty DataFrame.
        """
        spans = make_text_udf(docs.sparkSession, self._span_lists, _SPANS_SCHEMA)(
            "text"
        )
        return repartition_if_small(docs.select("doc_id", "text")).select(
            "doc_id", spans.alias("spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span that `find` detects in `text` with a placeholder for its kind, such as `[EMAIL]`.

        Overlapping spans are merged and take the first span's kind. Null text and text without spans are unchanged,
        and all rows and columns are preserved.
        """
        redacted = make_text_udf(docs.sparkSession, self._redacted_texts, "string")(
            "text"
        )
        return repartition_if_small(docs).withColumn(
            "text", F.coalesce(redacted, "text")
        )

    def _span_lists(self, texts: pa.Array) -> pa.Array:
        spans_by_row = {row_index: spans for row_index, _, spans in self._scan(texts)}
        return pa.array(
            [spans_by_row.get(row_index, []) for row_index in range(len(texts))],
            _SPANS_ARROW_TYPE,
        )

    def _redacted_texts(self, texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            row_index: _mask_spans(text, spans)
            for row_index, text, spans in self._scan(texts)
            if spans
        }
        return pa.array(map(redacted_by_row.get, range(len(texts))), pa.string())

    def _scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield the row index, text and selected spans for each text that passes the `TRIGGER` prefilter."""
        row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, TRIGGER))
        matched_texts = texts.take(row_indices).to_pylist()
        spans_per_text = [find_candidate_spans(text) for text in matched_texts]
        probs = self._chances(
            features(text, span)
            for text, (_, spans) in zip(matched_texts, spans_per_text)
            for span in spans
        )
        for row_index, text, (rule_spans, candidates) in zip(
            row_indices.to_pylist(), matched_texts, spans_per_text
        ):
            span_probs = {
                span: prob
                for span, prob in zip(candidates, probs)
                if prob >= self.thresholds[span.kind]
            }
            spans = rule_spans + _select_spans(span_probs, rule_spans, len(text))
            yield row_index, text, sorted(
                spans, key=lambda span: (span.start, KINDS.index(span.kind))
            )

    def _chances(self, feature_vectors: Iterator[list[float]]) -> Iterator[float]:
        while batch := list(islice(feature_vectors, CANDIDATES_PER_BATCH)):
            yield from sigmoid(
                self.slope * self.trees.margins(np.array(batch, np.float32))
                + self.intercept
            ).tolist()


def _build_training_examples(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    examples = []
    for row in rows.to_pylist():
        labelled_spans = {
            (span["start"], span["end"]) for span in row["spans"] or [] if span
        }
        for span in find_candidate_spans(row["text"])[1]:
            feature_vector = np.array(features(row["text"], span), np.float32)
            examples.append(
                (
                    span.kind,
                    feature_vector,
                    (span.start, span.end) in labelled_spans,
                    row["calibrates"],
                )
            )
    if examples:
        yield pa.record_batch(
            dict(
                zip(
                    ("kind", "features", "is_personal", "calibrates"),
                    map(list, zip(*examples)),
                )
            )
        )


def _find_threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, target_precision: float
) -> float:
    for threshold in np.linspace(0.5, 1, 101):
        if (
            labels[probs >= threshold].sum()
            >= target_precision * (probs >= threshold).sum()
        ):
            break
    return float(threshold)


def _select_spans(
    span_probs: dict[Span, float], rule_spans: list[Span], text_length: int
) -> list[Span]:
    rule_mask, selected_mask = np.zeros((2, text_length if span_probs else 0), bool)
    for _, start, end in rule_spans:
        rule_mask[start:end] = True
    selected = []
    for span in sorted(
        span_probs,
        key=lambda span: (
            -round(span_probs[span], 1),
            span.start - span.end,
            span.start,
        ),
    ):
        if (
            not selected_mask[span.start : span.end].any()
            and not rule_mask[span.start : span.end].all()
        ):
            selected_mask[span.start : span.end] = True
            selected.append(span)
    return selected


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
