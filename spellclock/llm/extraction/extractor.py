"""Extract a page's main content by classifying its blocks with a recurrent model (based on Leonhardt et al., 2020)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spellclock.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
)
from spellclock.llm.extraction.blocks import Block, parse_blocks
from spellclock.llm.extraction.lessons import labels_from_markup, practice_page
from spellclock.llm.extraction.lstm import BiLstm
from spellclock.llm.extraction.vectors import HASHED_COLUMNS, FEATURE_DIM, BlockVectors
from spellclock.llm.tasks import map_in_chunks, sample_texts, make_text_udf
from spellclock.sources.workspace import repartition_if_small

_EXAMPLE_SCHEMA = "vectors binary, labels binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the block classifier.

    Attributes:
        max_pages: maximum number of real pages to sample. Only those that can be labelled from markup are used.
        practice_pages: number of synthetic pages, which help the model generalize to pages without semantic markup.
        max_blocks: pages with more blocks are excluded from training, to bound the sample size.
        steps, batch_pages, rate: number of optimizer steps, batch size in pages, and learning rate.
        seed: random seed for weight initialization and batching.
    """

    max_pages: int = 300
    practice_pages: int = 1500
    max_blocks: int = 120
    steps: int = 500
    batch_pages: int = 24
    rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class TextExtractor:
    """Extracts main content with a bidirectional LSTM that classifies each block in the context of the whole page."""

    labeller: BiLstm

    @classmethod
    def fit(
        cls, pages: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "TextExtractor":
        """Train on a sample of the `html` column and on synthetic pages. `pages` may be empty."""

        def build_markup_examples(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            parsed_pages = map(parse_blocks, batch["html"].to_pylist())
            yield _build_training_examples(
                ((blocks, labels_from_markup(blocks)) for blocks in parsed_pages),
                config,
            )

        def build_synthetic_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_training_examples(
                    map(practice_page, batch["id"].to_pylist()), config
                )
                for batch in batches
            )

        sample = sample_texts(pages, "html", config.max_pages)
        seeds = pages.sparkSession.range(
            config.practice_pages, numPartitions=1 + config.practice_pages // 400
        )
        examples = map_in_chunks(
            sample, build_markup_examples, _EXAMPLE_SCHEMA, "html"
        ).union(seeds.mapInArrow(build_synthetic_examples, _EXAMPLE_SCHEMA))
        rng = np.random.default_rng(config.seed)
        model = BiLstm(FEATURE_DIM, rng)
        model.train(
            _generate_batches(examples.toArrow().sort_by("vectors"), config, rng),
            config.steps,
            config.rate,
        )
        return cls(model)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace the `html` column with `text`: each page's main content blocks in order, joined by blank lines.

        Character references are decoded, and whitespace within a block (including `<br>`) collapses to one space. Null
        or empty pages, and pages without main content, produce an empty string. Pages are never truncated. Other
        columns are preserved and may contain nulls or duplicates, but an existing `text` column is overwritten. An
        empty input returns an empty DataFrame.
        """
        main_text = make_text_udf(pages.sparkSession, self.main_texts, "string")("html")
        return repartition_if_small(pages).withColumn("text", main_text).drop("html")

    def main_texts(self, html_pages: pa.Array) -> pa.Array:
        """Extract the main content from an Arrow array of HTML pages. See `extract` for the output format."""
        pages = [parse_blocks(html) for html in html_pages.to_pylist()]
        vectors = BlockVectors(pages)
        is_main = iter((self.labeller.log_odds(vectors, vectors.lengths) > 0).tolist())
        return pa.array(
            [
                "\n\n".join([block.text for block in page if next(is_main)])
                for page in pages
            ],
            pa.string(),
        )


def _build_training_examples(
    pages: Iterable[tuple[list[Block], list[bool] | None]], config: TrainingConfig
) -> pa.RecordBatch:
    """Serialize block vectors and labels as one row per page, skipping unlabelled and oversized pages."""
    valid_pages = [
        (blocks, labels)
        for blocks, labels in pages
        if labels and len(blocks) <= config.max_blocks
    ]
    vectors = BlockVectors([blocks for blocks, _ in valid_pages])
    offsets = lengths_to_offsets(vectors.lengths)
    labels = np.array([label for _, labels in valid_pages for label in labels], bool)
    packed_vectors = to_binary_array(
        vectors[:].astype(np.float16).ravel(), offsets * FEATURE_DIM
    )
    return pa.record_batch(
        {"vectors": packed_vectors, "labels": to_binary_array(labels, offsets)}
    )


def _generate_batches(
    examples: pa.Table, config: TrainingConfig, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield length-bucketed batches indefinitely, with 50% dropout on hashed features to avoid overfitting to them."""
    if not len(examples):
        raise ValueError("there is no page to learn from")
    vectors = (
        from_binary_array(examples["vectors"], np.float16)[0]
        .reshape(-1, FEATURE_DIM)
        .astype(np.float32)
    )
    labels, offsets = from_binary_array(examples["labels"], bool)
    lengths = np.diff(offsets)
    while True:
        length_order = np.argsort(lengths * rng.uniform(0.6, 1.4, len(lengths)))
        for start in rng.permutation(range(0, len(lengths), config.batch_pages)):
            page_indices = length_order[start : start + config.batch_pages]
            row_indices = concat_ranges(offsets[page_indices], lengths[page_indices])
            batch = vectors[row_indices]
            batch[:, HASHED_COLUMNS] *= 2 * rng.integers(
                2, size=batch[:, HASHED_COLUMNS].shape, dtype=np.uint8
            )
            yield batch, lengths[page_indices], labels[row_indices]
