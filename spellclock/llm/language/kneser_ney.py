"""Interpolated Kneser-Ney character models, counted and smoothed in Spark and stored as sorted hash arrays.

Models too large to hold in memory stay in a table and are queried with joins, with the same results.

Text is normalised to lowercase letters and marks, with word separators collapsed to a single space. Each n-gram is
bit-packed into one integer with its last symbol in the lowest bits, so a bitmask extracts its suffix and a right
shift extracts its context.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellclock.llm.arrays import (
    lookup_sorted,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_list_array,
)
from spellclock.llm.tasks import map_in_chunks, make_text_udf, iter_text_chunks
from spellclock.llm.words import encode_with_offsets
from spellclock.operators.lookup import Lookup
from spellclock.sources.workspace import (
    materialize,
    materialize_with_metrics,
    stage_as_parquet,
    with_row_ids,
)

MAX_MODELS = 10_000
# Bytes of text per batch. Counts are pre-aggregated per batch in Python before being returned to Spark.
COUNT_BATCH_BYTES = 16 * 1024 * 1024
# Clamp the discount, since estimates from tiny corpora can leave no probability mass for seen or unseen symbols.
MIN_DISCOUNT, MAX_DISCOUNT = 0.1, 0.95

# Maps (cross-entropies, symbol counts, has-letter flags) to one value per text.
ScoringFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Array]

_PARTIAL_SCORE_SCHEMA = "struct<bits: array<double>, symbols: long, has_letter: boolean, gram: array<long>, uses: array<long>>"


class NgramEncoder:
    """Encodes texts as packed n-grams. Code points are reduced by modulo to fit the symbol width; space is 0."""

    def __init__(self, order: int) -> None:
        if not 1 <= order <= 7:
            raise ValueError("the order must be from 1 to 7")
        self.order = order
        self.bits = min(63 // order, 16)
        lowercase_table = _build_lowercase_table()
        self._symbols = np.where(
            lowercase_table > 0, 1 + lowercase_table % self.mask(1), 0
        ).astype(np.uint16)

    def mask(self, length: int) -> int:
        """Return the bitmask that selects the last `length` symbols of an n-gram."""
        return (1 << self.bits * length) - 1

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each symbol, and the text offsets. Texts are left-padded with spaces."""
        symbols = self._symbols.take(
            np.frombuffer(
                encode_with_offsets(texts)[0].decode().encode("utf-32-le"), "<u4"
            )
        )
        keep_mask = symbols > 0
        keep_mask[1:] |= symbols[:-1] > 0
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        offsets -= np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        symbols = symbols[keep_mask].astype(np.int64)
        ngrams = symbols.copy()
        for lag in range(1, self.order):
            ngrams[lag:] |= symbols[:-lag] << self.bits * lag
        for prefix_len in range(1, self.order):
            ngrams[
                offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
            ] &= self.mask(prefix_len)
        return ngrams, offsets


@dataclass(frozen=True)
class NgramLevel:
    """Discounted n-gram probabilities and context backoff weights for one order of a model."""

    gram_hashes: np.ndarray
    probabilities: np.ndarray
    context_hashes: np.ndarray
    backoffs: np.ndarray


@dataclass(frozen=True)
class CharacterModels:
    """In-memory models that share an encoder. `levels` is keyed by model name, then by n-gram length."""

    alphabet: NgramEncoder
    levels: dict[str, dict[int, NgramLevel]]

    @property
    def symbols(self) -> dict[str, int]:
        """Vocabulary size (number of distinct symbols) by model name, in model order."""
        return {
            name: len(levels[1].gram_hashes) for name, levels in self.levels.items()
        }

    def marked(self, prefix: str) -> "CharacterModels":
        """Select the models whose names start with `prefix`, and strip it from their names."""
        return replace(self, levels=_select_by_prefix(self.levels, prefix))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last symbol | context) for each model and n-gram."""
        result = np.full((len(self.levels), len(ngrams)), 0.5**self.alphabet.bits)
        for length in range(1, self.alphabet.order + 1):
            suffixes = (ngrams & self.alphabet.mask(length)).view(np.uint64)
            ngram_hashes, ngram_indices = np.unique(
                mix64(suffixes), return_inverse=True
            )
            context_hashes, context_indices = np.unique(
                mix64(suffixes >> self.alphabet.bits), return_inverse=True
            )
            for row, levels in zip(result, self.levels.values()):
                if level := levels.get(length):
                    row *= lookup_sorted(
                        level.context_hashes, level.backoffs, context_hashes, 1
                    )[context_indices]
                    row += lookup_sorted(
                        level.gram_hashes, level.probabilities, ngram_hashes, 0
                    )[ngram_indices]
        return result

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy (bits per symbol) under each model, and its symbol count."""
        ngrams, offsets = self.alphabet.grams(texts)
        codes, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
        lengths = np.diff(offsets)
        total_bits = _sum_surprisal_by_text(
            -np.log2(self.probabilities(unique_ngrams)), codes, offsets
        )
        return total_bits / np.maximum(lengths, 1)[:, None], lengths

    def rate(
        self, docs: DataFrame, score_fn: ScoringFunction, schema: str
    ) -> DataFrame:
        """Score each row's `text`, returning the input row as the `doc` struct and the result as `rating`."""
        score_udf = make_text_udf(
            docs.sparkSession, partial(self._rate, score_fn), schema
        )
        return docs.select(
            F.struct("*").alias("doc"), score_udf("text").alias("rating")
        )

    def _rate(self, score_fn: ScoringFunction, texts: pa.Array) -> pa.Array:
        return score_fn(*self.cross_entropies(texts), _has_letter(texts))


@dataclass(frozen=True)
class FrequentNgrams:
    """Frequent highest-order n-grams in ascending order, with their surprisal in `bits` (one row per model)."""

    alphabet: NgramEncoder
    grams: np.ndarray
    bits: np.ndarray

    def split(self, texts: pa.Array) -> pa.Array:
        """Sum each text's surprisal over frequent n-grams (`bits`), and count its other n-grams (`gram`, `uses`)."""
        ngrams, offsets = self.alphabet.grams(texts)
        codes, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
        is_frequent = lookup_sorted(self.grams, self.grams, unique_ngrams, -1) >= 0
        surprisals = np.zeros((len(self.bits), len(unique_ngrams)))
        surprisals[:, is_frequent] = self.bits[
            :, np.searchsorted(self.grams, unique_ngrams[is_frequent])
        ]
        lengths = np.diff(offsets)
        rare_keys, rare_counts = np.unique(
            (lengths_to_parent_indices(lengths) << 32 | codes)[~is_frequent[codes]],
            return_counts=True,
        )
        rare_offsets = np.searchsorted(rare_keys >> 32, np.arange(len(offsets)))
        columns = {
            "bits": to_list_array(
                _sum_surprisal_by_text(surprisals, codes, offsets).ravel(),
                np.arange(len(offsets)) * len(self.bits),
            ),
            "symbols": lengths,
            "has_letter": _has_letter(texts),
            "gram": to_list_array(unique_ngrams[rare_keys & 0xFFFFFFFF], rare_offsets),
            "uses": to_list_array(rare_counts, rare_offsets),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


@dataclass(frozen=True)
class StoredModels:
    """Table-backed models. Tasks hold the surprisals of frequent n-grams in memory and look up the rest with joins.

    Attributes:
        symbols: Vocabulary size (number of distinct symbols) by model name, in model order.
        entries: The count (`uses`) and discounted `probability` of each `gram`, per `model` and `length`.
        max_entries: Maximum number of surprisal values a task holds in memory. Does not affect results.
    """

    alphabet: NgramEncoder
    symbols: dict[str, int]
    entries: DataFrame
    max_entries: int

    def marked(self, prefix: str) -> "StoredModels":
        """Select the models whose names start with `prefix`, and strip it from their names."""
        entries = self.entries.where(F.col("model").startswith(prefix))
        renamed_entries = entries.withColumn(
            "model", F.substr("model", F.lit(len(prefix) + 1))
        )
        return replace(
            self,
            symbols=_select_by_prefix(self.symbols, prefix),
            entries=renamed_entries,
        )

    def surprises(self, ngrams: DataFrame) -> DataFrame:
        """Add `bits`, the surprisal of each n-gram's last symbol under each model. `gram` values must be distinct."""
        ngram_probs = self._with_chances(ngrams, self.alphabet.order)
        return ngram_probs.select(
            *ngrams.columns,
            F.transform("chances", lambda prob: -F.log2(prob)).alias("bits"),
        )

    def common_grams(self) -> FrequentNgrams:
        """Collect the most frequent n-grams, up to `max_entries` surprisal values across all models."""
        highest_order = self.entries.where(F.col("length") == self.alphabet.order)
        counts = materialize(
            highest_order.groupBy("gram").agg(F.sum("uses").alias("uses"))
        )
        frequent_ngrams = _select_most_frequent(
            counts, self.max_entries // len(self.symbols)
        ).select("gram")
        table = self.surprises(frequent_ngrams).toArrow().sort_by("gram")
        surprisals = (
            pc.list_flatten(table["bits"]).to_numpy().reshape(-1, len(self.symbols))
        )
        return FrequentNgrams(self.alphabet, table["gram"].to_numpy(), surprisals.T)

    def rate(
        self, docs: DataFrame, score_fn: ScoringFunction, schema: str
    ) -> DataFrame:
        """Score each row's `text`, returning the input row as the `doc` struct and the result as `rating`."""
        n_models = len(self.symbols)

        @F.arrow_udf(schema)
        def score_udf(
            total_bits: pa.Array, symbol_counts: pa.Array, has_letter: pa.Array
        ) -> pa.Array:
            totals = pc.list_flatten(total_bits).to_numpy().reshape(-1, n_models)
            lengths = symbol_counts.to_numpy()
            return score_fn(
                totals / np.maximum(lengths, 1)[:, None],
                lengths,
                has_letter.to_numpy(zero_copy_only=False),
            )

        indexed_docs = with_row_ids(docs.select(F.struct("*").alias("doc")))
        partial_score_udf = make_text_udf(
            docs.sparkSession, self.common_grams().split, _PARTIAL_SCORE_SCHEMA
        )
        texts = indexed_docs.select("row", "doc.text")
        partial_scores = materialize(
            texts.select("row", partial_score_udf("text").alias("part")).select(
                "row", "part.*"
            )
        )
        rare_ngrams = partial_scores.select(
            "row", F.inline(F.arrays_zip("gram", "uses"))
        )
        doc_frequencies = materialize(
            rare_ngrams.groupBy("gram").agg(F.count("*").alias("rows"))
        )
        rare_surprisals = Lookup(
            self.surprises(doc_frequencies), ["gram"], "rows"
        ).join(rare_ngrams)
        surprisal_sums = F.array(
            *(F.sum(F.col("uses") * F.col("bits")[model]) for model in range(n_models))
        )
        rare_totals = rare_surprisals.groupBy("row").agg(surprisal_sums.alias("rest"))
        total_bits = F.coalesce(
            F.zip_with("bits", "rest", lambda frequent, rare: frequent + rare), "bits"
        )
        scores = partial_scores.join(rare_totals, "row", "left").select(
            "row", score_udf(total_bits, "symbols", "has_letter").alias("rating")
        )
        return indexed_docs.join(scores, "row").drop("row")

    def _with_chances(self, ngrams: DataFrame, length: int) -> DataFrame:
        """Add per-model interpolated probabilities (`chances`) to distinct n-grams of the given length.

        Skew is bounded because no join key has more rows than there are symbols.
        """
        if not length:
            return ngrams.withColumn(
                "chances",
                F.array_repeat(F.lit(0.5**self.alphabet.bits), len(self.symbols)),
            )

        def collect_by_model(value_col: str) -> Column:
            return F.map_from_entries(
                F.collect_list(F.struct("model", F.col(value_col).cast("float")))
            ).alias(value_col)

        def interpolate(model: Column, lower_order_prob: Column) -> Column:
            backoff, probability = (
                F.try_element_at(name, model).cast("double")
                for name in ("backoff", "probability")
            )
            return lower_order_prob * F.coalesce(backoff, F.lit(1.0)) + F.coalesce(
                probability, F.lit(0.0)
            )

        level = self.entries.where(F.col("length") == length)
        context = F.shiftright("gram", self.alphabet.bits)
        suffix = F.expr(f"gram & {self.alphabet.mask(length - 1)}")
        backoff_weight = F.greatest(
            1 - F.sum("probability"), F.lit(sys.float_info.epsilon)
        )
        backoffs = level.groupBy(context.alias("context"), "model").agg(
            backoff_weight.alias("backoff")
        )
        lower_order = self._with_chances(
            ngrams.select(suffix.alias("gram")).distinct(), length - 1
        )
        return (
            ngrams.withColumns({"context": context, "suffix": suffix})
            .join(
                level.groupBy("gram").agg(collect_by_model("probability")),
                "gram",
                "left",
            )
            .join(
                backoffs.groupBy("context").agg(collect_by_model("backoff")),
                "context",
                "left",
            )
            .join(lower_order.toDF("suffix", "lower"), "suffix")
            .select(
                *ngrams.columns,
                F.zip_with(F.lit(list(self.symbols)), "lower", interpolate).alias(
                    "chances"
                ),
            )
        )


def count_ngrams(texts: DataFrame, encoder: NgramEncoder) -> DataFrame:
    """Count the highest-order n-grams in `text` per `model`, returning `model`, `gram` and the count `uses`."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for model in batch["model"].unique():
            model_texts = batch["text"].filter(pc.equal(batch["model"], model))
            chunk_counts = pa.concat_arrays(
                [
                    pc.value_counts(encoder.grams(model_texts[chunk])[0])
                    for chunk in iter_text_chunks(model_texts)
                ]
            )
            ngrams, codes = np.unique(
                chunk_counts.field("values").to_numpy(), return_inverse=True
            )
            ngram_counts = np.bincount(
                codes, chunk_counts.field("counts").to_numpy()
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "model": pa.repeat(model, len(ngrams)),
                    "gram": ngrams,
                    "uses": ngram_counts,
                }
            )

    counts = map_in_chunks(
        texts,
        count_batch,
        "model string, gram long, uses long",
        limit=COUNT_BATCH_BYTES,
    )
    return counts.groupBy("model", "gram").agg(F.sum("uses").alias("uses"))


def estimate_models(
    counts: DataFrame, encoder: NgramEncoder, max_entries: int
) -> CharacterModels | StoredModels:
    """Apply Kneser-Ney smoothing to the output of `count_ngrams`.

    N-grams are never pruned. Models are held in memory up to `max_entries` total entries, and in a table otherwise.
    """
    counts = materialize(counts)
    levels = [
        counts.select(
            "model",
            "gram",
            "uses",
            F.col("uses").alias("n"),
            F.lit(encoder.order).alias("length"),
        )
    ]
    for length in range(encoder.order - 1, 0, -1):
        suffixes = levels[-1].groupBy(
            "model", F.col("gram").bitwiseAND(encoder.mask(length)).alias("gram")
        )
        levels.append(
            suffixes.agg(
                F.sum("uses").alias("uses"),
                F.count("*").alias("n"),
                F.lit(length).alias("length"),
            )
        )
    context_window = Window.partitionBy(
        "model", "length", F.shiftright("gram", encoder.bits)
    )
    entries, metrics = materialize_with_metrics(
        reduce(DataFrame.unionByName, levels).withColumn(
            "total", F.sum("n").over(context_window)
        ),
        models=F.approx_count_distinct("model"),
        entries=F.count("*"),
    )
    if metrics["models"] > MAX_MODELS:
        raise ValueError(
            f"about {metrics['models']} different labels are too many to be languages"
        )

    n_singletons = F.count_if(F.col("n") == 1)
    n_doubletons = F.count_if(F.col("n") == 2)
    discount = F.least(
        F.greatest(
            F.try_divide(n_singletons, n_singletons + 2 * n_doubletons),
            F.lit(MIN_DISCOUNT),
        ),
        F.lit(MAX_DISCOUNT),
    )
    discounts = entries.groupBy("model", "length").agg(discount.alias("discount"))
    entries = entries.join(F.broadcast(materialize(discounts)), ["model", "length"])
    probability = (F.col("n") - F.col("discount")) / F.col("total")
    smoothed = entries.select(
        "model", "length", "gram", "uses", probability.alias("probability")
    )
    if metrics["entries"] > max_entries:
        vocab_sizes = smoothed.where("length = 1").groupBy("model").count().collect()
        return StoredModels(
            encoder,
            dict(sorted(vocab_sizes)),
            stage_as_parquet(smoothed, "character-models"),
            max_entries,
        )
    models: dict[str, dict[int, NgramLevel]] = {}
    entries_pdf = smoothed.drop("uses").toArrow().to_pandas(strings_to_categorical=True)
    for (model, length), rows in entries_pdf.groupby(
        ["model", "length"], observed=True
    ):
        models.setdefault(model, {})[length] = _build_level(
            rows["gram"].to_numpy(), rows["probability"].to_numpy(), encoder
        )
    return CharacterModels(encoder, dict(sorted(models.items())))


def _select_most_frequent(ngrams: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest `uses`. Tied rows are either all included or all excluded."""
    for frequency, n_tied in (
        ngrams.groupBy("uses").count().orderBy(F.desc("uses")).toLocalIterator()
    ):
        if n_tied > limit:
            return ngrams.where(F.col("uses") > frequency)
        limit -= n_tied
    return ngrams


def _select_by_prefix(by_name: dict, prefix: str) -> dict:
    return {
        name.removeprefix(prefix): value
        for name, value in by_name.items()
        if name.startswith(prefix)
    }


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _sum_surprisal_by_text(
    surprisals: np.ndarray, codes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the total surprisal per text and model. `codes` indexes the columns of `surprisals`."""
    lengths = np.diff(offsets)
    total_bits = np.zeros((len(lengths), len(surprisals)))
    for model_totals, model_surprisals in zip(total_bits.T, surprisals):
        model_totals[lengths > 0] = np.add.reduceat(
            model_surprisals.take(codes), offsets[:-1][lengths > 0]
        )
    return total_bits


def _build_level(
    ngrams: np.ndarray, probabilities: np.ndarray, encoder: NgramEncoder
) -> NgramLevel:
    sort_indices = np.argsort(mix64(ngrams.view(np.uint64)))
    ngrams = ngrams.view(np.uint64)[sort_indices]
    probabilities = probabilities[sort_indices]
    context_hashes, context_indices = np.unique(
        mix64(ngrams >> encoder.bits), return_inverse=True
    )
    backoffs = np.maximum(
        1 - np.bincount(context_indices, probabilities), np.finfo(float).eps
    )
    return NgramLevel(
        mix64(ngrams),
        probabilities.astype(np.float32),
        context_hashes,
        backoffs.astype(np.float32),
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping Unicode letters and marks to their lowercase code point, and all others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
            for char in characters
        ]
    )
