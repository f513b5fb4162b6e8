"""Language identification by minimum per-symbol cross-entropy, with rejection of out-of-distribution texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.llm.arrays import sigmoid, to_list_array
from spellclock.llm.language.kneser_ney import (
    NgramEncoder,
    CharacterModels,
    StoredModels,
    count_ngrams,
    estimate_models,
)
from spellclock.llm.tasks import sanitize_text
from spellclock.sources.workspace import repartition_if_small

UNDETERMINED = "und"
# Hold out one in N texts from the trial models for calibration. Splitting by text hash keeps duplicates together.
CALIBRATION_MODULUS = 10
# Cross-entropy is noisy for short texts, so it may exceed the rejection threshold by this many standard errors. The
# standard deviation of per-symbol surprisal is roughly equal to its mean.
STANDARD_ERRORS = 4

_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
)
# A model name is one of these prefixes followed by the language.
_FINAL, _TRIAL = "F", "T"


@dataclass(frozen=True)
class Calibration:
    """Per-language `typical` cross-entropy and rejection thresholds (`limits`), in bits per symbol and model order."""

    languages: list[str]
    typical: np.ndarray
    limits: np.ndarray
    keep_share: float

    def judge(
        self, entropies: np.ndarray, lengths: np.ndarray, has_letter: np.ndarray
    ) -> pa.Array:
        """Return a prediction for each text, given its cross-entropy under each model and its symbol count."""
        is_scorable = has_letter & bool(self.languages)
        lang_indices = np.full(len(lengths), len(self.limits))
        cross_entropy = np.zeros(len(lengths))
        score = np.zeros(len(lengths))
        rejected = ~is_scorable
        if is_scorable.any():
            entropies = entropies[is_scorable]
            lengths = lengths[is_scorable]
            best_model = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            posterior = 1 / np.exp2(
                (min_entropy[:, None] - entropies) * lengths[:, None]
            ).sum(axis=1)
            typical_entropy = self.typical[best_model]
            thresholds = self.limits[
                best_model
            ] + STANDARD_ERRORS * typical_entropy / np.sqrt(np.maximum(lengths, 1))
            margin = (thresholds - min_entropy) / np.maximum(
                thresholds - typical_entropy, 1e-6
            )
            score[is_scorable] = posterior * sigmoid(
                margin * math.log(self.keep_share / (1 - self.keep_share))
            )
            (
                lang_indices[is_scorable],
                cross_entropy[is_scorable],
                rejected[is_scorable],
            ) = (best_model, min_entropy, margin < 0)
        columns = [
            pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            score,
            pa.array(cross_entropy, mask=~is_scorable),
        ]
        return pa.StructArray.from_arrays(
            [*columns, rejected], ["lang_pred", "score", "cross_entropy", "rejected"]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a Kneser-Ney model and a cross-entropy rejection threshold for each language."""

    models: CharacterModels | StoredModels
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        keep_share: float = 0.999,
        max_entries: int = 4_000_000,
    ) -> "LanguageIdentifier":
        """Train on the full `text` of every row with a non-null `lang`.

        Thresholds are calibrated by evaluating trial models on a 10% holdout set. Each language's threshold is the
        midpoint of the median in-language and out-of-language cross-entropies, raised if needed to accept `keep_share`
        of the in-language texts. Without out-of-language texts, a baseline derived from uniformly random letters of
        the language is used instead.

        Rows with no label or no letters do not contribute, and duplicate rows are counted each time. N-grams are
        never pruned. Models with more than `max_entries` entries in total are queried with joins, which is slower but
        gives the same results.
        """
        labelled_docs = repartition_if_small(
            docs.filter(F.col("lang").isNotNull()).select(
                F.col("lang").cast("string"), sanitize_text()
            )
        )
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_MODULUS)) == 0
        encoder = NgramEncoder(order)
        model_name = F.concat(
            F.when(is_holdout, _FINAL).otherwise(_TRIAL), "lang"
        ).alias("model")
        target_models = F.array_distinct(
            F.array("model", F.overlay("model", F.lit(_FINAL), 1))
        )
        counts = count_ngrams(
            labelled_docs.select(model_name, "text"), encoder
        ).withColumn("model", F.explode(target_models))
        all_models = estimate_models(
            counts.groupBy("model", "gram").agg(F.sum("uses").alias("uses")),
            encoder,
            max_entries,
        )
        final_models = all_models.marked(_FINAL)
        trial_models = all_models.marked(_TRIAL)

        quantiles = _compute_entropy_quantiles(
            trial_models, labelled_docs.filter(is_holdout), [0.5, keep_share]
        )
        typical_entropies, thresholds = [], []
        for language, vocab_size in final_models.symbols.items():
            uniform_entropy = math.log2(vocab_size + 1)
            in_lang_median, in_lang_upper = quantiles.get(
                (language, True), [uniform_entropy / 2] * 2
            )
            out_lang_median, _ = quantiles.get(
                (language, False), [2 * uniform_entropy] * 2
            )
            typical_entropies.append(in_lang_median)
            thresholds.append(
                max(in_lang_upper, (in_lang_median + out_lang_median) / 2)
            )
        return cls(
            final_models,
            Calibration(
                list(final_models.symbols),
                np.array(typical_entropies),
                np.array(thresholds),
                keep_share,
            ),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score`, `cross_entropy` (bits per symbol) and `rejected` for each input row.

        The score is the posterior of the best language times the probability that the text is in any trained language.
        That probability is `keep_share` at the typical cross-entropy and 0.5 at the rejection threshold. Rejected
        texts keep their prediction. Ties go to the language that sorts first.

        Null texts and texts with no letters are labelled `und`, scored 0 and rejected, as are all texts if no language
        was trained. Texts are never truncated. IDs are passed through, so they may be null or duplicated. Other
        columns are ignored, and empty input produces an empty result.
        """
        return self._judged(docs.select("doc_id", "text")).select(
            "doc.doc_id", "rating.*"
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that `identify` rejects, preserving all columns."""
        return self._judged(docs).filter(~F.col("rating.rejected")).select("doc.*")

    def _judged(self, docs: DataFrame) -> DataFrame:
        return self.models.rate(
            repartition_if_small(docs), self.calibration.judge, _PREDICTION_SCHEMA
        )


def _compute_entropy_quantiles(
    models: CharacterModels | StoredModels,
    labelled_docs: DataFrame,
    quantile_levels: list[float],
) -> dict[tuple[str, bool], list[float]]:
    """Compute each model's cross-entropy quantiles for in-language (True) and out-of-language (False) texts.

    Only texts whose label matches the prediction are included, so that label noise cannot inflate a threshold.
    """
    languages = list(models.symbols)
    if not languages:
        return {}
    entropies = F.col("bits")
    label_index = (F.array_position(F.lit(languages), F.col("doc.lang")) - 1).cast(
        "int"
    )
    scored_docs = models.rate(labelled_docs, _entropy_lists, "array<double>")
    doc_entropies = scored_docs.select(
        label_index.alias("own"), F.col("rating").alias("bits")
    )
    matches_label = (F.get(entropies, "own") == F.array_min(entropies)) & (
        F.array_min(entropies) > 0
    )
    rows = (
        doc_entropies.select(
            "own",
            F.posexplode_outer(F.when(matches_label, entropies)).alias(
                "model", "entropy"
            ),
        )
        .groupBy("model", F.col("model") == F.col("own"))
        .agg(F.percentile(F.round("entropy", 2), quantile_levels))
        .collect()
    )
    return {
        (languages[model], is_in_lang): values
        for model, is_in_lang, values in rows
        if model is not None
    }


def _entropy_lists(entropies: np.ndarray, *_: np.ndarray) -> pa.Array:
    return to_list_array(
        entropies.ravel(), np.arange(len(entropies) + 1) * entropies.shape[1]
    )
