"""Predict the intended spelling of a typo with a model trained on hand-labelled typos.

A logistic regression scores each candidate by its frequency in the posts and by the edit that turns it into the
typo. The features include the letters involved, so the model learns which keyboard keys are commonly confused.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spellclock.functions.edits import (
    strip_common_affixes,
    is_swap,
    collapse_repeated_chars,
)
from spellclock.functions.text import clean_text
from spellclock.learning.training import fit_weighted_classifier, is_held_out
from spellclock.operators.activity import has_study_language
from spellclock.operators.dictionary import WORD_KEY, Dictionary
from spellclock.operators.lookup import Lookup
from spellclock.operators.matching import candidates, with_correct_uses
from spellclock.sources.workspace import materialize

CANDIDATE_KEY = [*WORD_KEY, "correct_word"]

NUM_FEATURES = 2**13
MAX_ITERATIONS = 5000


def predict_intended_words(
    reviews: DataFrame, word_freqs: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Predict the intended word for each labelled typo that has candidates.

    Also returns the candidate count and whether the labelled word is among the candidates (`reachable`).
    `word_freqs` is the vocabulary of the posts.
    """
    typos = reviews.filter(
        F.col("is_typo") & has_study_language(exact=True)
    ).withColumns(
        {
            "word": clean_text("word"),
            "intended": clean_text("intended"),
            "held_out": is_held_out("review_id"),
        }
    )
    review_counts = typos.groupBy(*WORD_KEY).agg(F.count("*").alias("reviews"))
    candidates_df = with_correct_uses(
        candidates(review_counts.drop("reviews"), dictionary), word_freqs, dictionary
    )
    scored = _with_log_odds(
        materialize(_with_features(_with_label_counts(candidates_df, typos)))
    )

    top_candidate = F.min(
        F.struct((-F.col("merit")).alias("doubt"), "edit_distance", "correct_word")
    )["correct_word"]
    predictions = scored.groupBy(*WORD_KEY).agg(
        F.count("*").alias("num_candidates"),
        F.collect_list(F.when(F.col("is_named"), F.col("correct_word"))).alias("named"),
        top_candidate.alias("predicted_word"),
    )
    prediction_lookup = Lookup(
        review_counts.join(predictions, WORD_KEY, "left"),
        WORD_KEY,
        "reviews",
        where=F.col("num_candidates") > 0,
    )
    label_in_candidates = F.array_contains("named", F.col("intended")).eqNullSafe(True)
    return prediction_lookup.join(typos).select(
        "review_id",
        "num_candidates",
        label_in_candidates.alias("reachable"),
        "held_out",
        "predicted_word",
    )


def _with_label_counts(candidates_df: DataFrame, typos: DataFrame) -> DataFrame:
    """Add `is_named` (any label matches the candidate) and `votes` (negative and positive training label counts)."""
    label_counts = typos.groupBy(
        *WORD_KEY, F.col("intended").alias("correct_word")
    ).agg(F.count_if(~F.col("held_out")).alias("in_favour"))
    positives = F.zeroifnull("in_favour")
    negatives = F.sum(positives).over(Window.partitionBy(*WORD_KEY)) - positives
    return candidates_df.join(label_counts, CANDIDATE_KEY, "left").select(
        *candidates_df.columns,
        F.col("in_favour").isNotNull().alias("is_named"),
        F.array(negatives, positives).alias("votes")
    )


def _with_features(candidates_df: DataFrame) -> DataFrame:
    word = F.col("word")
    candidate = F.col("correct_word")
    distance = F.col("edit_distance")
    edit_cols = {
        "typed": strip_common_affixes(word, candidate),
        "replaced": strip_common_affixes(candidate, word),
        "least_distance": F.min(distance).over(Window.partitionBy(*WORD_KEY)),
    }
    typed = F.col("typed")
    replaced = F.col("replaced")
    is_repetition_error = collapse_repeated_chars(word) == collapse_repeated_chars(
        candidate
    )
    length_diff = F.length(word) - F.length(candidate)
    features = {
        "popularity": F.log(F.col("correct_uses") + 0.5),
        "shape": F.concat_ws(
            " ", distance, length_diff, is_swap(typed, replaced), is_repetition_error
        ),
        "letters": F.when(
            (distance == 1) & (length_diff == 0), F.concat(replaced, typed)
        ),
        "is_anagram": F.sort_array(F.split(word, ""))
        == F.sort_array(F.split(candidate, "")),
        "log_length": F.log(F.length(candidate)),
        "lead": F.concat_ws(" ", distance, "least_distance"),
    }
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_FEATURES
    )
    return hasher.transform(
        candidates_df.withColumns(edit_cols).withColumns(features)
    ).select(*candidates_df.columns, "features")


def _with_log_odds(candidates_df: DataFrame) -> DataFrame:
    """Add `merit`, the log odds that each candidate is the intended word, or 0 if there are no training labels."""

    def build_estimator(num_samples: int) -> LogisticRegression:
        return LogisticRegression(
            weightCol="weight",
            regParam=1 / num_samples,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )

    model = fit_weighted_classifier(build_estimator, candidates_df, CANDIDATE_KEY)
    if model is None:
        return candidates_df.withColumn("merit", F.lit(0.0))
    return model.transform(candidates_df).withColumn(
        "merit", vector_to_array("rawPrediction")[1]
    )
