"""Language identification for posts using multinomial naive Bayes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.functions.text import tokens
from spellclock.learning.training import is_held_out
from spellclock.rules import LANGUAGES
from spellclock.sources.workspace import materialize_with_metrics, with_row_ids

LABELS = (*LANGUAGES, "other")

# Words and suffixes are hashed into this many features, which caps the model size at about 15 MB.
NUM_FEATURES = 2**18
SMOOTHING = 0.1

# Log probabilities are summed in fixed point, so identical texts score the same regardless of summation order.
FIXED_POINT_SCALE = 1_000_000


def predict_languages(cleaned_df: DataFrame, min_tokens: int = 3) -> DataFrame:
    """Classify posts as `en`, `nl` or `other`, training on the language tags of users outside the holdout set.

    Training is a single aggregation and assumes a uniform class prior.
    """
    lang = F.col("lang")
    label = F.when(lang.isin(*LANGUAGES), lang).when(
        lang.rlike(r"\A[a-z]{2}\z"), "other"
    )
    metadata_cols = ["day", "id", "user_id", "label", "held_out"]
    labelled_df = cleaned_df.dropna(subset="user_id").withColumns(
        {"label": label, "held_out": is_held_out("user_id")}
    )
    posts = with_row_ids(
        labelled_df.select(*metadata_cols, tokens("clean_text").alias("words"))
    )
    words = posts.filter(F.size("words") >= min_tokens).withColumn(
        "word", F.explode("words")
    )
    features = words.withColumn("feature", F.explode(_extract_features(F.col("word"))))

    feature_counts, class_totals = materialize_with_metrics(
        features.filter(F.col("label").isNotNull() & ~F.col("held_out"))
        .groupBy("feature")
        .agg(*(F.count_if(F.col("label") == name).alias(name) for name in LABELS)),
        **{name: F.zeroifnull(F.sum(name)) for name in LABELS},
    )
    min_probability = SMOOTHING / max(1, *class_totals.values())
    model = feature_counts.select(
        "feature",
        *(
            (
                FIXED_POINT_SCALE
                * F.log(F.col(name) / max(class_totals[name], 1) + min_probability)
            )
            .cast("long")
            .alias(name)
            for name in LABELS
        ),
    )

    scores = (
        features.join(F.broadcast(model), "feature", "left")
        .groupBy("row", *metadata_cols)
        .agg(F.array(*(F.sum(F.zeroifnull(name)) for name in LABELS)).alias("scores"))
        .withColumn("best", F.array_max("scores"))
    )
    predicted = F.element_at(
        F.lit(list(LABELS)), F.array_position("scores", F.col("best")).cast("int")
    )
    confidence = 1 / sum(
        F.exp((F.col("scores")[i] - F.col("best")) / FIXED_POINT_SCALE)
        for i in range(len(LABELS))
    )
    return scores.select(
        *metadata_cols, predicted.alias("predicted"), confidence.alias("confidence")
    )


def _extract_features(word: Column) -> Column:
    """Return hashed features for the word and its two-character suffix, which generalises to unseen words."""
    hashes = F.hash(word), F.hash(F.lit("ending"), F.substring(word, -2, 2))
    return F.array(*(F.pmod(value, NUM_FEATURES) for value in hashes))
