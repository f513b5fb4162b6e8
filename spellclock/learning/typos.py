"""A classifier trained on manual labels to distinguish typos from valid words missing from the dictionary.

A random forest scores each word using its frequency in the posts, its edit-distance neighbours in the dictionary,
whether it is composed of dictionary words, and how typical its character trigrams are of the language.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.functions.edits import is_swap, collapse_repeated_chars
from spellclock.learning.training import fit_weighted_classifier, is_held_out
from spellclock.operators.activity import has_study_language
from spellclock.operators.dictionary import WORD_KEY, Dictionary
from spellclock.operators.lookup import Lookup
from spellclock.operators.matching import with_correct_uses
from spellclock.operators.neighbours import find_neighbours
from spellclock.sources.workspace import materialize


def score_typos(
    reviews: DataFrame, word_counts: DataFrame, dictionary: Dictionary, seed: int = 0
) -> DataFrame:
    """Predict the probability that each labelled word is a typo. `word_counts` is the vocabulary of the posts."""
    reviews = reviews.filter(
        has_study_language(exact=True) & (F.col("word") != "")
    ).withColumns({"word": F.lower("word"), "held_out": is_held_out("review_id")})
    train_label = F.when(~F.col("held_out"), F.col("is_typo"))
    words = reviews.groupBy(*WORD_KEY).agg(
        F.count("*").alias("reviews"),
        F.array(F.count_if(~train_label), F.count_if(train_label)).alias("votes"),
    )
    scored_words = _with_typo_score(
        materialize(_with_word_features(materialize(words), word_counts, dictionary)),
        seed,
    )
    score_lookup = Lookup(
        scored_words.select(*WORD_KEY, "reviews", "typo_score"), WORD_KEY, "reviews"
    )
    return score_lookup.join(reviews).select(
        "review_id",
        "is_typo",
        "held_out",
        "typo_score",
        (F.col("typo_score") >= 0.5).alias("predicted"),
    )


def _with_typo_score(words: DataFrame, seed: int) -> DataFrame:
    """Fit a random forest and add its `typo_score`, defaulting to 0.5 if there are no training labels."""
    forest = RandomForestClassifier(
        weightCol="weight", numTrees=30, maxDepth=8, minInstancesPerNode=3, seed=seed
    )
    model = fit_weighted_classifier(lambda num_examples: forest, words, WORD_KEY)
    if model is None:
        return words.withColumn("typo_score", F.lit(0.5))
    return model.transform(words).withColumn(
        "typo_score", 1 - vector_to_array("probability")[0]
    )


def _with_word_features(
    words: DataFrame, word_counts: DataFrame, dictionary: Dictionary
) -> DataFrame:
    keys = words.select(*WORD_KEY)
    enriched_df = dictionary.mark_listed(words).join(word_counts, WORD_KEY, "left")
    for features_df in (
        _edit_distance_features(keys, word_counts, dictionary),
        _morphology_features(keys, dictionary),
        _trigram_features(keys, dictionary),
    ):
        enriched_df = enriched_df.join(features_df, WORD_KEY, "left")
    features = [
        *(F.col(name) for name in enriched_df.columns if name not in words.columns),
        F.length("word"),
        F.length("word") - F.length(collapse_repeated_chars("word")),
        (F.zeroifnull("occurrences") + 0.5) / (F.zeroifnull("neighbour_uses") + 0.5),
    ]
    feature_array = F.array(
        *(F.coalesce(feature.cast("double"), F.lit(-1.0)) for feature in features)
    )
    return enriched_df.select(
        *words.columns, array_to_vector(feature_array).alias("features")
    )


def _edit_distance_features(
    words: DataFrame, word_counts: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Compute features from each word's dictionary neighbours: edit distance, edit types and neighbour frequency."""
    word = F.col("word")
    candidate = F.col("correct_word")
    distance = F.col("edit_distance")
    neighbours = with_correct_uses(
        find_neighbours(words, dictionary, 2).filter(distance > 0),
        word_counts,
        dictionary,
    )
    return (
        neighbours.withColumn("is_swap", is_swap(word, candidate))
        .groupBy(*WORD_KEY)
        .agg(
            F.min(distance).alias("distance"),
            F.bool_or("is_swap").alias("has_swap"),
            F.bool_or((distance == 1) & ~word.startswith(candidate)).alias(
                "has_inner_edit"
            ),
            F.max(
                F.when((distance == 1) | F.col("is_swap"), F.col("correct_uses"))
            ).alias("neighbour_uses"),
        )
    )


def _morphology_features(words: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute features indicating whether a word is a dictionary stem plus a common suffix or another dictionary word."""
    split_positions = F.sequence(
        F.lit(1),
        F.greatest(F.least(F.length("word") - 1, F.lit(dictionary.longest)), F.lit(1)),
    )
    splits = words.withColumn("cut", F.explode(split_positions)).withColumn(
        "stem", F.left("word", "cut")
    )
    stem_matches = dictionary.join(
        splits, dictionary.words.toDF("lang", "stem"), ["lang", "stem"], "left_semi"
    )
    stem_matches = materialize(
        stem_matches.withColumn("ending", F.substr("word", F.col("cut") + 1))
    )
    suffixes = dictionary.mark_listed(
        stem_matches.groupBy("lang", F.col("ending").alias("word")).count()
    )
    suffixes = suffixes.withColumnRenamed("word", "ending").withColumn(
        "sharers", F.col("count")
    )
    return (
        Lookup(suffixes, ["lang", "ending"], "count")
        .join(stem_matches)
        .groupBy(*WORD_KEY)
        .agg(
            F.max("sharers").alias("ending_sharers"),
            F.bool_or("is_listed").alias("is_compound"),
            F.max("cut").alias("stem_length"),
            F.min(F.length("ending")).alias("ending_length"),
        )
    )


def _trigram_features(words: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute the dictionary frequency of each word's rarest character trigram, since typos tend to contain rare ones."""
    trigram_counts = (
        dictionary.words.select("lang", _explode_trigrams())
        .groupBy("lang", "trigram")
        .count()
    )
    word_trigrams = dictionary.join(
        words.select("*", _explode_trigrams()),
        trigram_counts,
        ["lang", "trigram"],
        "left",
        rows_per_word=dictionary.mean_length,
    )
    return word_trigrams.groupBy(*WORD_KEY).agg(
        F.min(F.zeroifnull("count")).alias("rarest_trigram")
    )


def _explode_trigrams() -> Column:
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    return F.explode(F.regexp_extract_all(padded, F.lit("(?=(...))"), 1)).alias(
        "trigram"
    )
