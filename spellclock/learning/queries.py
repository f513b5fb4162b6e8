"""Queries that train and apply a model. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from spellclock.inputs import (
    load_checked_tokens,
    load_prepared,
    load_texts,
    load_vocabulary,
)
from spellclock.learning import (
    context,
    intended,
    language,
    mixed_model,
    regression,
    rhythms,
    time_zones,
    typos,
)
from spellclock.operators.vocabulary import with_clean_text
from spellclock.sources.tables import read_posts, read_table
from spellclock.sources.workspace import repartition_if_small


def predict_post_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's language, for use when its language tag is missing or unreliable.

    Returns one row per post with an author and at least three tokens, classified as `en`, `nl` or `other`. Tags of
    `held_out` users are excluded from training.
    """
    return language.predict_languages(
        with_clean_text(repartition_if_small(read_posts(spark, data_dir)))
    )


def predict_utc_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's UTC offset, since users who do not report one are excluded from the study.

    Returns one row per user with at least ten timestamped posts. Offsets of `held_out` users are excluded from training.
    """
    return time_zones.predict_offsets(read_posts(spark, data_dir))


def cluster_daily_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by chronotype, since the same hour is not equally tiring for early and late types.

    Returns one row per user with at least twenty timestamped posts, with their cluster (one of four) and centroid distance.
    """
    return rhythms.cluster_rhythms(read_posts(spark, data_dir))


def predict_typo_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a word is a typo rather than a valid word missing from the dictionary.

    Returns one row per manual label in English or Dutch. The `held_out` labels are excluded from training.
    """
    return typos.score_typos(
        read_table(spark, data_dir, "word_reviews"), *load_vocabulary(spark, data_dir)
    )


def predict_intended_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely intended word for each typo, which is not necessarily the closest spelling.

    Returns one row per manually labelled typo that has a candidate. The `held_out` labels are excluded from training.
    """
    return intended.predict_intended_words(
        read_table(spark, data_dir, "word_reviews"), *load_vocabulary(spark, data_dir)
    )


def detect_real_word_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typos that pass the spell checker because they spell another valid word, such as "form" for "from".

    Returns one row per language and time bucket. Only errors detectable from adjacent words are found, so the rate
    is suitable for comparisons but not as an absolute measure.
    """
    cleaned_df, dictionary = load_prepared(spark, data_dir)
    errors = context.find_real_word_errors(
        cleaned_df, load_texts(spark, data_dir), dictionary
    )
    return context.count_real_word_errors(errors, cleaned_df, dictionary)


def list_real_word_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the suspected typos counted by `detect_real_word_errors` for manual review.

    Returns one row per token, with its adjacent words, the intended word (`meant`) and the `odds` in favour of that word.
    """
    cleaned_df, dictionary = load_prepared(spark, data_dir)
    errors = context.find_real_word_errors(
        cleaned_df, load_texts(spark, data_dir), dictionary
    )
    return errors.withColumnRenamed("id", "tweet_id")


def learn_mistake_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of time of day on the odds of a mistake using logistic regression.

    Returns one row per term. The model controls for language, account type and word length, with morning as the
    reference category.
    """
    return regression.estimate_odds_ratios(
        load_checked_tokens(spark, data_dir, "verified")
    )


def mixed_effects_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of time of day on mistake probability, controlling for user and word.

    Returns one row per time bucket, with its effect relative to morning and a standard error that accounts for
    repeated users and words.
    """
    cleaned_df, dictionary = load_prepared(spark, data_dir, "hour")
    return mixed_model.fit_crossed_effects(
        mixed_model.build_token_observations(
            cleaned_df.dropna(subset="hour"), dictionary
        )
    )
