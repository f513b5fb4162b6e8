"""Funnel report showing which rule, if any, drops each input row from the study."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.functions.shares import share_of_group
from spellclock.operators.activity import (
    eligible_posts,
    has_study_language,
    window_coverage,
)
from spellclock.operators.dictionary import Dictionary
from spellclock.operators.scoring import aggregate_post_counts, word_verdicts
from spellclock.rules import DEFAULT_RULES, StudyRules


def count_drop_reasons(
    posts: DataFrame,
    cleaned_posts: DataFrame,
    dictionary: Dictionary,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Count rows and users per day and outcome, which is either the first rule that drops the row or `scored`.

    `cleaned_posts` must be the output of `prepare_posts` for the same `posts` and `rules`.
    """
    ineligible_reason = (
        F.when(
            F.col("id").isNull() & F.col("text").isNull() & F.col("user_id").isNull(),
            "not_a_post",
        )
        .when(
            F.col("lang").isNull() | ~has_study_language(rules.exact_languages),
            "language",
        )
        .when(F.col("utc_offset").isNull(), "no_offset")
        .when(F.col("user_id").isNull(), "no_user")
    )
    ineligible_posts = posts.withColumns(
        {"outcome": ineligible_reason, "num_posts": F.lit(1)}
    ).dropna(subset="outcome")

    coverage = window_coverage(eligible_posts(posts, rules.exact_languages))
    low_activity_users = coverage.filter(
        F.col("time_window_count") < rules.min_buckets
    ).withColumn("outcome", F.lit("few_buckets"))

    counts = aggregate_post_counts(
        cleaned_posts,
        word_verdicts(cleaned_posts, dictionary, rules.match),
        rules.match,
    )
    scoring_outcome = (
        F.when(F.col("id").isNull(), "no_id")
        .when(F.col("num_words").isNull(), "no_checked_word")
        .otherwise("scored")
    )
    active_posts = counts.join(cleaned_posts, "left").withColumns(
        {"outcome": scoring_outcome, "num_posts": F.lit(1)}
    )

    columns = ("day", "outcome", "user_id", "num_posts")
    outcomes = (
        ineligible_posts.select(*columns)
        .union(low_activity_users.select(*columns))
        .union(active_posts.select(*columns))
    )
    totals = outcomes.groupBy("day", "outcome").agg(
        F.sum("num_posts").alias("num_posts"),
        F.count_distinct("user_id").alias("num_users"),
    )
    return totals.withColumn("share", share_of_group("num_posts", "day"))
