"""Scoring under the strict rules: exact language match, three time buckets, per-word cleaning, deduplicated posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.functions.clock import epoch_millis
from spellclock.operators.activity import has_study_language
from spellclock.operators.dictionary import Dictionary
from spellclock.operators.scoring import (
    join_token_verdicts,
    mistake_ratio,
    prepare_posts,
    word_counts,
    word_verdicts,
)
from spellclock.rules import STRICT_RULES
from spellclock.sources.workspace import repartition_if_small, stage_as_parquet

# Columns that must be non-null. Their order is the sort order used to choose between duplicates.
REQUIRED_COLUMNS = (
    "received_at",
    "text",
    "lang",
    "user_id",
    "timestamp_ms",
    "utc_offset",
)


def deduplicate_complete_posts(posts: DataFrame) -> DataFrame:
    """Filter to English and Dutch posts with all required fields and keep the earliest received per day and id."""
    is_valid = has_study_language(exact=True) & epoch_millis().isNotNull()
    complete_posts = posts.dropna(subset=["id", *REQUIRED_COLUMNS]).filter(is_valid)
    return (
        complete_posts.groupBy("id", "day")
        .agg(F.min(F.struct(*REQUIRED_COLUMNS)).alias("first"))
        .select("day", "id", "first.*")
    )


def prepare_strict_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate, filter and clean posts using the strict rules."""
    deduplicated_posts = stage_as_parquet(
        deduplicate_complete_posts(repartition_if_small(posts)), "first-deliveries"
    )
    return prepare_posts(
        deduplicated_posts,
        STRICT_RULES,
        keep=("user_id", "time_bucket", "time_window_count"),
    )


def score_strict_posts(cleaned_posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Score the output of `prepare_strict_posts`. Rows are unique by day and id, so no counts need merging."""
    token_verdicts = join_token_verdicts(
        cleaned_posts, word_verdicts(cleaned_posts, dictionary)
    ).withColumnRenamed("id", "tweet_id")
    counts = token_verdicts.groupBy(
        "day", "tweet_id", "user_id", "lang", "time_bucket", "time_window_count"
    ).agg(*word_counts())
    return (
        counts.filter("num_words > 0")
        .withColumn("mistake_ratio", mistake_ratio())
        .drop("num_posts")
    )
