"""Loaders for common query inputs, built from a directory of input tables with the study's default rules.

The dictionary does not depend on the posts, so loaders that return both build them concurrently.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from spellclock.operators.activity import has_study_language
from spellclock.operators.dictionary import Dictionary
from spellclock.operators.pairing import pair_differences
from spellclock.operators.scoring import get_checked_tokens, prepare_posts, score
from spellclock.operators.vocabulary import vocabulary, with_clean_text
from spellclock.sources.archive import restore_archive
from spellclock.sources.tables import read_posts, read_table
from spellclock.sources.wordlists import read_word_tables
from spellclock.sources.workspace import (
    repartition_if_small,
    materialize,
    new_folder_path,
    run_concurrently,
)

T = TypeVar("T")


def load_archive(spark: SparkSession, data_dir: str) -> str:
    """Restore an archive from the `archive_lines` table and return its directory."""
    archive_dir = new_folder_path(spark, "archive")
    restore_archive(read_table(spark, data_dir, "archive_lines"), archive_dir)
    return archive_dir


def load_dictionary(spark: SparkSession, data_dir: str) -> Dictionary:
    """Build the dictionary from the English and Dutch word lists."""
    return Dictionary.from_word_lists(read_word_tables(spark, data_dir))


def load_with_dictionary(
    spark: SparkSession, data_dir: str, loader: Callable[[], T]
) -> tuple[T, Dictionary]:
    """Run `loader` and load the dictionary concurrently, returning both results."""
    result, dictionary = run_concurrently(
        spark, loader, lambda: load_dictionary(spark, data_dir)
    )
    return result, dictionary


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all posts tagged exactly English or Dutch and add `clean_text`, without filtering by author or time."""
    return with_clean_text(
        repartition_if_small(read_posts(spark, data_dir)).filter(
            has_study_language(exact=True)
        )
    )


def load_vocabulary(
    spark: SparkSession, data_dir: str, min_length: int = 1
) -> tuple[DataFrame, Dictionary]:
    """Return the word counts (`occurrences`) for the posts from `load_texts`, and the dictionary."""
    return load_with_dictionary(
        spark,
        data_dir,
        lambda: materialize(
            vocabulary(load_texts(spark, data_dir), min_length=min_length)
        ),
    )


def load_prepared(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, Dictionary]:
    """Return the filtered, cleaned posts with `user_id`, `time_bucket` and `columns`, and the dictionary."""
    keep_cols = ("user_id", "time_bucket", *columns)
    return load_with_dictionary(
        spark,
        data_dir,
        lambda: prepare_posts(read_posts(spark, data_dir), keep=keep_cols),
    )


def load_scored(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the scored posts with `user_id`, `time_bucket` and `columns`."""
    return score(*load_prepared(spark, data_dir, *columns))


def load_checked_tokens(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the checked tokens of filtered posts with a known hour, with `is_mistake`, `time_bucket` and `columns`."""
    cleaned_posts, dictionary = load_prepared(spark, data_dir, "hour", *columns)
    return get_checked_tokens(
        cleaned_posts.dropna(subset="hour"), dictionary, "time_bucket", *columns
    )


def load_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily differences for every pair of time buckets."""
    return pair_differences(load_scored(spark, data_dir))
