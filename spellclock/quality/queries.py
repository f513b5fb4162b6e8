"""Data quality queries on the input. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from spellclock.inputs import load_dictionary, load_prepared
from spellclock.quality import accounts, archive_health, funnel, offsets, texts
from spellclock.sources.tables import read_posts, read_table
from spellclock.sources.workspace import repartition_if_small, new_folder_path


def validate_archive_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the raw lines in each day folder as posts, notices, blank lines or malformed records.

    Returns one row per folder and kind. Malformed lines and lines from unexpected files are copied for inspection to
    `quarantine` under `output`, or to a new folder if `output` is not set.
    """
    lines = repartition_if_small(read_table(spark, data_dir, "archive_lines"))
    return archive_health.validate_lines(
        lines,
        f"{output}/quarantine" if output else new_folder_path(spark, "quarantine"),
    )


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps of more than ten minutes in the archive.

    Returns one row per gap, with the size of the delivery that ended it. A gap can cause activity in a time bucket
    to be undercounted.
    """
    return archive_health.find_ingestion_gaps(read_posts(spark, data_dir))


def filter_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows dropped by each of the study's filters.

    Returns one row per day and reason: the first rule that drops a row, or `scored`. Each day's shares sum to 1, so
    every row is accounted for.
    """
    return funnel.count_drop_reasons(
        read_posts(spark, data_dir), *load_prepared(spark, data_dir)
    )


def fill_missing_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing UTC offsets so that the affected posts do not have to be dropped.

    Returns one row per affected post that has an author. `origin` indicates whether the offset comes from an `earlier`
    or `later` post by that author, and is `none` if no offset is available.
    """
    return offsets.impute_offsets(read_posts(spark, data_dir))


def implausible_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported UTC offsets that are likely to put posts in the wrong time bucket.

    Returns one row per time zone and offset flagged as `impossible` or `unlike_zone`, with post and user counts.
    """
    return offsets.find_suspect_offsets(read_posts(spark, data_dir))


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag active accounts that are likely bots, whose spelling is not a signal of fatigue.

    Returns one row per user with at least 20 distinct posts. The heuristics are duplicate texts and 24-hour activity.
    """
    return accounts.flag_automated_accounts(read_posts(spark, data_dir))


def language_tag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reliability of language tags, since a wrong tag makes every word a potential misspelling.

    Returns one row per tag and detected language, which is the one whose dictionary matches more of a post's words.
    """
    return texts.language_tag_agreement(
        repartition_if_small(read_posts(spark, data_dir)),
        load_dictionary(spark, data_dir),
    )


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text the default cleaning removes compared with word-level cleaning.

    Returns one row per day, language and post kind: `repost`, `tagged` or `plain`.
    """
    return texts.compare_cleaning_methods(
        repartition_if_small(read_posts(spark, data_dir))
    )
