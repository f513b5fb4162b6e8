"""The end-to-end study pipeline, from archive files to daily results and six signed-rank tests."""

import logging
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.operators.dictionary import Dictionary
from spellclock.operators.pairing import pair_differences
from spellclock.operators.scoring import clean_active_posts
from spellclock.operators.signed_rank import compare_buckets
from spellclock.operators.spellings import spell_check
from spellclock.plans.output import DailyResults, StudyOutput
from spellclock.rules import DEFAULT_RULES, StudyRules
from spellclock.sources.archive import (
    archive_days,
    read_archive,
    read_posts_and_notices,
)
from spellclock.sources.day_table import list_days, filter_by_days
from spellclock.sources.files import write_report
from spellclock.sources.workspace import scratch_folder, stage_as_parquet

# Days in a batch share one fuzzy join. The batch size bounds the intermediate data and the work lost on failure.
DAYS_PER_BATCH = 7

_log = logging.getLogger(__name__)


def process_days(
    posts: DataFrame,
    days: Sequence[str],
    dictionary: Dictionary,
    output: StudyOutput,
    rules: StudyRules = DEFAULT_RULES,
) -> None:
    """Filter and spell-check the given days of flattened posts in one pass, and overwrite their stored results."""
    loaded_posts = filter_by_days(posts, days)
    with scratch_folder(output.spark) as scratch_dir:
        filtered_posts = stage_as_parquet(
            clean_active_posts(loaded_posts, rules), "filtered", scratch_dir
        )
        output.store(
            days,
            DailyResults(
                loaded_posts,
                filtered_posts,
                *spell_check(filtered_posts, dictionary, rules.match)
            ),
        )
    _log.info("stored %s", ", ".join(days))


def resume(
    posts: DataFrame,
    dictionary: Dictionary,
    output: StudyOutput,
    rules: StudyRules = DEFAULT_RULES,
    days_per_step: int = DAYS_PER_BATCH,
) -> None:
    """Process the flattened posts of every day that is not yet complete."""
    for days in _batch_days(output.missing(list_days(posts)), days_per_step):
        process_days(posts, days, dictionary, output, rules)


def process_archive(
    archive_path: str,
    days: Sequence[str] | None,
    dictionary: Dictionary,
    output: StudyOutput,
    rules: StudyRules = DEFAULT_RULES,
    skip_completed: bool = False,
    days_per_step: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Load, filter and spell-check the given archive days (all if None), and report each stage's row count.

    Decompression and parsing cost more than all later steps, so each batch is parsed once and staged as Parquet until
    its results are stored. With `skip_completed`, days completed by an earlier run are left unchanged.
    """
    days = archive_days(output.spark, archive_path) if days is None else days
    for batch in _batch_days(
        output.missing(days) if skip_completed else days, days_per_step
    ):
        with scratch_folder(output.spark) as scratch_dir:
            loaded_posts = stage_as_parquet(
                read_archive(output.spark, archive_path, batch), "loaded", scratch_dir
            )
            process_days(loaded_posts, batch, dictionary, output, rules)
    return write_report(output.stage_counts(days), output.counts_folder)


def analyse(output: StudyOutput, days: Iterable[str] | None = None) -> DataFrame:
    """Run the six signed-rank tests on the stored scores for the given days (all if None), and write the results."""
    return write_report(
        compare_buckets(pair_differences(output.scored.read(days))), output.tests_folder
    )


def run_study(
    archive_path: str,
    days: Sequence[str] | None,
    dictionary: Dictionary,
    output: StudyOutput,
    rules: StudyRules = DEFAULT_RULES,
    skip_completed: bool = False,
) -> DataFrame:
    """Run the daily batch and then the six signed-rank tests on the given archive days (all if None)."""
    days = archive_days(output.spark, archive_path) if days is None else days
    process_archive(archive_path, days, dictionary, output, rules, skip_completed)
    return analyse(output, days)


def upsert_study_day(
    archive_path: str,
    day: str,
    dictionary: Dictionary,
    output: StudyOutput,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert one archive day into a stored study and run the six signed-rank tests on all stored days.

    The day's delete notices are stored with the output. Matching posts are removed from previously stored days and
    excluded from this and all later days. Returns the test results with the call number and `stored_posts` count.
    """
    with scratch_folder(output.spark) as scratch_dir:
        records = stage_as_parquet(
            read_posts_and_notices(output.spark, archive_path, [day]),
            "loaded",
            scratch_dir,
        )
        output.scored.withdraw(
            records.select(F.col("withdraws.id").alias("post_id"), "withdraws.user_id")
        )
        process_days(records.drop("withdraws"), [day], dictionary, output, rules)
    scored_posts = output.scored.read()
    test_results = compare_buckets(pair_differences(scored_posts))
    bucket_columns = test_results.columns[:2]
    metric_columns = test_results.columns[2:]
    post_count = F.lit(scored_posts.count()).cast("long").alias("stored_posts")
    return output.record_night(
        day, test_results.select(*bucket_columns, post_count, *metric_columns)
    )


def _batch_days(days: Iterable[str], days_per_step: int) -> Iterator[list[str]]:
    days = sorted(set(days))
    return (
        days[start : start + days_per_step]
        for start in range(0, len(days), days_per_step)
    )
