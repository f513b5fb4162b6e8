"""Query entry points for the jobs that write tables. Each takes a Spark session and a folder of input tables.

Each call writes its tables to the `output` folder and builds its result from the stored data. Rerunning on the same
folder overwrites the days it scores and skips data that is already merged. If `output` is omitted, a new folder is
created under the cluster's shared folder.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.inputs import load_dictionary, load_prepared, load_with_dictionary
from spellclock.operators.dictionary import Dictionary
from spellclock.operators.scoring import partition_by_post, prepare_posts, score
from spellclock.operators.spellings import spellings_by_day, find_spellings_with_days
from spellclock.operators.vocabulary import vocabulary
from spellclock.plans import study
from spellclock.plans.daily_merges import (
    DailyMerge,
    LatestPosts,
    LocalDateActivity,
    WordVerdicts,
)
from spellclock.plans.deletions import remove_deleted_posts
from spellclock.plans.output import StudyOutput
from spellclock.plans.wordlist_edits import StoredDictionary, rescore
from spellclock.rules import DEFAULT_MATCH, MatchRules, StudyRules
from spellclock.sources.archive import (
    archive_day,
    is_archive_file,
    is_blank,
    restore_archive,
)
from spellclock.sources.day_table import list_days, filter_by_days
from spellclock.sources.schemas import NIGHTLY_TESTS_SCHEMA
from spellclock.sources.tables import create_empty_df, read_posts, read_table
from spellclock.sources.wordlists import read_word_tables
from spellclock.sources.workspace import (
    materialize,
    new_folder_path,
    scratch_folder,
    run_concurrently,
)


def run_spelling_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the study end to end, from the archive files to the six signed-rank tests.

    Returns one row per pair of time buckets, as in `signed_rank_tests`. The `study` command runs the same job on
    user-specified folders.
    """
    with _open_archive_and_dictionary(spark, data_dir) as (archive_path, dictionary):
        return study.run_study(
            archive_path, None, dictionary, _create_study_output(spark, output)
        )


def run_daily_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score and store every archive day, and count the rows remaining after each stage.

    Returns one row per day with the loaded (`prefilter`), filtered (`postfilter`) and scored (`processed`) row counts.
    Investigate days with outlying counts before relying on their scores.
    """
    with _open_archive_and_dictionary(spark, data_dir) as (archive_path, dictionary):
        return study.process_archive(
            archive_path, None, dictionary, _create_study_output(spark, output)
        )


def run_nightly_study(
    spark: SparkSession,
    data_dir: str,
    tasks: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the study incrementally, one archive day per call, applying delete notices and retesting each time.

    Returns six rows per call, with the number of posts stored so far. A final call reprocesses the first day, which
    must be idempotent. `tasks` sets the spell-check parallelism. The `nightly` command makes one such call.
    """
    lines = read_table(spark, data_dir, "archive_lines")
    path = F.col("path")
    days = list_days(
        lines.filter(is_archive_file(path) & ~is_blank(F.col("line"))).withColumn(
            "day", archive_day(path)
        )
    )
    output, rules = output or new_folder_path(spark, "study"), StudyRules(
        match=MatchRules(tasks=tasks)
    )
    with _open_archive_and_dictionary(spark, data_dir) as (archive_path, dictionary):
        nightly_results = [
            study.upsert_study_day(
                archive_path, day, dictionary, StudyOutput(spark, output), rules
            )
            for day in days + days[:1]
        ]
    return reduce(
        DataFrame.union, nightly_results, create_empty_df(spark, NIGHTLY_TESTS_SCHEMA)
    )


def score_posts(
    spark: SparkSession,
    data_dir: str,
    rules: MatchRules = DEFAULT_MATCH,
    output: str | None = None,
) -> DataFrame:
    """Compute each filtered post's checked word count, mistake count and mistake ratio, and store them by day.

    All statistics are derived from this table. Posts with no id or no checked words are excluded.
    """
    return _store_scores(
        *_load_posts_and_dictionary(spark, data_dir), output, rules
    ).scored.read()


def daily_closest_spellings(
    spark: SparkSession,
    data_dir: str,
    rules: MatchRules = DEFAULT_MATCH,
    output: str | None = None,
) -> DataFrame:
    """Find the closest spellings of each day's words and store them by day.

    Returns one row per day, language and checked word, with all dictionary words at the minimum edit distance. A
    correct word has distance 0 and matches only itself. This is the detail behind the scores, which hold only counts.
    """
    table = _create_study_output(spark, output).spellings
    table.replace(
        spellings_by_day(
            find_spellings_with_days(*load_prepared(spark, data_dir), rules)
        )
    )
    return table.read()


def signed_rank_tests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test whether the same users make fewer mistakes in one time bucket than in another.

    Returns six rows, computed from the stored scores. `n_rows` counts the paired user-days and `n` those with a
    non-zero difference. A small `p_value` indicates that `bucket_1` has fewer mistakes.
    """
    return study.analyse(
        _store_scores(*_load_posts_and_dictionary(spark, data_dir), output)
    )


def rerun_one_day(
    spark: SparkSession,
    data_dir: str,
    day: str | None = None,
    min_buckets: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Score and store all days, then rescore one day with a different activity threshold.

    `day` defaults to the latest day. Returns one row per stored day and time bucket, showing that only that day
    changed. A bad day partition is repaired the same way.
    """
    cleaned_posts, dictionary = _load_posts_and_dictionary(spark, data_dir)
    table = _store_scores(cleaned_posts, dictionary, output).scored
    posts = read_posts(spark, data_dir)
    days = list_days(posts)[-1:] if day is None else [day]
    table.replace(
        score(
            prepare_posts(
                filter_by_days(posts, days), StudyRules(min_buckets=min_buckets)
            ),
            dictionary,
        ),
        days,
    )
    return (
        table.read()
        .groupBy("day", "time_bucket")
        .agg(
            F.count("*").alias("num_posts"),
            F.count_distinct("user_id").alias("num_users"),
            F.min("time_window_count").alias("min_window_count"),
            F.avg("mistake_ratio").alias("avg_mistake_ratio"),
        )
    )


def apply_delete_notices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the scores, then remove the posts deleted by their authors.

    Returns one row per day and time bucket with the `kept` and `removed` row counts. A notice applies only if it
    matches both the post id and the user id.
    """
    table = _store_scores(*_load_posts_and_dictionary(spark, data_dir), output).scored
    return remove_deleted_posts(table, read_table(spark, data_dir, "delete_notices"))


def merge_wordlist_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the stored dictionary and merge a log of additions and removals into it.

    Returns one row per current word, with its latest edit, if any. Invalid edits are quarantined for the log's
    maintainer to review.
    """
    stored_dictionary = StoredDictionary(
        spark, output or new_folder_path(spark, "dictionary")
    )
    stored_dictionary.add_word_lists(read_word_tables(spark, data_dir))
    stored_dictionary.apply_edits(
        read_table(spark, data_dir, "wordlist_edits"), "wordlist_edits"
    )
    return stored_dictionary.words()


def rescore_after_wordlist_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the scores, then update them using the edited dictionary.

    Returns one row per day and post whose counts changed, with the old and new values, so the impact of an edit can
    be assessed.
    """
    cleaned_posts, old_dictionary = _load_posts_and_dictionary(spark, data_dir)
    words = materialize(
        vocabulary(cleaned_posts, min_length=DEFAULT_MATCH.min_word_len)
    )
    with partition_by_post(cleaned_posts) as posts:
        study_output, new_dictionary = run_concurrently(
            spark,
            lambda: _store_scores(posts, old_dictionary, output, words=words),
            lambda: Dictionary(merge_wordlist_edits(spark, data_dir)),
        )
        return rescore(study_output.scored, posts, new_dictionary, words=words)


def upsert_redelivered_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert posts day by day into a deduplicated table that holds the latest version of each.

    Returns one row per id, with its first-seen day and delivery count. The feed redelivers posts, sometimes with
    changes.
    """
    return _merge_and_read(
        LatestPosts(spark, output or new_folder_path(spark, "latest-posts")),
        read_posts(spark, data_dir),
    )


def upsert_word_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert spell-check verdicts day by day into a table of all words seen so far.

    Returns one row per language and word that meets the minimum length. Most of a day's text consists of words seen
    on earlier days, which skip the fuzzy join.
    """
    table = WordVerdicts(
        spark,
        output or new_folder_path(spark, "word-verdicts"),
        load_dictionary(spark, data_dir),
    )
    return _merge_and_read(table, read_posts(spark, data_dir))


def merge_local_date_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge posts day by day into a table of user activity by local date.

    Returns one row per user and local date. For most users an archive day spans two local dates, and late-arriving
    posts land in a later archive day.
    """
    return _merge_and_read(
        LocalDateActivity(spark, output or new_folder_path(spark, "local-dates")),
        read_posts(spark, data_dir),
    )


def _load_posts_and_dictionary(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Dictionary]:
    return load_with_dictionary(
        spark,
        data_dir,
        lambda: prepare_posts(read_posts(spark, data_dir).drop("received_at")),
    )


@contextmanager
def _open_archive_and_dictionary(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, Dictionary]]:
    """Restore the archive from `archive_lines` to a temporary folder, and yield its path and the dictionary."""
    with scratch_folder(spark) as scratch_dir:
        lines = read_table(spark, data_dir, "archive_lines")
        archive_path = f"{scratch_dir}/archive"
        _, dictionary = load_with_dictionary(
            spark, data_dir, lambda: restore_archive(lines, archive_path)
        )
        yield archive_path, dictionary


def _create_study_output(spark: SparkSession, output: str | None) -> StudyOutput:
    return StudyOutput(spark, output or new_folder_path(spark, "study"))


def _store_scores(
    cleaned_posts: DataFrame,
    dictionary: Dictionary,
    output: str | None,
    rules: MatchRules = DEFAULT_MATCH,
    words: DataFrame | None = None,
) -> StudyOutput:
    study_output = _create_study_output(cleaned_posts.sparkSession, output)
    study_output.scored.replace(score(cleaned_posts, dictionary, rules, words))
    return study_output


def _merge_and_read(table: DailyMerge, posts: DataFrame) -> DataFrame:
    table.merge_days(posts)
    return table.read()
