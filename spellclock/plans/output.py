"""Tables, reports and commit log in the study's output folder."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.plans.deletions import ScoredPosts
from spellclock.sources.day_table import DayTable, count_rows_per_day
from spellclock.sources.files import CommitLog, write_report
from spellclock.sources.schemas import CLOSEST_SPELLINGS_SCHEMA, STAGE_COUNTS_SCHEMA
from spellclock.sources.tables import create_literal_df
from spellclock.sources.workspace import run_concurrently


class DailyResults(NamedTuple):
    """The posts after each pipeline stage and the closest spellings for a batch of days."""

    loaded: DataFrame
    filtered: DataFrame
    scored: DataFrame
    spellings: DataFrame


class StudyOutput:
    """The `scored_posts` and `closest_spellings` tables and the `post_counts` and `signed_rank_tests` reports.

    The tables are partitioned by day, and a commit log tracks the days written to both. Each instance that stores
    days counts as one run.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.scored = ScoredPosts(
            spark, f"{root}/scored_posts", f"{root}/delete_notices"
        )
        self.spellings = DayTable(
            spark, f"{root}/closest_spellings", CLOSEST_SPELLINGS_SCHEMA, narrow=True
        )
        self.counts_folder = f"{root}/post_counts"
        self.tests_folder = f"{root}/signed_rank_tests"
        self._nights_folder = f"{root}/nightly_tests"
        self._journal = CommitLog(spark, f"{root}/_journal")
        self._run = self._journal.state.get("run", 0) + 1

    @property
    def complete_days(self) -> dict[str, int]:
        """A mapping from each day written to both tables to the number of the run that completed it."""
        return self._journal.state.get("complete", {})

    def missing(self, days: Iterable[str]) -> list[str]:
        """Return the given days that are not yet complete."""
        return [day for day in days if day not in self.complete_days]

    def store(self, days: Sequence[str], results: DailyResults) -> None:
        """Overwrite the given days in both tables. The days are marked incomplete until both writes succeed."""
        other_days = {
            day: run for day, run in self.complete_days.items() if day not in days
        }
        other_counts = [
            row for row in self._journal.state.get("counts", []) if row[0] not in days
        ]
        self._journal.commit(run=self._run, complete=other_days, counts=other_counts)
        run_concurrently(
            self.spark,
            lambda: self.scored.replace(results.scored, days),
            lambda: self.spellings.replace(results.spellings, days),
        )
        counts = count_rows_per_day(
            results.loaded, results.filtered, self.scored.read(days)
        )
        self._journal.commit(
            complete=other_days | dict.fromkeys(days, self._run),
            counts=other_counts + counts,
        )

    def record_night(self, day: str, test_results: DataFrame) -> DataFrame:
        """Write a nightly call's test results to a separate file, with the call number and day."""
        call_number = self._journal.state.get("nights", 0) + 1
        report = test_results.select(
            F.lit(call_number).alias("call_no"), F.lit(day).alias("day"), "*"
        )
        stored_report = write_report(report, f"{self._nights_folder}/{call_number:06d}")
        self._journal.commit(nights=call_number)
        return stored_report

    def stage_counts(self, days: Sequence[str]) -> DataFrame:
        """Return the loaded, filtered and scored row counts for each given day that is complete and non-empty."""
        counts = [
            row for row in self._journal.state.get("counts", []) if row[0] in days
        ]
        return create_literal_df(self.spark, counts, STAGE_COUNTS_SCHEMA)

    def summary(self) -> DataFrame:
        """Summarize the stored data for each complete day, including the run that completed it."""
        days = create_literal_df(
            self.spark, self.complete_days.items(), "day STRING, finished_in_run INT"
        )
        post_totals = (
            self.scored.read()
            .groupBy("day")
            .agg(
                F.count("*").alias("processed"),
                F.sum("num_words").alias("total_words"),
                F.sum("num_mistakes").alias("total_mistakes"),
            )
        )
        spelling_counts = (
            self.spellings.read().groupBy("day").agg(F.count("*").alias("spellings"))
        )
        daily_metrics = days.join(post_totals, "day", "left").join(
            spelling_counts, "day", "left"
        )
        return daily_metrics.select(
            *post_totals.columns, "spellings", "finished_in_run"
        ).fillna(0)
