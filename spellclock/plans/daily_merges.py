"""Multi-day tables built incrementally, one archive day at a time. Merges are idempotent and order-independent."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.operators.activity import bucket_coverage_mask, with_local_time
from spellclock.operators.dictionary import WORD_KEY, Dictionary
from spellclock.operators.lookup import Lookup
from spellclock.operators.matching import closest_spellings
from spellclock.operators.vocabulary import vocabulary, with_clean_text
from spellclock.rules import DEFAULT_RULES, LANGUAGES, StudyRules
from spellclock.sources.day_table import list_days
from spellclock.sources.merged_table import (
    DeltaTable,
    CopyOnWriteTable,
    MergeOnReadTable,
)

# Post ids increase over time, so dropping this many low bits groups them into ranges of about three days.
ID_RANGE_BITS = 50


class DailyMerge(ABC):
    """Base class for a stored table and the logic that merges a day's posts into it."""

    def __init__(self, table: CopyOnWriteTable | MergeOnReadTable | DeltaTable) -> None:
        self._table = table

    def merge_day(self, posts: DataFrame, day: str) -> None:
        """Merge the posts of one archive day, unless that day has already been merged."""
        if not self._table.has(day):
            self._merge(day, posts.filter(F.col("day") == day))

    def merge_days(self, posts: DataFrame) -> None:
        """Merge each archive day in `posts` sequentially."""
        for day in list_days(posts):
            self.merge_day(posts, day)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._table.read()

    @abstractmethod
    def _merge(self, day: str, posts: DataFrame) -> None:
        """Apply one day's posts to the table."""


class LatestPosts(DailyMerge):
    """The most recently received version of each post, with its first-seen day and delivery count."""

    SCHEMA = """
        id BIGINT, user_id BIGINT, username STRING, lang STRING, text STRING,
        first_day STRING, last_received_at TIMESTAMP_NTZ, deliveries BIGINT
    """

    # The columns of a post version, in the sort order used to select the latest one.
    VERSION = ("last_received_at", "text", "lang", "username", "user_id")

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            MergeOnReadTable(
                spark, root, self.SCHEMA, F.shiftright("id", ID_RANGE_BITS), ["id"]
            )
        )

    def _merge(self, day: str, posts: DataFrame) -> None:
        deliveries = posts.withColumnsRenamed(
            {"day": "first_day", "received_at": "last_received_at"}
        )
        updates = deliveries.filter(F.col("id").isNotNull()).withColumn(
            "deliveries", F.lit(1).cast("long")
        )
        self._table.merge(day, updates, self._combine)

    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        return self._newest(existing.unionByName(updates))

    def _newest(self, versions: DataFrame) -> DataFrame:
        merged = versions.groupBy("id").agg(
            F.max(F.struct(*self.VERSION)).alias("newest"),
            F.min("first_day").alias("first_day"),
            F.sum("deliveries").alias("deliveries"),
        )
        return merged.select("id", "newest.*", "first_day", "deliveries")


class WordVerdicts(DailyMerge):
    """The closest spellings and usage statistics of every word seen so far.

    Only new words are spell-checked. Each merge writes their verdicts and that day's counts, leaving other words
    untouched.
    """

    SCHEMA = """
        lang STRING, word STRING, edit_distance BIGINT, correct_words ARRAY<STRING>,
        first_day STRING, last_day STRING, occurrences BIGINT
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dictionary: Dictionary,
        rules: StudyRules = DEFAULT_RULES,
    ) -> None:
        verdict_aggs = {"edit_distance": F.max, "correct_words": F.max}
        usage_aggs = {"first_day": F.min, "last_day": F.max, "occurrences": F.sum}
        super().__init__(
            DeltaTable(
                spark,
                root,
                self.SCHEMA,
                F.col("lang"),
                WORD_KEY,
                **verdict_aggs,
                **usage_aggs
            )
        )
        self._dictionary = dictionary
        self._rules = rules

    def _merge(self, day: str, posts: DataFrame) -> None:
        daily_vocabulary = vocabulary(
            with_clean_text(posts, self._rules),
            min_length=self._rules.match.min_word_len,
        )
        word_lookup = Lookup(
            daily_vocabulary.withColumn("rows", F.lit(1)), WORD_KEY, "rows"
        )
        known_words = word_lookup.join(
            self._table.deltas().select(*WORD_KEY)
        ).distinct()
        new_words = word_lookup.table.drop("rows").join(
            known_words, WORD_KEY, "left_anti"
        )
        new_verdicts = closest_spellings(new_words, self._dictionary, self._rules.match)
        deltas = new_verdicts.unionByName(known_words, allowMissingColumns=True)
        self._table.add(
            day,
            deltas.withColumns({"first_day": F.lit(day), "last_day": F.lit(day)}),
            LANGUAGES,
        )


class LocalDateActivity(DailyMerge):
    """Activity per user and local date, regardless of the archive day in which the posts arrived."""

    SCHEMA = "user_id BIGINT, local_date DATE, num_posts BIGINT, buckets INT, archive_days BIGINT"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(
            CopyOnWriteTable(spark, root, self.SCHEMA, F.col("local_date"))
        )

    def read(self) -> DataFrame:
        """Read the current state of the table, with the number of active time buckets per user and date."""
        bucket_count = F.bit_count("buckets").alias("time_window_count")
        return (
            super()
            .read()
            .select("user_id", "local_date", "num_posts", bucket_count, "archive_days")
        )

    def _merge(self, day: str, posts: DataFrame) -> None:
        timestamped_posts = with_local_time(posts).dropna(subset=["user_id", "ts"])
        updates = timestamped_posts.groupBy(
            "user_id", F.col("ts").cast("date").alias("local_date")
        ).agg(
            F.count("*").alias("num_posts"),
            bucket_coverage_mask().alias("buckets"),
            F.lit(1).alias("archive_days"),
        )
        self._table.merge(day, updates, self._combine)

    def _combine(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = existing.unionByName(updates).groupBy("user_id", "local_date")
        return grouped.agg(
            F.sum("num_posts").alias("num_posts"),
            F.bit_or("buckets").alias("buckets"),
            F.sum("archive_days").alias("archive_days"),
        )
