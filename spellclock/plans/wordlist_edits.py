"""Apply a log of additions and removals to the stored dictionary and propagate the changes to the stored scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.functions.text import clean_text
from spellclock.operators.dictionary import WORD_KEY, Dictionary, clean_entries
from spellclock.operators.scoring import (
    aggregate_post_counts,
    with_scores,
    word_verdicts,
)
from spellclock.rules import DEFAULT_MATCH, LANGUAGES, MatchRules
from spellclock.sources.day_table import DayTable, filter_by_days
from spellclock.sources.files import partition_folder
from spellclock.sources.merged_table import CopyOnWriteTable
from spellclock.sources.workspace import materialize_with_metrics

EDIT_KINDS = ("add", "remove")


def is_valid_edit() -> Column:
    """Check that an edit has a supported language and kind, a timestamp, and a non-empty word after cleaning."""
    is_supported = F.col("lang").isin(*LANGUAGES) & F.col("edit_kind").isin(*EDIT_KINDS)
    return F.coalesce(
        is_supported & F.col("edited_at").isNotNull() & (clean_text("word") != ""),
        F.lit(False),
    )


class StoredDictionary:
    """A stored dictionary table that is updated by merging edit logs.

    The latest edit of each word is retained, including removals, so logs can be applied in any order.
    """

    SCHEMA = """
        lang STRING, word STRING, in_word_list BOOLEAN,
        latest STRUCT<edited_at: TIMESTAMP_NTZ, edit_id: BIGINT, edit_kind: STRING>
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = CopyOnWriteTable(
            spark, f"{root}/words", self.SCHEMA, F.col("lang")
        )
        self.quarantine_folder = f"{root}/quarantine"

    def add_word_lists(
        self, word_lists: DataFrame, batch_name: str = "word-lists"
    ) -> None:
        """Merge raw `(lang, word)` entries into the table."""
        entries = clean_entries(word_lists).withColumn("in_word_list", F.lit(True))
        self._table.merge(batch_name, entries, self._combine)

    def apply_edits(self, edits: DataFrame, log_name: str) -> None:
        """Merge the valid edits from the named log and write the invalid ones to the quarantine folder."""
        edits.filter(~is_valid_edit()).write.parquet(
            partition_folder(self.quarantine_folder, "log", log_name), "overwrite"
        )
        valid_edits = edits.filter(is_valid_edit()).select(
            "lang",
            clean_text("word").alias("word"),
            F.lit(False).alias("in_word_list"),
            F.struct("edited_at", "edit_id", "edit_kind").alias("latest"),
        )
        self._table.merge(log_name, valid_edits, self._combine)

    def words(self) -> DataFrame:
        """Return the current words with their latest `edit_id`. `is_new` flags words absent from the word lists."""
        current_words = self._table.read().filter(
            ~F.col("latest.edit_kind").eqNullSafe("remove")
        )
        return current_words.select(
            *WORD_KEY, "latest.edit_id", (~F.col("in_word_list")).alias("is_new")
        )

    @staticmethod
    def _combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = existing.unionByName(updates, allowMissingColumns=True).groupBy(
            *WORD_KEY
        )
        return grouped.agg(
            F.bool_or("in_word_list").alias("in_word_list"),
            F.max("latest").alias("latest"),
        )


def rescore(
    scored_posts: DayTable,
    cleaned_posts: DataFrame,
    dictionary: Dictionary,
    rules: MatchRules = DEFAULT_MATCH,
    words: DataFrame | None = None,
) -> DataFrame:
    """Update the stored scores after a dictionary change and return the posts whose counts changed.

    `cleaned_posts` must hold the prepared posts of all stored days, since an unscored post may gain a score. Only
    days in which a post's counts were changed, added or removed are overwritten. The old counts are read from the
    stored table, so rerunning after a failure completes the update without applying anything twice.
    `words` is an optional precomputed `vocabulary` of the posts.
    """
    counts = aggregate_post_counts(
        cleaned_posts, word_verdicts(cleaned_posts, dictionary, rules, words), rules
    )
    old_counts = scored_posts.read().selectExpr(
        "day", "tweet_id", "num_words AS old_words", "num_mistakes AS old_mistakes"
    )
    new_counts = counts.table.selectExpr(
        "day",
        "id AS tweet_id",
        "num_words AS new_words",
        "num_mistakes AS new_mistakes",
    )
    count_columns = ("old_words", "old_mistakes", "new_words", "new_mistakes")
    changed_posts, metrics = materialize_with_metrics(
        old_counts.unionByName(new_counts, allowMissingColumns=True)
        .groupBy("day", "tweet_id")
        .agg(*(F.zeroifnull(F.max(name)).alias(name) for name in count_columns))
        .filter("old_words != new_words OR old_mistakes != new_mistakes"),
        days=F.collect_set("day"),
    )
    if metrics["days"]:
        scored_posts.replace(
            with_scores(filter_by_days(cleaned_posts, metrics["days"]), counts),
            metrics["days"],
        )
    return changed_posts
