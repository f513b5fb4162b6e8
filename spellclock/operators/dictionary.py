"""Build a dictionary from cleaned word lists and join against it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.functions.edits import letter_signature
from spellclock.functions.text import clean_text
from spellclock.operators.lookup import get_broadcast_limit
from spellclock.sources.workspace import materialize_with_metrics

WORD_KEY = ["lang", "word"]
CORRECT_KEY = ["lang", "correct_word"]
BLOCK_KEY = ["first_char", "correct_length", "lang"]

# A dictionary that is too large to broadcast is replicated once per core, up to this limit.
MAX_SALTS = 256

# Words with the same first character and length are split into blocks of at most this size.
MAX_BLOCK_WORDS = 4096

# Word lists do not grow with post volume, so cap parallelism to avoid thousands of small files on a large cluster.
MAX_BUILD_TASKS = 64

# Estimated size of an entry and its metadata in a hash relation, excluding the word's own bytes.
BYTES_PER_ENTRY = 80


def clean_entries(word_lists: DataFrame) -> DataFrame:
    """Clean raw `(lang, word)` entries the same way as post text and drop empty results."""
    return word_lists.withColumn("word", clean_text("word")).filter("word != ''")


def count_entries(word_lists: DataFrame) -> DataFrame:
    """Count the raw entries per language and cleaned word."""
    return (
        clean_entries(word_lists).groupBy(*WORD_KEY).agg(F.count("*").alias("entries"))
    )


class Dictionary:
    """Distinct cleaned words per language, materialized with size metrics.

    Attributes:
        blocks: words grouped by `lang`, `first_char` and `correct_length` into the parallel arrays `members`
            and `signatures`. Scanning an array is many times faster than joining its words as individual rows.
        longest: the length of the longest word.
        mean_length: the mean word length.
    """

    def __init__(self, words: DataFrame) -> None:
        keyed_df = words.selectExpr(
            *WORD_KEY, "left(word, 1) AS first_char", "length(word) AS correct_length"
        )
        chunk = F.expr(
            f"dense_rank() OVER (PARTITION BY {', '.join(BLOCK_KEY)} ORDER BY word) DIV {MAX_BLOCK_WORDS}"
        )
        blocks_df = (
            keyed_df.repartition(
                min(
                    words.sparkSession.sparkContext.defaultParallelism, MAX_BUILD_TASKS
                ),
                *BLOCK_KEY,
            )
            .withColumns({"chunk": chunk, "letters": letter_signature("word")})
            .groupBy(*BLOCK_KEY, "chunk")
            .agg(F.expr("collect_set(struct(word, letters)) AS block"))
            .selectExpr(
                *BLOCK_KEY, "block.word AS members", "block.letters AS signatures"
            )
        )
        self.blocks, metrics = materialize_with_metrics(
            blocks_df,
            total_bytes=F.expr(
                f"sum(size(members) * {BYTES_PER_ENTRY} + octet_length(array_join(members, '')))"
            ),
            longest=F.expr("max(correct_length)"),
            mean_length=F.expr(
                "sum(size(members) * correct_length) / sum(size(members))"
            ),
        )
        self.longest = metrics["longest"] or 0
        self.mean_length = metrics["mean_length"] or 0
        self._bytes = metrics["total_bytes"] or 0

    @classmethod
    def from_word_lists(cls, word_lists: DataFrame) -> "Dictionary":
        """Build a dictionary from raw `(lang, word)` entries."""
        return cls(clean_entries(word_lists))

    @property
    def words(self) -> DataFrame:
        """The dictionary words as `(lang, word)` rows."""
        return self.blocks.selectExpr("lang", "explode(members) AS word")

    @property
    def entries(self) -> DataFrame:
        """One row per `correct_word`, with its signature `correct_letters` and its blocking keys."""
        members_expr = (
            "inline(arrays_zip(members, signatures)) AS (correct_word, correct_letters)"
        )
        return self.blocks.selectExpr(*BLOCK_KEY, members_expr)

    def join(
        self,
        rows: DataFrame,
        side: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
        rows_per_word: float = 1,
    ) -> DataFrame:
        """Join `rows` to `side`, a table with at most `rows_per_word` rows per dictionary word.

        `side` is broadcast if its estimated size is within the limit. Otherwise it is replicated once per salt, and
        `rows` is salted by source partition ID, which spreads out hot keys and is deterministic across task retries.
        """
        keys = list(keys)
        if self._bytes * rows_per_word <= get_broadcast_limit(rows.sparkSession):
            side = side.hint("broadcast")
        else:
            num_salts = min(
                rows.sparkSession.sparkContext.defaultParallelism, MAX_SALTS
            )
            rows = rows.withColumn("salt", F.spark_partition_id() % num_salts)
            side = side.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
            )
            keys.append("salt")
        key_aliases = {key: f"dictionary_{key}" for key in keys}
        on = F.expr(
            " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
        )
        joined_df = rows.join(
            side.withColumnsRenamed(key_aliases),
            on if condition is None else on & condition,
            how,
        )
        return joined_df.drop("salt", *key_aliases.values())

    def listed(self, words: DataFrame) -> DataFrame:
        """Return the rows whose `word` is in the dictionary for their `lang`."""
        return self.join(words, self.words, WORD_KEY, "left_semi")

    def unlisted(self, words: DataFrame) -> DataFrame:
        """Return the rows whose `word` is not in the dictionary for their `lang`."""
        return self.join(words, self.words, WORD_KEY, "left_anti")

    def mark_listed(self, words: DataFrame) -> DataFrame:
        """Add `is_listed`, which flags whether each row's `(lang, word)` is in the dictionary."""
        flagged_df = self.join(
            words, self.words.withColumn("is_listed", F.lit(True)), WORD_KEY, "left"
        )
        return flagged_df.fillna(False, ["is_listed"])
