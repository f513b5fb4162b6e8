"""Token-level reports on misspellings in the filtered posts. `mistakes` is the output of `locate_mistakes`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spellclock.functions.edits import is_swap
from spellclock.functions.shares import share_of_group
from spellclock.operators.dictionary import WORD_KEY, Dictionary
from spellclock.operators.spellings import build_mistake_lookup
from spellclock.operators.vocabulary import get_checkable_tokens, word_uses
from spellclock.sources.workspace import materialize

STRATUM_KEY = ["lang", "time_bucket", "edit_distance"]


def count_typo_types(cleaned: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count substitutions, deletions, insertions, transpositions and multi-edit typos per language and time bucket."""
    word = F.col("word")
    is_one_edit = F.col("edit_distance") == 1
    typo_type = (
        F.when(
            is_one_edit
            & F.exists(
                "correct_words", lambda candidate: F.length(candidate) == F.length(word)
            ),
            "wrong_letter",
        )
        .when(
            is_one_edit
            & F.exists(
                "correct_words", lambda candidate: F.length(candidate) > F.length(word)
            ),
            "missing_letter",
        )
        .when(is_one_edit, "extra_letter")
        .when(
            F.exists("correct_words", lambda candidate: is_swap(word, candidate)),
            "swap",
        )
        .otherwise("several_edits")
    )
    typos = build_mistake_lookup(cleaned, dictionary, [typo_type.alias("kind")]).join(
        get_checkable_tokens(cleaned, "time_bucket", "user_id")
    )
    totals = typos.groupBy("lang", "time_bucket", "kind").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("user_id").alias("num_users"),
    )
    return totals.withColumn(
        "share", share_of_group("occurrences", "lang", "time_bucket")
    )


def find_recurring_mistakes(
    mistakes: DataFrame, cleaned: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Find mistakes that a user repeats across posts and days, and count how often they spell the word correctly."""
    key_cols = ["user_id", "lang", "tweet_word"]
    metric_cols = ["occurrences", "num_days", "num_buckets"]
    mistake_counts = mistakes.groupBy(*key_cols, "correct_words").agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("day").alias("num_days"),
        F.count_distinct("time_bucket").cast("int").alias("num_buckets"),
        (F.min("tweet_id") < F.max("tweet_id")).alias("in_several_posts"),
    )
    candidates = materialize(
        mistake_counts.filter(
            (F.col("num_days") >= 2) & F.col("in_several_posts")
        ).select(*key_cols, *metric_cols, F.explode("correct_words").alias("word"))
    )
    candidate_words = candidates.select(*WORD_KEY).distinct()
    correct_tokens = dictionary.join(
        word_uses(cleaned, "user_id"), candidate_words, WORD_KEY, "left_semi"
    )
    correct_counts = correct_tokens.groupBy("user_id", *WORD_KEY).agg(
        F.count("*").alias("uses")
    )
    return (
        candidates.join(correct_counts, ["user_id", *WORD_KEY], "left")
        .groupBy(*key_cols, *metric_cols)
        .agg(F.sum(F.zeroifnull("uses")).alias("correct_uses"))
    )


def stratified_sample(
    mistakes: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` flagged tokens per language, time bucket and edit distance, with sampling weights.

    Tokens with the lowest seeded hashes are selected, so the sample does not depend on row order or retries.
    Each task keeps only its local top-k before the shuffle, so no task has to collect an entire stratum.
    """
    unit_cols = [*STRATUM_KEY, "tweet_id", "word_no", "tweet_word"]
    population = (
        mistakes.filter(F.col("tweet_id").isNotNull()).select(*unit_cols).distinct()
    )
    stratum_sizes = population.groupBy(*STRATUM_KEY).agg(
        F.count("*").alias("stratum_size")
    )
    hash_window = Window.partitionBy(*STRATUM_KEY).orderBy(
        F.xxhash64(F.lit(seed), *unit_cols), *unit_cols
    )
    sampled = population.withColumn("draw", F.row_number().over(hash_window)).filter(
        F.col("draw") <= per_stratum
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sampled.join(stratum_sizes, STRATUM_KEY).select(
        *unit_cols, "stratum_size", weight.alias("weight")
    )
