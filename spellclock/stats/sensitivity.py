"""Sensitivity analysis of the spell checker's thresholds."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.functions.clock import BUCKETS
from spellclock.operators.dictionary import WORD_KEY, Dictionary
from spellclock.operators.lookup import Lookup
from spellclock.operators.matching import closest_spellings, match_unlisted_words
from spellclock.operators.scoring import (
    POST_KEY,
    join_token_verdicts,
    mistake_ratio,
    get_tokens_to_aggregate,
    word_counts,
)
from spellclock.operators.vocabulary import vocabulary
from spellclock.rules import DEFAULT_MATCH, MatchRules

THRESHOLD_NAMES = ("min_word_len", "max_length_diff", "max_edit_dist")
PARAMETER_GRID = tuple(
    MatchRules(*thresholds) for thresholds in product((3, 4, 6), (1, 2), (1, 2, 3))
)

# Each setting uses one bit of a word's verdict bitmask, which is a signed 64-bit integer.
MAX_SETTINGS = 63


def run_parameter_sweep(
    cleaned: DataFrame,
    dictionary: Dictionary,
    settings: Sequence[MatchRules] = PARAMETER_GRID,
) -> DataFrame:
    """Compute scores per time bucket for every setting, using a single fuzzy join at the loosest thresholds."""
    if not 0 < len(settings) <= MAX_SETTINGS:
        raise ValueError(f"a sweep takes 1 to {MAX_SETTINGS} settings")
    loosest_rules = MatchRules(
        min(rules.min_word_len for rules in settings),
        max(rules.max_length_diff for rules in settings),
        max(rules.max_edit_dist for rules in settings),
    )
    matches = match_unlisted_words(
        vocabulary(cleaned, min_length=loosest_rules.min_word_len),
        dictionary,
        loosest_rules,
    )
    posts = cleaned.dropna(subset=POST_KEY)
    tokens = get_tokens_to_aggregate(
        posts,
        _build_verdict_bitmasks(matches, settings),
        F.col("correct") != 0,
        loosest_rules,
    )

    def sum_bit(mask_col: str, bit_index: int) -> Column:
        return F.expr(f"sum(bit_get({mask_col}, {bit_index}))")

    # Correct words are filtered only by length, so settings with the same `min_word_len` can share one aggregate.
    min_lengths = [rules.min_word_len for rules in settings]
    correct_counts = [
        sum_bit("correct", min_lengths.index(length)) for length in min_lengths
    ]
    mistake_counts = [sum_bit("mistaken", i) for i in range(len(settings))]
    post_counts = tokens.groupBy(*POST_KEY).agg(
        _copies_by_bucket(posts).alias("copies"),
        F.array(
            *(
                correct + mistakes
                for correct, mistakes in zip(correct_counts, mistake_counts)
            )
        ).alias("num_words"),
        F.array(*mistake_counts).alias("num_mistakes"),
    )
    scored = (
        post_counts.select(
            F.explode("copies").alias("bucket"), "num_words", "num_mistakes"
        )
        .filter(F.col("bucket.copies") > 0)
        .select(
            "bucket",
            F.posexplode(F.arrays_zip("num_words", "num_mistakes")).alias(
                "setting", "counts"
            ),
        )
        .select("setting", "bucket.*", "counts.*")
        .filter(F.col("num_words") > 0)
    )
    num_copies = F.col("copies")
    totals = scored.groupBy("setting", "time_bucket").agg(
        F.sum(num_copies).alias("num_posts"),
        F.sum(num_copies * F.col("num_words")).alias("total_words"),
        F.sum(num_copies * F.col("num_mistakes")).alias("total_mistakes"),
        (F.sum(num_copies * mistake_ratio()) / F.sum(num_copies)).alias(
            "avg_mistake_ratio"
        ),
    )
    threshold_cols = [
        F.get(F.lit([getattr(rules, name) for rules in settings]), "setting").alias(
            name
        )
        for name in THRESHOLD_NAMES
    ]
    return totals.select(*threshold_cols, "*").drop("setting")


def score_with_adaptive_limit(cleaned: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Score posts by day and ID, allowing one edit for words of 4-5 letters, two for 6-8 and three for longer words.

    `dropped_words` counts the words that match within the fixed limit of three edits but exceed the adaptive limit.
    """
    spellings = closest_spellings(
        vocabulary(cleaned, min_length=DEFAULT_MATCH.min_word_len), dictionary
    )
    distance = F.col("edit_distance")
    max_distance = (
        F.when(F.length("word") <= 5, 1).when(F.length("word") <= 8, 2).otherwise(3)
    )
    classified_words = spellings.select(
        *WORD_KEY,
        "occurrences",
        F.when(distance <= max_distance, distance > 0).alias("is_mistake"),
        (distance > max_distance).alias("is_dropped"),
    )
    verdicts = Lookup(
        classified_words, WORD_KEY, "occurrences", where=F.col("is_dropped").isNotNull()
    )
    post_counts = (
        join_token_verdicts(cleaned.filter(F.col("id").isNotNull()), verdicts)
        .groupBy("day", F.col("id").alias("tweet_id"))
        .agg(*word_counts(), F.count_if("is_dropped").alias("dropped_words"))
    )
    return post_counts.filter(F.col("num_words") > 0).select(
        "day",
        "tweet_id",
        "num_words",
        "num_mistakes",
        mistake_ratio().alias("mistake_ratio"),
        "dropped_words",
    )


def _copies_by_bucket(posts: DataFrame) -> Column:
    """Build an aggregate that counts a post's `copies` per `time_bucket`, for tokens grouped by day and post ID."""
    bucket_names = [
        row.time_bucket for row in posts.select("time_bucket").distinct().collect()
    ] or BUCKETS

    def count_copies(bucket: Column) -> Column:
        is_post_in_bucket = F.col("starts_post") & F.col("time_bucket").eqNullSafe(
            bucket
        )
        return F.struct(
            bucket.alias("time_bucket"), F.count_if(is_post_in_bucket).alias("copies")
        )

    return F.array(*(count_copies(F.lit(name).cast("string")) for name in bucket_names))


def _build_verdict_bitmasks(
    matches: DataFrame, settings: Sequence[MatchRules]
) -> Lookup:
    """Build a lookup of `correct` and `mistaken` bitmasks for each word, with one bit per setting."""

    def build_predicate(rules: MatchRules) -> str:
        is_similar_length = (
            f"abs(length(correct_word) - length(word)) <= {rules.max_length_diff}"
        )
        is_candidate = f"edit_distance <= {rules.max_edit_dist} AND {is_similar_length}"
        return f"(is_listed OR {is_candidate}) IS TRUE AND length(word) >= {rules.min_word_len}"

    mask_expr = " | ".join(
        f"if({build_predicate(rules)}, {1 << i}L, 0L)"
        for i, rules in enumerate(settings)
    )
    word_masks = matches.groupBy(*WORD_KEY, "occurrences", "is_listed").agg(
        F.expr(f"bit_or({mask_expr}) AS checked")
    )
    verdicts = word_masks.selectExpr(
        *WORD_KEY,
        "occurrences",
        "if(is_listed, checked, 0L) AS correct",
        "if(is_listed, 0L, checked) AS mistaken",
    )
    return Lookup(
        verdicts, WORD_KEY, "occurrences", where=F.expr("correct != 0 OR mistaken != 0")
    )
