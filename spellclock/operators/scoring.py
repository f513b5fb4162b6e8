"""Score posts by spell-checking each distinct word once and joining its verdict back to every occurrence."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.functions.text import tokens
from spellclock.operators.activity import (
    active_users,
    eligible_posts,
    has_study_language,
)
from spellclock.operators.dictionary import WORD_KEY, Dictionary
from spellclock.operators.lookup import MIN_HOT_KEY_WEIGHT, Lookup
from spellclock.operators.matching import mark_mistakes
from spellclock.operators.vocabulary import (
    get_checkable_tokens,
    vocabulary,
    with_clean_text,
)
from spellclock.rules import DEFAULT_MATCH, DEFAULT_RULES, MatchRules, StudyRules
from spellclock.sources.workspace import (
    SHUFFLE_PARTITIONS_KEY,
    cached_on_disk,
    repartition_if_small,
    materialize,
)

POST_KEY = ("day", "id")

# When partitioning posts by day and id, heavily duplicated keys are salted into groups of about this many rows.
POST_LANE, ROWS_PER_LANE = "post_lane", 1000
# Adaptive query execution does not coalesce cached partitions, and smaller tasks would write tiny files.
MIN_POSTS_PER_TASK = 32 * 1024


def clean_active_posts(
    posts: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Apply the study's filters to the posts and add `clean_text`."""
    eligible_df = eligible_posts(posts, rules.exact_languages)
    return with_clean_text(
        active_users(eligible_df, rules.min_buckets).join(
            repartition_if_small(eligible_df)
        ),
        rules,
    )


def prepare_posts(
    posts: DataFrame,
    rules: StudyRules = DEFAULT_RULES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Filter, clean and materialize posts for reuse across spell-check passes.

    `keep` lists the columns to retain in addition to those the spell check needs; by default all are retained.
    """
    cleaned_df = clean_active_posts(posts, rules)
    if keep is not None:
        cleaned_df = cleaned_df.select(*POST_KEY, "lang", "clean_text", *keep)
    return materialize(cleaned_df)


def word_verdicts(
    cleaned_posts: DataFrame,
    dictionary: Dictionary,
    rules: MatchRules = DEFAULT_MATCH,
    words: DataFrame | None = None,
) -> Lookup:
    """Build an `is_mistake` lookup for words with a candidate. `words` is an optional precomputed `vocabulary`."""
    words = (
        vocabulary(cleaned_posts, min_length=rules.min_word_len)
        if words is None
        else words
    )
    verdicts_df = mark_mistakes(words, dictionary, rules)
    return Lookup(
        verdicts_df, WORD_KEY, "occurrences", where=F.col("is_mistake").isNotNull()
    )


def get_checked_tokens(
    cleaned_posts: DataFrame,
    dictionary: Dictionary,
    *columns: str,
    rules: MatchRules = DEFAULT_MATCH
) -> DataFrame:
    """Return one row per token that has a candidate, with `lang`, `word`, `is_mistake` and the given post columns."""
    return word_verdicts(cleaned_posts, dictionary, rules).join(
        get_checkable_tokens(cleaned_posts, *columns, rules=rules)
    )


def join_token_verdicts(
    cleaned_posts: DataFrame,
    verdicts: Lookup,
    min_length: int = DEFAULT_MATCH.min_word_len,
) -> DataFrame:
    """Explode posts into tokens of at least `min_length` characters and left-join their verdicts.

    A post with no such token keeps one row, and `starts_post` is true in exactly one row per post.
    """
    token_array = F.when(
        has_study_language(exact=True), tokens("clean_text", min_length)
    )
    tokens_df = cleaned_posts.select(
        "*", F.posexplode_outer(token_array).alias("position", "word")
    )
    flagged_df = tokens_df.selectExpr(
        "*", "coalesce(position, 0) = 0 AS starts_post"
    ).drop("position", "clean_text")
    return verdicts.join(flagged_df, "left")


def get_tokens_to_aggregate(
    cleaned_posts: DataFrame, verdicts: Lookup, is_listed: Column, rules: MatchRules
) -> DataFrame:
    """Return rows with the same verdict and `starts_post` totals per day and id as `join_token_verdicts`.

    Most tokens are dictionary words, whose verdicts (those satisfying `is_listed`) are bounded by the dictionary size.
    If the full lookup is too large to broadcast but this subset fits, these tokens use a broadcast join. Only the rest
    are shuffled, and each of their verdicts is an extra row whose only post columns are day, id and language.
    """
    if not verdicts.is_broadcast:
        listed_verdicts = Lookup(
            verdicts.table.filter(is_listed), WORD_KEY, "occurrences"
        )
        if listed_verdicts.is_broadcast:
            unlisted_df = listed_verdicts.join(
                get_checkable_tokens(cleaned_posts, *POST_KEY, rules=rules), "left_anti"
            )
            broadcast_joined_df = join_token_verdicts(
                cleaned_posts, listed_verdicts, rules.min_word_len
            )
            return broadcast_joined_df.unionByName(
                verdicts.join(unlisted_df), allowMissingColumns=True
            )
    return join_token_verdicts(cleaned_posts, verdicts, rules.min_word_len)


def word_counts() -> list[Column]:
    """Return the `num_posts`, `num_words` and `num_mistakes` aggregates for `join_token_verdicts` output."""
    return [
        F.count_if("starts_post").alias("num_posts"),
        F.count("is_mistake").alias("num_words"),
        F.count_if("is_mistake").alias("num_mistakes"),
    ]


def mistake_ratio() -> Column:
    """Return `num_mistakes / num_words`, or null if there are no words."""
    return F.try_divide("num_mistakes", "num_words")


def aggregate_post_counts(
    cleaned_posts: DataFrame, verdicts: Lookup, rules: MatchRules = DEFAULT_MATCH
) -> Lookup:
    """Aggregate `num_words` and `num_mistakes` for each day and id with a checked word, including duplicate rows."""
    tokens_df = get_tokens_to_aggregate(
        cleaned_posts.filter(F.col("id").isNotNull()),
        verdicts,
        ~F.col("is_mistake"),
        rules,
    )
    return Lookup(
        tokens_df.groupBy(*POST_KEY).agg(*word_counts()),
        POST_KEY,
        "num_posts",
        where=F.col("num_words") > 0,
    )


def with_scores(cleaned_posts: DataFrame, counts: Lookup) -> DataFrame:
    """Inner-join posts to their counts from `aggregate_post_counts` and add `mistake_ratio`."""
    joined_df = (
        _salted_join(cleaned_posts, counts)
        if POST_LANE in cleaned_posts.columns
        else counts.join(cleaned_posts)
    )
    return joined_df.withColumn("mistake_ratio", mistake_ratio()).withColumnRenamed(
        "id", "tweet_id"
    )


def score(
    cleaned_posts: DataFrame,
    dictionary: Dictionary,
    rules: MatchRules = DEFAULT_MATCH,
    words: DataFrame | None = None,
) -> DataFrame:
    """Spell-check prepared posts: add `num_words`, `num_mistakes` and their ratio, and rename `id` to `tweet_id`."""
    return with_scores(
        cleaned_posts,
        aggregate_post_counts(
            cleaned_posts, word_verdicts(cleaned_posts, dictionary, rules, words), rules
        ),
    )


def partition_by_post(cleaned_posts: DataFrame) -> AbstractContextManager[DataFrame]:
    """Return a context manager yielding the prepared posts with a non-null id, ready for repeated scoring.

    If the per-post counts are too large to broadcast, the posts are repartitioned by day and id once and cached. Each
    scoring pass then shuffles the counts to them, without reshuffling the text.
    """
    posts_df = cleaned_posts.dropna(subset="id")
    key_counts = Lookup(
        posts_df.groupBy(*POST_KEY).agg(F.count("*").alias("num_posts")),
        POST_KEY,
        "num_posts",
    )
    return (
        nullcontext(posts_df)
        if key_counts.is_broadcast
        else cached_on_disk(_repartition_for_join(posts_df, key_counts.table))
    )


def _repartition_for_join(posts: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Repartition and sort posts for the join with their counts, salting if any key may be hot."""
    spark = posts.sparkSession
    keys = list(reversed(POST_KEY))
    hot_keys_df = key_counts.filter(F.col("num_posts") > MIN_HOT_KEY_WEIGHT).withColumn(
        "post_lanes", _salt_count()
    )
    if not hot_keys_df.isEmpty():
        salt = F.zeroifnull(
            F.pmod(F.hash(F.spark_partition_id(), *posts.columns), F.col("post_lanes"))
        )
        joined_df = Lookup(hot_keys_df, POST_KEY, "num_posts").join(posts, "left")
        posts = joined_df.withColumn(POST_LANE, salt).drop("post_lanes")
        keys.append(POST_LANE)
    target_partitions = max(
        spark.sparkContext.defaultParallelism, key_counts.count() // MIN_POSTS_PER_TASK
    )
    num_partitions = min(target_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))
    return posts.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def _salted_join(posts: DataFrame, counts: Lookup) -> DataFrame:
    salted_counts_df = counts.table.withColumn(
        POST_LANE, F.explode(F.sequence(F.lit(0), _salt_count() - 1))
    )
    return posts.join(
        salted_counts_df.drop("num_posts"), [*reversed(POST_KEY), POST_LANE]
    ).drop(POST_LANE)


def _salt_count() -> Column:
    return F.ceil(F.col("num_posts") / ROWS_PER_LANE)
