"""Approximate word and user counts using bounded-size sketches, which avoid shuffling the long tail of words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.functions.text import tokens
from spellclock.operators.dictionary import Dictionary
from spellclock.operators.vocabulary import get_checkable_tokens

DAILY_SKETCHES_SCHEMA = (
    "day STRING, lang STRING, num_posts BIGINT, users BINARY, words BINARY"
)

# A HyperLogLog sketch with 2^14 registers takes 16 KB and has a standard error of 0.8 percent.
HLL_PRECISION = 14

# A frequent-items sketch that tracks m words has a maximum error of 3.5/m of the total count.
TRACKED_ITEMS_FACTOR = 20


def daily_sketches(cleaned: DataFrame) -> DataFrame:
    """Compute the post count and mergeable HyperLogLog sketches of users and words per day and language."""
    tokens_df = cleaned.select(
        "day",
        "lang",
        "user_id",
        F.posexplode_outer(tokens("clean_text")).alias("position", "word"),
    )
    is_post_start = F.zeroifnull("position") == 0
    return tokens_df.groupBy("day", "lang").agg(
        F.count_if(is_post_start).alias("num_posts"),
        F.hll_sketch_agg(F.when(is_post_start, F.col("user_id")), HLL_PRECISION).alias(
            "users"
        ),
        F.hll_sketch_agg("word", HLL_PRECISION).alias("words"),
    )


def estimate_distincts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and words per day and language, with whole-period totals under day `all`."""
    merged = sketches.groupingSets([["day", "lang"], ["lang"]], "day", "lang").agg(
        F.sum("num_posts").alias("num_posts"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        F.hll_sketch_estimate(F.hll_union_agg("words")).alias("approx_words"),
    )
    return merged.fillna("all", ["day"])


def estimate_frequent_unlisted(
    cleaned: DataFrame, dictionary: Dictionary, inverse_share: int = 500
) -> DataFrame:
    """Estimate counts for words that make up at least `1 / inverse_share` of a language's unlisted tokens.

    Words with less than half that share are never returned. The threshold is midway between the two shares, leaving
    a margin on each side that exceeds the sketch's error bound.
    """
    unlisted = dictionary.unlisted(get_checkable_tokens(cleaned))
    top_k = F.call_function(
        "approx_top_k",
        F.col("word"),
        F.lit(2 * inverse_share),
        F.lit(TRACKED_ITEMS_FACTOR * inverse_share),
    )
    return (
        unlisted.groupBy("lang")
        .agg(F.count("*").alias("total"), top_k.alias("top"))
        .select("lang", F.inline("top").alias("word", "approx_occurrences"), "total")
        .filter(F.col("approx_occurrences") * inverse_share >= 0.75 * F.col("total"))
    )
