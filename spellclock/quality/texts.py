"""Quality checks for language tags and text cleaning, both of which the spell checker assumes are correct."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.functions.shares import share_of_group
from spellclock.functions.text import clean_text, digest, is_repost, token_count, tokens
from spellclock.operators.activity import has_study_language
from spellclock.operators.dictionary import Dictionary
from spellclock.rules import DEFAULT_MATCH


def language_tag_agreement(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compare each post's language tag with the language whose dictionary matches more of its words.

    Duplicate texts produce identical votes, so they are aggregated together.
    """
    vote = F.when(F.col("lang") == "en", 1).when(F.col("lang") == "nl", -1)
    word_votes = dictionary.words.groupBy("word").agg(F.sum(vote).alias("vote"))
    tokenized_df = posts.filter(F.col("text").isNotNull()).select(
        F.coalesce("lang", F.lit("")).alias("tagged_lang"),
        "user_lang",
        digest("text").alias("digest"),
        tokens(clean_text("text"), DEFAULT_MATCH.min_word_len).alias("words"),
    )
    exploded_df = tokenized_df.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    ).drop("words")
    vote_totals = (
        dictionary.join(exploded_df, word_votes, ["word"], "left")
        .groupBy("tagged_lang", "user_lang", "digest")
        .agg(
            F.sum("vote").alias("lead"),
            F.count_if(F.zeroifnull("position") == 0).alias("copies"),
        )
    )
    detected_lang = (
        F.when(F.col("lead") > 0, "en")
        .when(F.col("lead") < 0, "nl")
        .otherwise("unknown")
    )
    report = vote_totals.groupBy(
        "tagged_lang", detected_lang.alias("guessed_lang")
    ).agg(
        F.sum("copies").alias("num_posts"),
        F.sum(
            F.when(F.col("user_lang") == detected_lang, F.col("copies")).otherwise(0)
        ).alias("profile_agrees"),
    )
    return report.withColumn("share", share_of_group("num_posts", "tagged_lang"))


def compare_cleaning_methods(posts: DataFrame) -> DataFrame:
    """Compare token counts after default and word-level cleaning, per day, language and post kind."""
    kind = (
        F.when(is_repost("text"), "repost")
        .when(F.col("text").rlike("[#@]"), "tagged")
        .otherwise("plain")
    )
    token_counts = posts.filter(
        F.col("text").isNotNull() & has_study_language(exact=True)
    ).select(
        "day",
        "lang",
        kind.alias("kind"),
        token_count(clean_text("text")).alias("swept"),
        token_count(clean_text("text", by_word=True, strip_links=True)).alias(
            "by_word"
        ),
    )
    return token_counts.groupBy("day", "lang", "kind").agg(
        F.count("*").alias("num_posts"),
        F.sum("swept").alias("default_tokens"),
        F.sum("by_word").alias("by_word_tokens"),
        F.count_if(F.col("swept") < F.col("by_word")).alias("posts_with_fewer"),
        F.count_if(F.col("swept") > F.col("by_word")).alias("posts_with_more"),
    )
