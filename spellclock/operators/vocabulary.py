"""Text cleaning, tokenization and word counts for posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.functions.text import clean_text, tokens
from spellclock.operators.activity import has_study_language
from spellclock.operators.dictionary import WORD_KEY
from spellclock.rules import DEFAULT_MATCH, DEFAULT_RULES, MatchRules, StudyRules


def with_clean_text(posts: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Add the `clean_text` column that the other functions in this module tokenize."""
    return posts.withColumn(
        "clean_text",
        clean_text("text", by_word=rules.by_word, strip_links=rules.strip_links),
    )


def word_uses(
    cleaned_posts: DataFrame, *columns: str, min_length: int = 1
) -> DataFrame:
    """Explode posts into one row per token, with `lang`, `word` and the given post columns."""
    return cleaned_posts.select(
        *columns, "lang", F.explode(tokens("clean_text", min_length)).alias("word")
    )


def get_checkable_tokens(
    cleaned_posts: DataFrame, *columns: str, rules: MatchRules = DEFAULT_MATCH
) -> DataFrame:
    """Return the `word_uses` rows that meet the minimum word length and whose language has a dictionary."""
    return word_uses(
        cleaned_posts.filter(has_study_language(exact=True)),
        *columns,
        min_length=rules.min_word_len
    )


def vocabulary(
    cleaned_posts: DataFrame, *columns: str, min_length: int = 1
) -> DataFrame:
    """Count each word's `occurrences`, grouped by the given columns, for languages that have a dictionary."""
    token_rows = word_uses(
        cleaned_posts.filter(has_study_language(exact=True)),
        *columns,
        min_length=min_length
    )
    return token_rows.groupBy(*columns, *WORD_KEY).agg(
        F.count("*").alias("occurrences")
    )
