"""Small synthetic corpora for the tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  TWO\vthree",
    "Éé\u00a0x 😀 \x00y",
    "x" * 100_000,
    "again " * 3000,
    "!?",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "segment row count score rank rows spans verdict lane member shard model label host toxic width".split()


def prose(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edited(rng: Random, text: str, num_edits: int) -> str:
    """Apply up to `num_edits` random word substitutions, insertions or deletions to the text."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = prose(
            rng, rng.randint(0, 1), 10**9
        ).split()
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns whose names collide with the operators' own."""
    return with_conflicting_columns(make_df(spark, rows, "doc_id BIGINT, text STRING"))
