"""Load raw word lists as `(lang, word)` rows from text files, in-memory collections or the input tables."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.sources.tables import read_table

WORD_TABLES = {"en": "english_words", "nl": "dutch_words"}


def read_word_file(spark: SparkSession, path: str, lang: str) -> DataFrame:
    """Read a word list from a UTF-8 text file, or a folder of them, with one entry per line."""
    return spark.read.text(path).select(
        F.lit(lang).alias("lang"), F.col("value").alias("word")
    )


def create_word_list_df(
    spark: SparkSession, words: Iterable[str], lang: str
) -> DataFrame:
    """Create a DataFrame from an in-memory word list, such as a corpus bundled with a Python package."""
    words_df = spark.createDataFrame(pa.table({"word": pa.array(words, pa.string())}))
    return words_df.select(F.lit(lang).alias("lang"), "word")


def read_word_table(spark: SparkSession, data_dir: str, lang: str) -> DataFrame:
    """Read one language's word list from the input tables."""
    return read_table(spark, data_dir, WORD_TABLES[lang]).select(
        F.lit(lang).alias("lang"), "word"
    )


def read_word_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the English and Dutch word lists from the input tables."""
    return read_word_table(spark, data_dir, "en").unionByName(
        read_word_table(spark, data_dir, "nl")
    )
