"""Queries that load the archive and the word lists. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.inputs import load_archive
from spellclock.operators.dictionary import count_entries
from spellclock.sources.archive import read_archive
from spellclock.sources.wordlists import read_word_file, read_word_table
from spellclock.sources.workspace import new_folder_path


def load_archive_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive files as flattened posts.

    Returns one row per non-blank line, with the day taken from its folder. Notices and malformed lines are retained
    with only `day` populated, so that they can be counted.
    """
    return read_archive(spark, load_archive(spark, data_dir))


def build_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dictionary from both word lists, normalized the same way as posts so that the two are comparable.

    Returns one row per language and word, with its count of raw `entries`. The Dutch list is read from a text file,
    the format in which it is published.
    """
    dutch_words = read_word_table(spark, data_dir, "nl")
    # Entries with a line break or byte order mark cannot round-trip through a text file, so read those from the table.
    is_text_safe = ~F.col("word").rlike(r"[\r\n\uFEFF]")
    word_file = new_folder_path(spark, "dutch-words")
    dutch_words.filter(is_text_safe).select("word").write.text(word_file)
    word_lists = (
        read_word_table(spark, data_dir, "en")
        .unionByName(read_word_file(spark, word_file, "nl"))
        .unionByName(dutch_words.filter(~is_text_safe))
    )
    return count_entries(word_lists)
