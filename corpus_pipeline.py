"""Five-stage pipeline that turns raw documents into packed training sequences using `spellclock.llm`.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.llm import queries
from spellclock.llm.decontamination import drop_contaminated
from spellclock.llm.jaccard import drop_near_duplicates
from spellclock.llm.pii.detector import PiiDetector
from spellclock.llm.pii.practice import generate_synthetic_texts
from spellclock.sources.workspace import stage_as_parquet

SHINGLE_WORDS, MIN_SIMILARITY_PERCENT = 5, 80


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on `docs` and drop rows with no recognised language, no letters or null text.

    Classification uses only the text, so a null id or language has no effect and duplicates get the same result.
    """
    return queries.train_language_identifier(docs).drop_rejected(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows, keeping the lowest id per near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MIN_SIMILARITY_PERCENT)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text shares an n-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs,
        queries.read_corpus_table(spark, sf_dir, "benchmark"),
        queries.BENCHMARK_WINDOW,
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. No rows are dropped; null text stays null."""
    redacted = PiiDetector.fit(generate_synthetic_texts(spark)).redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences. Null or empty text counts as one token."""
    return queries.build_sequence_layout(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_quotes),
    ("pii", redact_personal_data),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table, writing each stage's output as Parquet to the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
