"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text), `labels` (doc_id,
toxic), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html). Where an operator returns text or token
ids, its query reports a digest instead, so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.llm.decontamination import measure_contamination
from spellclock.llm.extraction.extractor import TextExtractor
from spellclock.llm.jaccard import find_near_duplicates
from spellclock.llm.language.identifier import LanguageIdentifier
from spellclock.llm.packing.pieces import tokenize_pieces
from spellclock.llm.packing.sequences import pack_sequences
from spellclock.llm.pii.candidates import RULE_BASED_KINDS
from spellclock.llm.pii.detector import PiiDetector
from spellclock.llm.pii.practice import generate_synthetic_texts
from spellclock.llm.positional_index import PositionalIndex
from spellclock.llm.prefix_forest import find_nearest_neighbours
from spellclock.llm.substrings import remove_duplicate_substrings
from spellclock.llm.toxicity.classifier import ToxicityClassifier
from spellclock.llm.urls import Rule, classify_urls, mentions_any

BENCHMARK_WINDOW = 10
REPEAT_WINDOW = 35
SHINGLE_WORDS, MIN_SIMILARITY_PERCENT = 4, 85
NEIGHBOURS, QUERY_EVERY = 20, 20
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the rule-based spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    pii_df = PiiDetector.fit(generate_synthetic_texts(spark)).find(
        read_corpus_table(spark, data_dir, "documents")
    )
    return pii_df.select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure benchmark contamination per document: the number of matching words and a digest of the matched items."""
    index = PositionalIndex.build(read_corpus_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearest neighbours by inner product among all embeddings, using every twentieth one as a query."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings and return each document's removed word count and a digest of its remaining text."""
    deduplicated_df = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), REPEAT_WINDOW
    )
    digest = F.sha2(F.regexp_replace("text", r"[\x09-\x0D]", " "), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_sequence_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the holdout set so that accuracy can be evaluated."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = train_language_identifier(docs).identify(docs)
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), *predictions.columns[1:]
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return (
        TextExtractor.fit(pages)
        .extract(pages)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document id."""
    result = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SHINGLE_WORDS,
        MIN_SIMILARITY_PERCENT,
    )
    return result.documents


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. URL templates are learned from the rules and blocklisted words in other URLs."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        URL_RULES,
        label=mentions_any("url"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_holdout = _assign_fold(4) == 2
    scores = ToxicityClassifier.fit(docs, labels.filter(~is_holdout)).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet input table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the 80% of documents outside the holdout set."""
    return LanguageIdentifier.fit(docs.filter(~_is_language_holdout()))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise and pack documents, replacing each piece's token ids with a checksum.

    `tokenizer_dir` contains the tokenizer file and defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_ID, word_by_word=True
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_language_holdout() -> Column:
    return _assign_fold(5) == 0


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
