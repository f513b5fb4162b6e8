"""Break ties between candidate corrections and cluster spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.functions.shares import share_of_group
from spellclock.functions.text import tokens
from spellclock.operators.components import connected_components
from spellclock.operators.dictionary import CORRECT_KEY, WORD_KEY, Dictionary
from spellclock.operators.lookup import Lookup
from spellclock.operators.matching import closest_spellings, with_correct_uses
from spellclock.operators.vocabulary import get_checkable_tokens, vocabulary
from spellclock.sources.workspace import materialize, with_row_ids


def explode_closest_with_usage(
    spellings: DataFrame, usage: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Return one row per word and closest `correct_word`, with that candidate's count in `usage` as `correct_uses`.

    A word with no candidates keeps one row, with a count of 0.
    """
    return with_correct_uses(
        spellings.withColumn("correct_word", F.explode_outer("correct_words")),
        usage,
        dictionary,
    )


def correct_texts(cleaned: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Replace each mistake in English and Dutch posts with its most frequent closest spelling."""
    posts = with_row_ids(cleaned.select("day", "id", "lang", "clean_text"))
    spellings = materialize(closest_spellings(vocabulary(posts), dictionary))
    most_frequent = F.min(
        F.struct((-F.col("correct_uses")).alias("rarity"), "correct_word")
    )["correct_word"]
    best_candidates = (
        explode_closest_with_usage(spellings, spellings, dictionary)
        .groupBy(*WORD_KEY, "occurrences", "edit_distance")
        .agg(most_frequent.alias("replacement"))
    )
    replacements = Lookup(
        best_candidates, WORD_KEY, "occurrences", where=F.col("edit_distance") > 0
    )
    corrections = (
        replacements.join(get_checkable_tokens(posts, "row"))
        .groupBy("row")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("word", "replacement"))).alias(
                "fixes"
            ),
            F.count("*").cast("int").alias("num_replaced"),
        )
    )
    words = F.transform(
        tokens("clean_text"),
        lambda word: F.coalesce(F.try_element_at("fixes", word), word),
    )
    corrected = posts.join(corrections, "row", "left").fillna(0, ["num_replaced"])
    return corrected.select(
        "day",
        "id",
        "lang",
        F.array_join(words, " ").alias("corrected_text"),
        "num_replaced",
    )


def estimate_tie_probabilities(
    spellings: DataFrame, dictionary: Dictionary, num_iterations: int = 10
) -> DataFrame:
    """Estimate the probability of each tied candidate correction using expectation maximisation.

    Every dictionary word starts with weight 1. Each iteration allocates a mistake's occurrences to its candidates
    in proportion to their weights, then sets each weight to 1 + correct uses + allocated occurrences. Only tied
    allocations change between iterations, and mistakes with the same candidates split in the same proportions, so
    the iterations run on distinct sets of tied candidates only.
    """
    spellings = materialize(spellings)
    is_tie = F.size("correct_words") > 1
    resolved_word = F.when(F.col("is_listed"), F.col("word")).when(
        ~is_tie, F.get("correct_words", 0)
    )
    resolved_counts = spellings.groupBy(
        "lang", resolved_word.alias("correct_word")
    ).agg(F.sum("occurrences").alias("settled"))
    ties = (
        spellings.filter(is_tie)
        .groupBy("lang", "correct_words")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    candidates = ties.withColumn("correct_word", F.explode("correct_words"))
    candidates = materialize(
        dictionary.join(candidates, resolved_counts, CORRECT_KEY, "left")
    )

    weights = candidates.select(*CORRECT_KEY, F.lit(1.0).alias("weight")).distinct()
    for _ in range(num_iterations):
        weights = materialize(
            dictionary.join(candidates, weights, CORRECT_KEY)
            .withColumn(
                "received",
                F.col("occurrences")
                * share_of_group("weight", "lang", "correct_words"),
            )
            .groupBy(*CORRECT_KEY)
            .agg(
                (1 + F.max(F.zeroifnull("settled")) + F.sum("received")).alias("weight")
            )
        )

    tied_pairs = spellings.filter(is_tie).withColumn(
        "correct_word", F.explode("correct_words")
    )
    return dictionary.join(tied_pairs, weights, CORRECT_KEY).select(
        "lang",
        F.col("word").alias("tweet_word"),
        "correct_word",
        share_of_group("weight", *WORD_KEY).alias("share"),
    )


def cluster_variants(spellings: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Cluster words connected by single-edit mistakes, labelling each cluster with the word that sorts first.

    Mistakes only link dictionary words, so connected components runs on a graph of dictionary words alone, whose
    size does not grow with the number of posts. Each mistake is then assigned to its first candidate's cluster.
    """
    typos = materialize(
        spellings.filter(F.col("edit_distance") == 1).withColumn(
            "node", F.get("correct_words", 0)
        )
    )
    edges = typos.select(
        "lang", "node", F.explode("correct_words").alias("other")
    ).distinct()
    listed = edges.select(
        "lang", F.col("other").alias("word"), F.col("other").alias("node")
    ).distinct()
    members = typos.select(*listed.columns, "is_listed").unionByName(
        listed.withColumn("is_listed", F.lit(True))
    )

    labelled = dictionary.join(
        members, connected_components(edges, ["lang"]), ["lang", "node"], "left"
    )
    labelled = labelled.withColumn("root", F.coalesce("root", "node"))
    clusters = labelled.groupBy("lang", "root").agg(
        F.min("word").alias("family"), F.count("*").alias("family_size")
    )
    return dictionary.join(labelled, clusters, ["lang", "root"]).select(
        *WORD_KEY, "family", "family_size", "is_listed"
    )
