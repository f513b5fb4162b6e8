"""Context-based detection of real-word errors: typos that spell another dictionary word and so pass the spell check.

Implements the noisy-channel method of Mays, Damerau and Mercer (1991) with a bigram model trained on the posts. A
word's confusion set (`rivals`) holds its candidate corrections: the dictionary words one edit away. Each distinct
(word, neighbour) pair is scored once against those candidates, so scoring a token only multiplies its left and right
likelihood ratios. Bigrams are counted only for words that have or are a candidate, since no others are compared.

A candidate can beat the observed word only if it would also do so with the larger of the two ratios applied twice.
Few contexts pass this upper-bound check, and only the tokens in those contexts need to be joined to their scores.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellclock.functions.edits import transpose_at
from spellclock.functions.text import tokens
from spellclock.operators.activity import has_study_language
from spellclock.operators.dictionary import CORRECT_KEY, WORD_KEY, Dictionary
from spellclock.operators.lookup import MIN_HOT_KEY_WEIGHT, Lookup, get_broadcast_limit
from spellclock.operators.neighbours import find_neighbours
from spellclock.operators.vocabulary import get_checkable_tokens, word_uses
from spellclock.rules import DEFAULT_MATCH, LANGUAGES
from spellclock.sources.workspace import (
    materialize,
    materialize_with_metrics,
    repartition_by_keys,
    get_task_count,
)

SIDES = ("before", "after")
CONTEXT_KEY = [*WORD_KEY, "side", "neighbour"]

# Probability that a word is mistyped as one specific spelling one edit away. Raising it trades precision for recall.
TYPO_PROBABILITY = 0.0015

# Word association is the co-occurrence count above its expected value, minus these standard deviations and a discount.
NOISE_STD_DEVS = 2
CANDIDATE_DISCOUNT = 0.5
# A typo must not count as evidence for itself, so the observed word's bigram count excludes the current occurrence
# and this fraction of the candidate's bigram count, which a habitual misspelling could account for.
COLLOCATION_SHARE = 0.1

# Number of (context, candidate) rows that one task can sort in memory.
COMPARISONS_PER_TASK = 2_000_000
# Size of one 64-bit Bloom filter slot in a broadcast hash relation.
BYTES_PER_SLOT = 48


def find_real_word_errors(
    cleaned_posts: DataFrame,
    corpus: DataFrame,
    dictionary: Dictionary,
    typo_prob: float = TYPO_PROBABILITY,
) -> DataFrame:
    """Return the in-dictionary tokens for which a candidate is likelier, with the best one (`meant`) and its `odds`.

    The model is trained on `corpus`, which must include the texts of `cleaned_posts`. Duplicate texts count once.
    """
    training_texts = materialize(
        corpus.groupBy("lang", "clean_text").agg(F.count("*").alias("copies"))
    )
    word_freqs = _compute_word_frequencies(training_texts)
    confusion_sets = Lookup(
        _build_confusion_sets(word_freqs, dictionary), WORD_KEY, "tokens"
    )
    contexts = _count_contexts(training_texts, confusion_sets.table, dictionary)
    is_informative = F.col("is_suspect") | F.exists(
        F.map_values("supports"), lambda ratio: ratio != 1
    )
    context_scores = Lookup(
        _score_contexts(contexts, word_freqs, confusion_sets, typo_prob),
        CONTEXT_KEY,
        "tokens",
        where=is_informative,
    )

    confusable_words = confusion_sets.table.filter(F.size("rivals") > 0).select(
        *WORD_KEY
    )
    tokens_df = dictionary.join(
        _extract_token_contexts(cleaned_posts), confusable_words, WORD_KEY, "left_semi"
    )
    suspect_tokens = _bloom_filter_by_context(
        tokens_df.dropna(how="all", subset=SIDES),
        context_scores.table.filter("is_suspect"),
    )
    for side in SIDES:
        keyed = suspect_tokens.withColumns(
            {"side": F.lit(side), "neighbour": F.col(side)}
        )
        suspect_tokens = (
            context_scores.join(keyed, "left")
            .withColumnRenamed("supports", f"supports_{side}")
            .drop("is_suspect")
        )

    def score_candidate(candidate: Column, index: Column) -> Column:
        prior = _prior_odds(candidate["rival_uses"], typo_prob)
        before, after = (
            F.coalesce(F.try_element_at(f"supports_{side}", index + 1), F.lit(1.0))
            for side in SIDES
        )
        return F.struct(
            (prior * before * after).alias("odds"),
            candidate["correct_word"].alias("meant"),
        )

    scored = confusion_sets.join(suspect_tokens).withColumn(
        "best", F.array_max(F.transform("rivals", score_candidate))
    )
    return scored.filter("best.odds > 1").select(
        *tokens_df.columns, "best.meant", "best.odds"
    )


def count_real_word_errors(
    errors: DataFrame, cleaned_posts: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Return the in-dictionary token count, suspected error count and error rate per language and time bucket."""
    group_cols = ["lang", "time_bucket"]
    known_tokens = dictionary.listed(get_checkable_tokens(cleaned_posts, "time_bucket"))
    error_counts = errors.groupBy(*group_cols).agg(
        F.count("*").alias("suspected_errors")
    )
    counts = (
        known_tokens.groupBy(*group_cols)
        .agg(F.count("*").alias("listed_words"))
        .join(error_counts, group_cols, "left")
        .fillna(0)
    )
    return counts.withColumn(
        "error_rate", F.col("suspected_errors") / F.col("listed_words")
    )


def _extract_token_contexts(cleaned_posts: DataFrame) -> DataFrame:
    """Explode English and Dutch posts into tokens with their `before` and `after` neighbours, null at boundaries."""
    texts = cleaned_posts.filter(has_study_language(exact=True)).withColumn(
        "words", tokens("clean_text")
    )
    tokens_df = texts.selectExpr(
        "*", "posexplode_outer(words) AS (place, word)"
    ).dropna(subset="word")
    with_neighbours = tokens_df.selectExpr(
        "*",
        "place + 1 AS word_no",
        "get(words, place - 1) AS before",
        "get(words, place + 1) AS after",
    )
    return with_neighbours.drop("clean_text", "words", "place")


def _bloom_filter_by_context(tokens_df: DataFrame, contexts: DataFrame) -> DataFrame:
    """Keep the tokens that occur in one of `contexts`, plus some false positives, without shuffling `tokens_df`.

    Each context sets one bit in a single-hash Bloom filter, sized to be broadcast regardless of the context count.
    """
    num_slots = max(1, get_broadcast_limit(tokens_df.sparkSession) // BYTES_PER_SLOT)
    hash_sql = f"xxhash64({', '.join(CONTEXT_KEY)})"
    slot = F.expr(f"pmod(shiftright({hash_sql}, 6), {num_slots})")
    bitmask = F.expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bloom_filter = F.broadcast(
        contexts.groupBy(slot.alias("mark_slot")).agg(
            F.bit_or(bitmask).alias("slot_marks")
        )
    )
    flagged = tokens_df.withColumn("is_marked", F.lit(False))
    for side in SIDES:
        keyed = flagged.withColumns(
            {"side": F.lit(side), "neighbour": F.col(side)}
        ).withColumn("mark_slot", slot)
        is_hit = F.col("is_marked") | (F.col("slot_marks").bitwiseAND(bitmask) != 0)
        flagged = (
            keyed.join(bloom_filter, "mark_slot", "left")
            .withColumn("is_marked", is_hit)
            .drop("slot_marks")
        )
    return flagged.filter("is_marked").select(*tokens_df.columns)


def _count_contexts(
    training_texts: DataFrame, confusion_sets: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Count the bigrams of confusion set words in distinct texts (`together`) and including duplicates (`tokens`).

    Partitioning by neighbour co-locates each context with those of its candidates; a neighbour has at most two
    contexts per dictionary word. The partition count scales with the estimated number of comparisons. Each
    (word, side) pair is encoded as a single integer for the shuffles.
    """
    word_ids, metrics = materialize_with_metrics(
        confusion_sets.selectExpr(
            *WORD_KEY,
            "word_uses * (1 + size(rivals)) AS rows",
            "monotonically_increasing_id() AS id",
        ),
        comparisons=F.sum("rows") * len(SIDES),
    )
    num_partitions = max(
        get_task_count(training_texts.sparkSession),
        (metrics["comparisons"] or 0) // COMPARISONS_PER_TASK + 1,
    )
    tokens_df = dictionary.join(
        _extract_token_contexts(training_texts), word_ids.drop("rows"), WORD_KEY
    )
    bigrams = tokens_df.selectExpr(
        "lang",
        "copies",
        "stack(2, 2 * id, before, 2 * id + 1, after) AS (side_id, neighbour)",
    )
    counts = (
        bigrams.dropna(subset="neighbour")
        .groupBy("side_id", "neighbour", "lang")
        .agg(
            F.count("*").alias("together"), F.sum(F.col("copies") - 1).alias("repeats")
        )
    )
    repartitioned = repartition_by_keys(
        counts, "neighbour", "lang", tasks=num_partitions
    )
    decoded = repartitioned.selectExpr(
        "*", "side_id DIV 2 AS id", "if(side_id % 2 = 0, 'before', 'after') AS side"
    )
    with_words = dictionary.join(decoded, word_ids.select("id", "word"), ["id"])
    return with_words.selectExpr(
        *CONTEXT_KEY, "together", "together + repeats AS tokens"
    )


def _compute_word_frequencies(training_texts: DataFrame) -> DataFrame:
    """Count each word in all texts (`tokens`) and distinct texts (`uses`), with its `share` of `uses` per language."""
    by_word = word_uses(
        training_texts.filter(has_study_language(exact=True)), "copies"
    ).groupBy(*WORD_KEY)
    word_freqs, totals = materialize_with_metrics(
        by_word.agg(F.sum("copies").alias("tokens"), F.count("*").alias("uses")),
        **{
            lang: F.sum(F.when(F.col("lang") == lang, F.col("uses")))
            for lang in LANGUAGES
        },
    )
    lang_total = F.coalesce(
        *(F.when(F.col("lang") == lang, totals[lang] or 1) for lang in LANGUAGES)
    )
    return word_freqs.withColumn("share", F.col("uses") / lang_total)


def _build_confusion_sets(word_freqs: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return `word_uses`, `tokens` and `rivals` for each observed dictionary word that has or is a candidate.

    `rivals` is the sorted confusion set: the observed dictionary words one edit or one transposition away.
    """
    known_words = dictionary.listed(word_freqs.select(*WORD_KEY, "uses"))
    checkable = known_words.filter(F.length("word") >= DEFAULT_MATCH.min_word_len)
    positions = checkable.selectExpr(
        "*", "explode(sequence(1, length(word) - 1)) AS place"
    )
    transposed = positions.select(
        *checkable.columns,
        transpose_at(F.col("word"), F.col("place")).alias("correct_word"),
    )
    edits = transposed.unionByName(
        find_neighbours(checkable, dictionary, 1).drop("edit_distance")
    ).filter("word != correct_word")
    candidates_df = dictionary.join(
        edits, known_words.toDF(*CORRECT_KEY, "rival_uses"), CORRECT_KEY
    )
    pairs = candidates_df.select(
        *WORD_KEY, F.struct("correct_word", "rival_uses").alias("rival")
    )
    stack_sql = "stack(2, word, rival, rival.correct_word, NULL) AS (word, rival)"
    confusion_sets = (
        pairs.selectExpr("lang", stack_sql)
        .groupBy(*WORD_KEY)
        .agg(F.collect_set("rival").alias("rivals"))
    )
    counts = dictionary.listed(
        word_freqs.selectExpr(*WORD_KEY, "uses AS word_uses", "tokens")
    )
    return dictionary.join(
        confusion_sets.withColumn("rivals", F.sort_array("rivals")), counts, WORD_KEY
    )


def _score_contexts(
    contexts: DataFrame, word_freqs: DataFrame, confusion_sets: Lookup, typo_prob: float
) -> DataFrame:
    """Compute each context's likelihood ratios (`supports`, keyed by 1-based candidate index) and `is_suspect` flag.

    A ratio of 1 is uninformative and is kept only if the candidate could still win or the context may be a hot key.
    Contexts are co-located with those of their candidates, so the per-candidate rows need no shuffle.
    """
    neighbour_freqs = word_freqs.selectExpr("lang", "word AS neighbour", "share")
    with_candidates = confusion_sets.join(
        contexts.join(neighbour_freqs, ["neighbour", "lang"])
    )
    self_candidate = F.array(
        F.struct(
            F.col("word").alias("correct_word"), F.col("word_uses").alias("rival_uses")
        )
    )
    is_self = F.col("correct_word") == F.col("word")
    candidate_window = Window.partitionBy("neighbour", "side", *CORRECT_KEY)
    comparisons = (
        with_candidates.select(
            "*",
            F.posexplode(F.concat(self_candidate, "rivals")).alias("rival_no", "rival"),
        )
        .select(
            *CONTEXT_KEY,
            "tokens",
            "together",
            "word_uses",
            "share",
            "rival_no",
            "rival.*",
        )
        .withColumn(
            "with_rival",
            F.max(F.when(is_self, F.col("together"))).over(candidate_window),
        )
        .filter(~is_self)
    )
    candidate_bigram_count = F.zeroifnull("with_rival")
    adjusted_bigram_count = (
        F.col("together") - 1 - COLLOCATION_SHARE * candidate_bigram_count
    )
    likelihood_ratio = _cooccurrence_lift(
        candidate_bigram_count - CANDIDATE_DISCOUNT, "rival_uses"
    ) / _cooccurrence_lift(adjusted_bigram_count, "word_uses")
    # Upper bound: assume the other side's ratio is no larger than this one, or is 1 at a text boundary.
    max_odds = (
        _prior_odds(F.col("rival_uses"), typo_prob)
        * F.col("support")
        * F.greatest("support", F.lit(1.0))
    )
    return (
        comparisons.withColumn("support", likelihood_ratio)
        .withColumn("may_win", max_odds > 1)
        .filter(f"support != 1 OR may_win OR tokens > {MIN_HOT_KEY_WEIGHT}")
        .groupBy("neighbour", "side", *WORD_KEY, "tokens")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rival_no", "support"))).alias(
                "supports"
            ),
            F.bool_or("may_win").alias("is_suspect"),
        )
    )


def _prior_odds(candidate_freq: Column, typo_prob: float) -> Column:
    """Return the prior odds that a candidate was intended, ignoring context."""
    return typo_prob * candidate_freq / F.col("word_uses")


def _cooccurrence_lift(bigram_count: Column, word_count_col: str) -> Column:
    """Return the noise-adjusted lift (observed / expected) of a word and a neighbour of relative frequency `share`."""
    expected = F.col(word_count_col) * F.col("share")
    return (
        1
        + F.greatest(
            bigram_count - expected - NOISE_STD_DEVS * F.sqrt(expected), F.lit(0)
        )
        / expected
    )
