"""Noisy toxicity labelling functions (voters): word lists, regexes and lexicons mined from any available labels.

Each voter either fires or abstains. Voters need not be accurate or independent, as the label model estimates both.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.llm.tasks import map_in_chunks
from spellclock.llm.toxicity.terms import TermCounts, Terms, term_strength, word_keys

# Common abusive English words, by category.
WORD_LISTS = {
    "stupidity": "brainless clown cretin dimwit dumb fool idiot idiotic idiots imbecile moron moronic morons stupid",
    "contempt": "coward creep failure freak jerk loser losers lowlife pathetic useless worthless",
    "disgust": "disgusting filth filthy garbage parasite repulsive scum scumbag trash vermin vile",
    "profanity": "asshole bastard bitch bullshit crap dick fuck fucker fucking piss prick shit",
    "violence": "choke die hang kill murder punch shoot slap stab strangle",
}
# RE2 patterns for phrases and typing styles associated with abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:\w+ )?(?:fool|idiot|liar|loser|moron|stupid|ugly)",
    "dismissal": r"(?i)\b(?:drop dead|get lost|go to hell|kill yourself|nobody likes you|screw you|shut up)",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will| am going to| are going to) (?:beat|destroy|find|hurt|kill) you",
    "masked_word": r"(?i)\b(?:a\$\$|b[!*1]tch|f[#*@]+c?k|[1!]d[1i]ot|id[1!]ot|m[0*]r[0o*]n|sh[!*1]t|stup[1!]d)",
    "shouting": r"[A-Z]{3}!* [A-Z]{3,}!* [A-Z]{3,}!",
}

# A term or lexicon is a theme of a text if it occurs at least twice and reaches this strength.
THEME_STRENGTH_THRESHOLD = 0.5
# Log-likelihood ratio thresholds for treating a term's association with the label as certain or likely.
CERTAIN_EVIDENCE, LIKELY_EVIDENCE = 12.0, 4.0


@dataclass(frozen=True)
class Voters:
    """Labelling functions: two per lexicon (any occurrence, and occurrence as a theme) and one per regex pattern.

    Attributes:
        vocabulary: sorted keys of all lexicon terms and other potentially informative terms.
        lexicons: mapping from lexicon name to a boolean mask over the vocabulary.
    """

    vocabulary: np.ndarray
    lexicons: dict[str, np.ndarray]

    @classmethod
    def mine(
        cls, labelled_texts: DataFrame, max_candidates: int, max_terms: int
    ) -> "Voters":
        """Build voters from the word lists plus terms in `text` that are associated with the boolean `toxic` label.

        The `max_candidates` terms with the highest document frequency in toxic texts are counted across all rows, and
        the top `max_terms` by log-likelihood ratio margin are selected. A term joins the marker lexicon if most texts
        containing it are toxic, and a theme lexicon if most texts with it as a theme are toxic.
        """
        lexicons = {name: word_keys(words) for name, words in WORD_LISTS.items()}
        terms = _select_informative_terms(labelled_texts, max_candidates, max_terms)
        keys, marker_scores, theme_scores = (
            terms[name].to_numpy() for name in ("term", "marker", "theme")
        )
        lexicons["markers"] = keys[marker_scores >= CERTAIN_EVIDENCE]
        lexicons["themes"] = keys[theme_scores >= CERTAIN_EVIDENCE]
        lexicons["likely_themes"] = keys[
            (theme_scores >= LIKELY_EVIDENCE) & (theme_scores < CERTAIN_EVIDENCE)
        ]
        vocabulary = np.unique(np.concatenate([keys, *lexicons.values()]))
        return cls(
            vocabulary,
            {
                name: np.isin(vocabulary, lexicon_keys)
                for name, lexicon_keys in lexicons.items()
            },
        )

    @property
    def names(self) -> list[str]:
        """Voter names, in bitmask order."""
        return [
            *(
                f"{prefix}_{name}"
                for name in self.lexicons
                for prefix in ("uses", "dwells_on")
            ),
            *PATTERNS,
        ]

    def votes(self, texts: pa.Array, term_counts: TermCounts) -> np.ndarray:
        """Return a bitmask of the voters that fire for each text, with the first voter in the least significant bit."""
        fired = []
        for name, mask in self.lexicons.items():
            occurrences = np.zeros(len(texts), np.int64)
            in_lexicon = mask[term_counts.columns]
            # Stems of the same word overlap, so mined lexicons use the maximum term count instead of the sum.
            (np.add if name in WORD_LISTS else np.maximum).at(
                occurrences,
                term_counts.rows[in_lexicon],
                term_counts.counts[in_lexicon],
            )
            fired += [occurrences > 0, _is_theme(occurrences, term_counts.text_words)]
        for pattern in PATTERNS.values():
            fired.append(
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            )
        return (1 << np.arange(len(fired))) @ np.array(fired)


def _is_theme(occurrences: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return (occurrences > 1) & (
        term_strength(occurrences, word_counts) >= THEME_STRENGTH_THRESHOLD
    )


def _select_informative_terms(
    labelled_texts: DataFrame, max_candidates: int, max_terms: int
) -> pa.Table:
    """Return the top-scoring terms with their `marker` and `theme` log-likelihood ratios."""
    toxic_terms = _count_term_usage(labelled_texts.filter("toxic"), None).filter(
        F.col("toxic_using") > 1
    )
    candidates = (
        toxic_terms.orderBy(F.desc("toxic_using"), "term")
        .limit(max_candidates)
        .toArrow()["term"]
        .to_numpy()
    )
    n_toxic, n_texts = labelled_texts.agg(F.count_if("toxic"), F.count("*")).first()

    def log_likelihood_ratio(count_column: str, min_rate: float) -> Column:
        hits = F.col(f"toxic_{count_column}")
        trials = F.col(count_column)
        base_rate = (n_toxic + 1) / (n_texts + 2)
        rate = F.try_divide(hits, trials)
        llr = hits * F.log(rate / base_rate) + F.coalesce(
            (trials - hits) * F.log((1 - rate) / (1 - base_rate)), F.lit(0)
        )
        return F.when(rate > max(base_rate, min_rate), llr).otherwise(0.0)

    scored_terms = _count_term_usage(labelled_texts, candidates).select(
        "term",
        log_likelihood_ratio("using", 0.8).alias("marker"),
        log_likelihood_ratio("dwelling", 0.7).alias("theme"),
    )
    margin = F.greatest(
        F.col("marker") - CERTAIN_EVIDENCE, F.col("theme") - LIKELY_EVIDENCE
    )
    return (
        scored_terms.filter(margin >= 0)
        .orderBy(margin.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )


def _count_term_usage(
    labelled_texts: DataFrame, vocabulary: np.ndarray | None
) -> DataFrame:
    """Count the texts (total and toxic) that contain each `term`, and those that have it as a theme.

    Only terms in `vocabulary` are counted, or all terms if it is None.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        terms = Terms(batch["text"])
        keys = terms.vocabulary() if vocabulary is None else vocabulary
        term_counts = terms.counts(keys)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[term_counts.rows]
        is_theme = _is_theme(
            term_counts.counts, term_counts.text_words[term_counts.rows]
        )
        subsets = (slice(None), is_toxic, is_theme, is_toxic & is_theme)
        doc_freqs = [
            np.bincount(term_counts.columns[subset], minlength=len(keys))
            for subset in subsets
        ]
        yield pa.record_batch([keys, *doc_freqs], ["term", *count_columns]).filter(
            doc_freqs[0] > 0
        )

    count_columns = ["using", "toxic_using", "dwelling", "toxic_dwelling"]
    counts = map_in_chunks(
        labelled_texts,
        count_batch,
        ", ".join(f"`{name}` long" for name in ["term", *count_columns]),
    )
    return counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
