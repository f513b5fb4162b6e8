"""Tests for Kneser-Ney models against the textbook recursion, and for language identification on synthetic text."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spellclock.llm.language.identifier import LanguageIdentifier
from spellclock.llm.language.kneser_ney import (
    MAX_DISCOUNT,
    MIN_DISCOUNT,
    NgramEncoder,
    count_ngrams,
    estimate_models,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, with_conflicting_columns

SYLLABLES = {
    "aa": "ka ki ku ta te to na ni mo ra shi",
    "bb": "sch ber ung ein ach lich ver ta ü",
    "cc": "при вет ко ло ст ни ия ов",
    "unknown": "qz xo wj yf pq dz gw",
}


def generate_text(rng: Random, language: str, num_words: int) -> str:
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_cross_entropy(
    train_texts: list[str], text: str, order: int, base_prob: float
) -> float:
    def extract_ngrams(sample: str) -> list[str]:
        padded = " " * (order - 1) + sample + " "
        return [padded[start : start + order] for start in range(len(sample) + 1)]

    counts = {
        order: Counter(
            ngram for sample in train_texts for ngram in extract_ngrams(sample)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return base_prob
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = np.clip(
            count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2] or 1),
            MIN_DISCOUNT,
            MAX_DISCOUNT,
        )
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return np.mean([-math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


def test_cross_entropy_matches_interpolated_kneser_ney_and_pruned_probabilities_sum_to_one(
    spark,
):
    rng, encoder = Random(0), NgramEncoder(3)
    train_texts = [generate_text(rng, "aa", 8) for _ in range(10)]
    texts = [generate_text(rng, "aa", 5), generate_text(rng, "bb", 5), "k"]
    counts_df = count_ngrams(
        make_df(
            spark, [("aa", text) for text in train_texts], "model STRING, text STRING"
        ),
        encoder,
    )
    noisy_texts = pa.array([f"12 {text.upper().replace(' ', ', ')}!" for text in texts])
    entropies, _ = estimate_models(counts_df, encoder, 10**6).cross_entropies(
        noisy_texts
    )
    assert entropies[:, 0] == pytest.approx(
        [reference_cross_entropy(train_texts, text, 3, 2**-16) for text in texts],
        rel=1e-5,
    )

    pruned_models = estimate_models(counts_df, encoder, 240)
    assert (
        0
        < sum(len(level.gram_hashes) for level in pruned_models.levels["aa"].values())
        <= 240
    )
    context = encoder.grams(pa.array(["shi"]))[0][2] >> encoder.bits << encoder.bits
    assert pruned_models.probabilities(
        context + np.arange(1 << encoder.bits)
    ).sum() == pytest.approx(1, abs=1e-5)


def test_rare_ngrams_are_retained_when_models_fit_or_exceed_max_entries(spark, caplog):
    def count_entries(models) -> int:
        return sum(len(level.gram_hashes) for level in models.levels["aa"].values())

    rng, encoder = Random(0), NgramEncoder(3)
    rare_text = generate_text(rng, "bb", 5)
    train_texts = [generate_text(rng, "aa", 2000), rare_text]
    counts_df = count_ngrams(
        make_df(
            spark, [("aa", text) for text in train_texts], "model STRING, text STRING"
        ),
        encoder,
    )
    num_entries = count_entries(estimate_models(counts_df, encoder, 10**9))

    in_memory_models = estimate_models(counts_df, encoder, num_entries)
    assert (
        count_entries(in_memory_models) == num_entries and "left out" not in caplog.text
    )
    entropies, _ = in_memory_models.cross_entropies(pa.array([rare_text]))
    assert entropies[0, 0] == pytest.approx(
        reference_cross_entropy(train_texts, rare_text, 3, 2**-16), rel=1e-5
    )
    stored_models = estimate_models(counts_df, encoder, num_entries - 5)
    assert (
        stored_models.entries.count() == num_entries and "left out" not in caplog.text
    )
    scored_df = stored_models.rate(
        documents(spark, [(1, rare_text)]),
        lambda bits, *_: pa.array(bits[:, 0]),
        "double",
    )
    assert scored_df.first().rating == pytest.approx(
        reference_cross_entropy(train_texts, rare_text, 3, 2**-16), rel=1e-5
    )


@pytest.mark.parametrize("max_entries", [0, 300])
def test_predictions_are_independent_of_memory_limit(spark, max_entries):
    rng = Random(0)
    rows = [
        (language, generate_text(rng, language, 30))
        for language in ["aa", "bb"] * 40 + ["cc"]
    ]
    train_df = make_df(spark, rows, "lang STRING, text STRING")
    texts = [
        generate_text(rng, language, num_words)
        for language in SYLLABLES
        for num_words in (1, 8, 300)
    ]
    docs_df = documents(
        spark,
        [*enumerate([*texts, None, "", "12", "\u0301"]), *[(None, "kaki tate")] * 2],
    )
    default_model = LanguageIdentifier.fit(train_df)
    limited_model = LanguageIdentifier.fit(train_df, max_entries=max_entries)

    expected, actual = (
        model.identify(docs_df).sort("doc_id").collect()
        for model in (default_model, limited_model)
    )
    assert list(map(tuple, actual)) == [pytest.approx(tuple(row)) for row in expected]
    assert_same_rows(
        limited_model.drop_rejected(docs_df), default_model.drop_rejected(docs_df)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(0)
    rows = [
        (language, generate_text(rng, language, 60))
        for language in ["aa"] * 300 + ["bb"] * 60 + ["cc"] * 2
    ]
    rows += [
        ("aa", generate_text(rng, "bb", 60)),
        ("dd", None),
        ("dd", "123"),
        (None, generate_text(rng, "unknown", 500)),
    ]
    return LanguageIdentifier.fit(
        with_conflicting_columns(make_df(spark, rows, "lang STRING, text STRING"))
    )


def test_identifies_known_languages_and_rejects_unknown_language(spark, identifier):
    rng = Random(1)
    languages = list(SYLLABLES) * 25
    texts = [
        generate_text(rng, language, rng.choice((8, 100, 20_000)))
        for language in languages
    ]
    for row in identifier.identify(documents(spark, enumerate(texts))).collect():
        if languages[row.doc_id] == "unknown":
            assert row.rejected and 0 <= row.score < 0.5 and row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.rejected) == (
                languages[row.doc_id],
                False,
            ) and 0.5 < row.score <= 1


def test_texts_without_letters_are_undetermined_and_dropped(spark, identifier):
    non_alpha_rows = [(1, None), (2, ""), (3, "12 ?! 😀"), (4, "\u0301")]
    valid_rows = [(None, "kaki tate"), (5, "Shimora")] * 2
    docs_df = documents(spark, non_alpha_rows + valid_rows)
    expected = [(doc_id, "und", 0.0, None, True) for doc_id, _ in non_alpha_rows]
    assert_same_rows(identifier.identify(docs_df).filter("lang_pred != 'aa'"), expected)
    assert_same_rows(identifier.drop_rejected(docs_df), documents(spark, valid_rows))


def test_identifier_fitted_on_empty_input_predicts_undetermined(spark):
    identifier = LanguageIdentifier.fit(make_df(spark, [], "lang STRING, text STRING"))
    assert_same_rows(
        identifier.identify(documents(spark, [(1, "kaki")])),
        [(1, "und", 0.0, None, True)],
    )
    assert identifier.identify(documents(spark, [])).collect() == []
