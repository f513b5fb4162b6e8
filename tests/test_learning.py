"""Test the ML jobs for held-out accuracy and label leakage. Posts and typos built here are synthetic."""

import random
import string
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spellclock.inputs import load_dictionary, load_texts, load_vocabulary
from spellclock.learning import intended, queries, rhythms
from spellclock.learning.context import find_real_word_errors
from spellclock.learning.intended import predict_intended_words
from spellclock.learning.language import predict_languages
from spellclock.learning.rhythms import cluster_rhythms
from spellclock.learning.time_zones import predict_offsets
from spellclock.learning.training import ConvergenceError, is_held_out
from spellclock.learning.typos import score_typos
from spellclock.operators.lookup import BROADCAST_LIMIT_KEY
from spellclock.operators.vocabulary import with_clean_text
from spellclock.sources.tables import read_posts, read_table
from tests import brute_force
from tests.awkward import (
    DUTCH_WORDS,
    ENGLISH_WORDS,
    make_edge_case_posts,
    make_edge_case_tables,
)
from tests.builders import (
    low_broadcast_session,
    make_dictionary,
    make_df,
    post,
    make_posts_df,
    write_tables,
)
from tests.compare import assert_same_rows
from tests.traffic import measure_shuffle_rows


def balanced_accuracy(predictions: pd.DataFrame, label_col: str) -> float:
    """Return the mean per-class recall on the held-out rows."""
    held_out = predictions[predictions.held_out].dropna(subset=label_col)
    return (
        (held_out.predicted == held_out[label_col])
        .groupby(held_out[label_col])
        .mean()
        .mean()
    )


def hours_apart(offset_a, offset_b):
    return np.abs((offset_a - offset_b + 43_200) % 86_400 - 43_200) / 3600


def relabel_held_out_rows(df, key_col: str, label_col: str, value):
    """Overwrite `label_col` with `value` in the held-out rows."""
    return df.withColumn(
        label_col, F.when(is_held_out(key_col), value).otherwise(F.col(label_col))
    )


def test_language_prediction_accuracy_on_held_out_users(spark, sample_dir):
    assert (
        balanced_accuracy(
            queries.predict_post_language(spark, f"{sample_dir}/sf0.01").toPandas(),
            "label",
        )
        >= 0.9
    )


def test_language_prediction_covers_eligible_posts_without_label_leakage(
    spark, awkward_dir
):
    cleaned_df = with_clean_text(read_posts(spark, awkward_dir))
    predictions_df = predict_languages(cleaned_df).drop("label")
    expected = [
        record
        for record in make_edge_case_posts()
        if record["user_id"] and len(brute_force.tokens(record["text"])) >= 3
    ]
    assert predictions_df.where(
        "predicted IN ('en', 'nl', 'other') AND confidence BETWEEN 0 AND 1"
    ).count() == len(expected)
    assert_same_rows(
        predict_languages(
            relabel_held_out_rows(cleaned_df, "user_id", "lang", "ja")
        ).drop("label"),
        predictions_df,
    )


def test_offset_prediction_beats_mode_baseline_on_held_out_users(spark, sample_dir):
    users = queries.predict_utc_offset(spark, f"{sample_dir}/sf0.1").toPandas().dropna()
    mode_offset = users[~users.held_out].known_offset.mode().min()
    held_out = users[users.held_out]
    mean_error = hours_apart(held_out.predicted_offset, held_out.known_offset).mean()
    assert mean_error <= 0.8 * hours_apart(mode_offset, held_out.known_offset).mean()


def test_offset_prediction_uses_posting_times_without_label_leakage(spark):
    true_offsets = {user_id: (-8, 1, 9)[user_id % 3] for user_id in range(1, 31)}
    reported_offsets = {
        user_id: 3600 * hours for user_id, hours in true_offsets.items()
    } | {1: None, 5: 2_000_000_000, 10: 0}
    posts = [
        post(
            1,
            user_id,
            (18 + i / 3 - hours) % 24,
            utc_offset=reported_offsets[user_id],
            user_lang=None,
        )
        for user_id, hours in true_offsets.items()
        for i in range(12)
    ]
    posts += (
        [post(1, 99, 1)] * 9
        + [post(1, 99, 1, timestamp_ms="")]
        + [post(1, None, 1)] * 10
    )
    predictions_df = predict_offsets(make_posts_df(spark, posts)).drop("held_out")
    assert_same_rows(
        predictions_df,
        [
            (user_id, reported_offsets[user_id], 3600 * hours)
            for user_id, hours in true_offsets.items()
        ],
    )


def test_clustering_separates_four_profiles_regardless_of_row_order(spark):
    rng = random.Random(0)
    hours_by_user = {
        user_id: [6 * (user_id % 4) + rng.randrange(3) for _ in range(30)]
        for user_id in range(40)
    }
    posts = [
        post(1, user_id, hour)
        for user_id in hours_by_user
        for hour in hours_by_user[user_id]
    ]
    posts += (
        [post(1, 99, 1)] * 19
        + [post(1, 99, 1, utc_offset=None)]
        + [post(1, None, 1)] * 30
    )
    clustered_df = cluster_rhythms(make_posts_df(spark, posts))
    users = sorted(clustered_df.collect())

    assert (
        len({(row.user_id % 4, row.cluster) for row in users})
        == len({row.cluster for row in users})
        == 4
    )
    profiles = np.array(
        [np.bincount(hours, minlength=24) / 30 for hours in hours_by_user.values()]
    )
    centroids = np.array(
        [profiles[user_id % 4 :: 4].mean(axis=0) for user_id in hours_by_user]
    )
    assert [row.distance for row in users] == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1)
    )
    assert [row.peak_hour for row in users] == profiles.argmax(axis=1).tolist()
    assert_same_rows(
        cluster_rhythms(make_posts_df(spark, posts[::-1]).repartition(5)), clustered_df
    )


@pytest.mark.parametrize(
    "hours", [[1], [1, 1, 1, 2], [1] * 40 + [2, 3, 4]], ids=["one", "two", "four"]
)
def test_cluster_count_matches_distinct_profiles_up_to_four(spark, hours):
    posts = [post(1, user_id, hour) for user_id, hour in enumerate(hours)] * 20
    users = cluster_rhythms(make_posts_df(spark, posts)).collect()
    assert len({row.cluster for row in users}) == len(set(hours))
    assert [row.distance for row in users] == [0] * len(hours)


def test_fit_raises_convergence_error_at_max_iterations(
    spark, awkward_dir, monkeypatch
):
    for module in (rhythms, intended):
        monkeypatch.setattr(module, "MAX_ITERATIONS", 1)
    with pytest.raises(ConvergenceError):
        cluster_rhythms(
            make_posts_df(
                spark, [post(1, user_id, user_id) for user_id in range(20)] * 20
            )
        )
    with pytest.raises(ConvergenceError):
        queries.predict_intended_word(spark, awkward_dir)


def test_typo_classifier_accuracy_on_held_out_words(spark, sample_dir):
    assert (
        balanced_accuracy(
            queries.predict_typo_probability(spark, f"{sample_dir}/sf0.01").toPandas(),
            "is_typo",
        )
        >= 0.78
    )


def test_typo_scores_are_consistent_per_word_without_label_leakage(spark, awkward_dir):
    labels_df = read_table(spark, awkward_dir, "word_reviews")
    vocabulary = load_vocabulary(spark, awkward_dir)
    scores_df = score_typos(labels_df, *vocabulary).drop("is_typo")
    valid_reviews = [
        row
        for row in make_edge_case_tables()["word_reviews"]
        if row[1] in ("en", "nl") and row[2]
    ]
    scores_by_id = {
        row.review_id: row.typo_score
        for row in scores_df.where("typo_score BETWEEN 0 AND 1").collect()
    }
    assert sorted(scores_by_id) == [row[0] for row in valid_reviews]
    word_scores = {
        (lang, word.lower(), scores_by_id[review_id])
        for review_id, lang, word, *_ in valid_reviews
    }
    assert len(word_scores) == len({entry[:2] for entry in word_scores})
    flipped_df = relabel_held_out_rows(
        labels_df, "review_id", "is_typo", ~F.col("is_typo")
    )
    assert_same_rows(score_typos(flipped_df, *vocabulary).drop("is_typo"), scores_df)


def test_intended_word_accuracy_on_held_out_typos(spark, sample_dir):
    data_dir = f"{sample_dir}/sf0.1"
    predictions_df = queries.predict_intended_word(spark, data_dir).where(
        "held_out AND reachable"
    )
    rows = predictions_df.join(
        read_table(spark, data_dir, "word_reviews"), "review_id"
    ).collect()
    assert len(rows) >= 1000
    assert (
        np.mean([row.predicted_word == brute_force.clean(row.intended) for row in rows])
        >= 0.89
    )


def test_intended_word_is_chosen_from_candidates_without_label_leakage(
    spark, awkward_dir
):
    labels_df = read_table(spark, awkward_dir, "word_reviews")
    vocabulary = load_vocabulary(spark, awkward_dir)
    predictions_df = predict_intended_words(labels_df, *vocabulary)
    dictionary_words = {
        "en": set(map(brute_force.clean, ENGLISH_WORDS)) - {""},
        "nl": set(map(brute_force.clean, DUTCH_WORDS)) - {""},
    }
    predictions_by_id = {row.review_id: row for row in predictions_df.collect()}
    for review_id, lang, word, is_typo, intended_word in make_edge_case_tables()[
        "word_reviews"
    ]:
        candidates = brute_force.candidates(
            brute_force.clean(word or ""), dictionary_words.get(lang, ())
        )
        if is_typo and candidates:
            row = predictions_by_id.pop(review_id)
            assert (row.num_candidates, row.reachable) == (
                len(candidates),
                brute_force.clean(intended_word or "") in candidates,
            )
            assert row.predicted_word in candidates
    assert not predictions_by_id
    relabeled_predictions_df = predict_intended_words(
        relabel_held_out_rows(labels_df, "review_id", "intended", "help"), *vocabulary
    )
    assert_same_rows(
        relabeled_predictions_df.drop("reachable"), predictions_df.drop("reachable")
    )


def test_dictionary_word_is_flagged_only_when_context_supports_an_alternative(
    spark, tmp_path
):
    texts = [f"letter from house {i}" for i in range(200)] + [
        f"blank form {i}" for i in range(99)
    ]
    texts += [f"{i} is one of many other things that people say" for i in range(3000)]
    corpus = [
        post(post_id, None, 1, text) for post_id, text in enumerate(texts, start=10)
    ]
    eval_texts = [
        "letter form house",
        "a blank form",
        "letter from house",
        "form",
        None,
    ]
    posts = [post(post_id, 1, 1, text) for post_id, text in enumerate(eval_texts)] + [
        post(0, 1, 7, eval_texts[0])
    ] * 300
    data_dir = write_tables(
        tmp_path,
        posts=corpus + posts,
        english_words=[(word,) for word in ENGLISH_WORDS],
    )

    errors_df = queries.list_real_word_errors(spark, data_dir).select(
        "tweet_id", "word_no", "word", "meant"
    )
    assert_same_rows(errors_df, [(0, 2, "form", "from")] * 301)
    counts_df = queries.detect_real_word_errors(spark, data_dir)
    assert_same_rows(
        counts_df, [("en", "night", 8, 1, 1 / 8), ("en", "morning", 900, 300, 1 / 3)]
    )


@pytest.mark.parametrize(
    "query", [queries.list_real_word_errors, queries.detect_real_word_errors]
)
def test_context_of_words_without_alternatives_is_not_shuffled(spark, tmp_path, query):
    rng = random.Random(0)
    filler_words = [f"other{i}" for i in range(300)]
    texts = [
        " ".join([*rng.choices(filler_words, k=99), rng.choice(["form", "from"])])
        for _ in range(300)
    ]
    posts = [
        post(post_id, 1, 7 * (post_id % 2), text) for post_id, text in enumerate(texts)
    ]
    data_dir = write_tables(
        tmp_path, posts=posts, english_words=[(word,) for word in ENGLISH_WORDS]
    )
    assert (
        0
        < measure_shuffle_rows(
            spark, tmp_path / "log", lambda: query(spark, data_dir).collect()
        )
        < 20 * len(texts)
    )


@pytest.mark.parametrize(
    "query", [queries.list_real_word_errors, queries.detect_real_word_errors]
)
def test_tokens_without_likelier_alternative_are_not_shuffled_above_broadcast_limit(
    spark, tmp_path, query
):
    session = low_broadcast_session(spark)
    session.conf.set(BROADCAST_LIMIT_KEY, 3000)
    texts = [
        f"near{i} {word} " * 100 for i, word in enumerate(["form", "from", "farm"] * 20)
    ]
    posts = [
        post(post_id, 1, 7 * (post_id % 2), text)
        for post_id, text in enumerate(texts * 5)
    ]
    data_dir = write_tables(
        tmp_path, posts=posts, english_words=[("form",), ("from",), ("farm",)]
    )
    assert (
        0
        < measure_shuffle_rows(
            session, tmp_path / "log", lambda: query(session, data_dir).collect()
        )
        < 10 * len(posts)
    )


@pytest.mark.parametrize("slip_chance", [0.05, 0.5])
def test_real_word_errors_and_context_odds_match_brute_force(either_spark, slip_chance):
    rng = random.Random(1)
    dictionary_words = ["from", "form", "farm", "firm", "for"]
    filler_words = [f"other{i}" for i in range(40)]
    rows = []
    for post_id in range(900):
        word = rng.choices(dictionary_words, [20, 6, 3, 1, 8])[0]
        context_words = filler_words[dictionary_words.index(word) * 4 :][:6]
        prev_word, next_word = (
            rng.choice(
                rng.choice(
                    [context_words, context_words, filler_words, dictionary_words, [""]]
                )
            )
            for _ in range(2)
        )
        padding = f" {post_id}" * 20 if next_word else ""
        rows.append(
            (
                post_id,
                rng.choice(["en", "nl"]),
                f"{prev_word} {word} {next_word}{padding}",
            )
        )
    corpus_df = make_df(either_spark, rows, "id BIGINT, lang STRING, clean_text STRING")
    dictionary = make_dictionary(either_spark, en=dictionary_words, nl=dictionary_words)

    errors_df = find_real_word_errors(
        corpus_df.where("id < 600"), corpus_df, dictionary, slip_chance
    )
    expected = [
        error
        for error in brute_force.real_word_errors(rows, dictionary_words, slip_chance)
        if error[0] < 600
    ]
    assert len(expected) > 10
    assert_same_rows(errors_df.select("id", "word_no", "meant", "odds"), expected)


def test_precision_and_recall_on_injected_real_word_errors(spark, sample_dir):
    data_dir = f"{sample_dir}/sf0.1"
    rng = random.Random(7)
    dictionary = load_dictionary(spark, data_dir)
    dictionary_words = {
        tuple(row) for row in dictionary.words.where("length(word) >= 4").collect()
    }

    @cache
    def find_single_edit_words(lang: str, word: str) -> list[str]:
        splits = [
            (word[:pos], word[pos + num_deleted :])
            for pos in range(len(word) + 1)
            for num_deleted in (0, 1)
        ]
        edits = {
            prefix + letter + suffix
            for prefix, suffix in splits
            for letter in ["", *string.ascii_lowercase]
        }
        return sorted(
            candidate
            for candidate in edits - {word}
            if (lang, candidate) in dictionary_words
        )

    rows, injected = [], set()
    texts_df = (
        load_texts(spark, data_dir)
        .dropna(subset=["id", "clean_text"])
        .groupBy("lang", "clean_text")
        .min("id")
    )
    for lang, text, post_id in sorted(texts_df.collect()):
        words = text.split()
        for pos, word in enumerate(words):
            if (
                rng.random() < 0.004
                and (lang, word) in dictionary_words
                and find_single_edit_words(lang, word)
            ):
                words[pos] = rng.choice(find_single_edit_words(lang, word))
                injected.add((post_id, pos + 1))
        rows.append((post_id, lang, " ".join(words)))
    posts_df = make_df(spark, rows, "id BIGINT, lang STRING, clean_text STRING")
    flagged = {
        (row.id, row.word_no)
        for row in find_real_word_errors(posts_df, posts_df, dictionary).collect()
    }

    # The sample posts already contain errors, so false positives can only be identified in proofread posts.
    annotations = (
        spark.read.parquet(f"{data_dir}/proofreading_marks.parquet")
        .select("post_id", "word_no")
        .collect()
    )
    proofread_ids = {post_id for post_id, _ in annotations}
    flagged_in_proofread = {
        token_key for token_key in flagged if token_key[0] in proofread_ids
    }
    recall = len(flagged & injected) / len(injected)
    precision = len(
        flagged_in_proofread & (injected | set(map(tuple, annotations)))
    ) / len(flagged_in_proofread)
    assert recall >= 0.26 and precision >= 0.7, (recall, precision)
