"""Tests for table maintenance: daily merges, deletions and word list edits. All posts and typos are synthetic."""

from functools import partial

import pytest

from spellclock.operators.scoring import prepare_posts, score
from spellclock.plain_sql import render_statement
from spellclock.plans.daily_merges import LatestPosts, LocalDateActivity, WordVerdicts
from spellclock.plans.deletions import remove_deleted_posts
from spellclock.plans.output import StudyOutput
from spellclock.plans.wordlist_edits import StoredDictionary, rescore
from spellclock.quality.archive_health import validate_lines
from spellclock.sources import merged_table
from spellclock.sources.schemas import TABLE_SCHEMAS
from spellclock.sources.tables import read_posts
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    archive_line,
    low_broadcast_session,
    make_dictionary,
    get_file_mtimes,
    make_df,
    make_timestamp,
    post,
    make_posts_df,
    make_words_df,
)
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(
    "name",
    ["upsert_redelivered_posts", "upsert_word_verdicts", "merge_local_date_activity"],
)
def test_daily_merges_are_order_independent_and_idempotent(
    spark, tmp_path, awkward_dir, dictionary, name
):
    table_factory = {
        "upsert_redelivered_posts": LatestPosts,
        "upsert_word_verdicts": partial(WordVerdicts, dictionary=dictionary),
        "merge_local_date_activity": LocalDateActivity,
    }[name]
    for day in (DAY_3, DAY_1, DAY_3, DAY_2):
        table_factory(spark, str(tmp_path)).merge_day(
            read_posts(spark, awkward_dir), day
        )
    assert_matches_sql(
        table_factory(spark, str(tmp_path)).read().toArrow(),
        awkward_dir,
        render_statement(name),
    )


def test_daily_merge_writes_only_new_and_redelivered_posts(spark, tmp_path):
    posts = [post(post_id, 1, 1, "old") for post_id in range(100)]
    posts += [post(7, 1, 1, "edited", DAY_2), post(100, 1, 1, "new", DAY_2)]
    table = LatestPosts(spark, str(tmp_path))
    table.merge_days(make_posts_df(spark, posts))
    written_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    upserted_df = written_df.filter("text != 'old'").select(
        "id", "text", "first_day", "deliveries"
    )
    assert_same_rows(upserted_df, [(7, "edited", DAY_1, 2), (100, "new", DAY_2, 1)])
    assert (written_df.count(), table.read().count()) == (102, 101)


@pytest.mark.parametrize("max_deltas", [1, 24], ids=["compacted", "appended"])
def test_redelivered_posts_are_deduplicated_with_low_broadcast_threshold(
    spark, tmp_path, monkeypatch, max_deltas
):
    monkeypatch.setattr(merged_table, "MAX_DELTAS", max_deltas)
    session = low_broadcast_session(spark)
    copies_by_id = {0: 200, 1: 2} | dict.fromkeys(range(2, 60), 1)
    daily_ids = [
        post_id for post_id, count in copies_by_id.items() for _ in range(count)
    ]
    posts = [
        post(post_id, 1, 1, day, day)
        for day in (DAY_1, DAY_2, DAY_3)
        for post_id in daily_ids
    ]
    table = LatestPosts(session, str(tmp_path))
    table.merge_days(make_posts_df(session, [*posts, post(99, 1, 1, None, DAY_2)]))
    expected = [
        (post_id, DAY_3, DAY_1, 3 * count) for post_id, count in copies_by_id.items()
    ] + [(99, None, DAY_2, 1)]
    assert_same_rows(
        table.read().select("id", "text", "first_day", "deliveries"), expected
    )


def test_stored_words_are_not_rechecked(spark, tmp_path, dictionary):
    posts = make_posts_df(
        spark, [post(1, 1, 1, "wrld zzzz"), post(2, 1, 1, "wrld zzzz zzzy", DAY_2)]
    )
    WordVerdicts(spark, str(tmp_path), dictionary).merge_day(posts, DAY_1)
    reopened_table = WordVerdicts(
        spark, str(tmp_path), make_dictionary(spark, en=["wrld", "zzzz"])
    )
    reopened_table.merge_day(posts, DAY_2)
    assert_same_rows(
        reopened_table.read().select("word", "correct_words", "occurrences"),
        [("wrld", ["world"], 2), ("zzzz", [], 2), ("zzzy", ["zzzz"], 1)],
    )


def test_daily_merge_writes_only_words_seen_that_day(spark, tmp_path, dictionary):
    table = WordVerdicts(spark, str(tmp_path), dictionary)
    table.merge_days(
        make_posts_df(
            spark, [post(1, 1, 1, "hello wrld zzzz"), post(2, 1, 1, "wrld", DAY_2)]
        )
    )
    written_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert_same_rows(
        written_df.filter(f"last_day = '{DAY_2}'").select("word", "correct_words"),
        [("wrld", None)],
    )
    assert written_df.count() == 4


def test_deletion_purges_posts_without_rewriting_other_partitions(
    spark, tmp_path, dictionary
):
    ids_by_day = {DAY_1: (1, 2), DAY_2: (3, 4), DAY_3: (5, 6)}
    posts = [
        post(post_id, 1, 7 * (post_id % 2), "hello", day)
        for day in ids_by_day
        for post_id in ids_by_day[day]
    ]
    table = StudyOutput(spark, str(tmp_path)).scored
    table.replace(score(prepare_posts(make_posts_df(spark, posts)), dictionary))
    mtimes_before = get_file_mtimes(tmp_path / "scored_posts" / f"day={DAY_1}")
    notice_keys = [(1, 2), (2, None), (3, 1), (3, 1), (5, 1), (6, 1)]
    notices = make_df(
        spark,
        [(*key, None, make_timestamp(0)) for key in notice_keys],
        TABLE_SCHEMAS["delete_notices"],
    )

    assert (
        sum(row.removed for row in remove_deleted_posts(table, notices).collect()) == 3
    )
    assert (
        sum(row.removed for row in remove_deleted_posts(table, notices).collect()) == 0
    )
    assert sorted(row.tweet_id for row in spark.read.parquet(table.root).collect()) == [
        1,
        2,
        4,
    ]
    assert get_file_mtimes(tmp_path / "scored_posts" / f"day={DAY_1}") == mtimes_before


def test_edit_logs_are_order_independent_and_invalid_edits_are_quarantined(
    spark, tmp_path
):
    older = [
        (1, "en", "house", "add", make_timestamp(1)),
        (2, "en", "Mouse", "add", make_timestamp(1)),
        (3, "de", "x", "add", None),
    ]
    newer = [(4, "en", "house", "remove", make_timestamp(2))]
    stored_dictionary = StoredDictionary(spark, str(tmp_path))
    stored_dictionary.add_word_lists(make_words_df(spark, en=["house", "horse"]))
    for log_name, edits in [("newer", newer), ("older", older), ("older", older)]:
        stored_dictionary.apply_edits(
            make_df(spark, edits, TABLE_SCHEMAS["wordlist_edits"]), log_name
        )
    assert_same_rows(
        stored_dictionary.words(),
        [("en", "horse", None, False), ("en", "mouse", 2, True)],
    )
    assert_same_rows(
        spark.read.parquet(stored_dictionary.quarantine_folder), [(*older[2], "older")]
    )


def test_rescore_upserts_and_deletes_to_match_full_recompute(spark, tmp_path):
    posts = [
        post(1, 1, 1, "helo"),
        post(2, 1, 7, "zebra"),
        post(3, 1, 7, "world"),
        post(4, 1, 7, "hello"),
    ]
    cleaned_df = prepare_posts(
        make_posts_df(
            spark, posts + [post(5, 1, hour, "hello", DAY_2) for hour in (1, 7)]
        )
    )
    old_dictionary = make_dictionary(spark, en=["hello", "world"])
    new_dictionary = make_dictionary(spark, en=["hello", "helo", "zebra"])
    table = StudyOutput(spark, str(tmp_path)).scored
    table.replace(score(cleaned_df, old_dictionary))
    mtimes_before = get_file_mtimes(tmp_path / "scored_posts" / f"day={DAY_2}")

    changes_df = rescore(table, cleaned_df, new_dictionary)
    assert_same_rows(
        changes_df.drop("day"), [(1, 1, 1, 1, 0), (2, 0, 0, 1, 0), (3, 1, 0, 0, 0)]
    )
    assert_same_rows(
        table.read(), score(cleaned_df, new_dictionary).select(*table.read().columns)
    )
    assert get_file_mtimes(tmp_path / "scored_posts" / f"day={DAY_2}") == mtimes_before
    assert rescore(table, cleaned_df, new_dictionary).collect() == []


def test_invalid_archive_lines_are_quarantined_unchanged(spark, tmp_path):
    path = "2017-01/01/00/a.json.bz2"
    valid_line = archive_line(post(1, 1, 1, "hello"))
    invalid_rows = [
        (f"{path}.tmp", 1, valid_line, "stray_file"),
        (path, 1, valid_line[:-1], "malformed"),
        (path, 2, archive_line(post(2, None, 1)), "incomplete_post"),
    ]
    lines = [row[:3] for row in invalid_rows] + [
        (path, 3, valid_line),
        (path, 4, ""),
        (path, 5, '{"delete": 1}'),
        (path, 6, "{}"),
    ]
    report = validate_lines(
        make_df(spark, lines, TABLE_SCHEMAS["archive_lines"]),
        str(tmp_path / "quarantine"),
    )
    assert [row.num_lines for row in report.collect()] == [1] * 7
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), invalid_rows)
