"""Tests for local time conversion and the activity filter."""

from datetime import datetime

import pytest

from spellclock.operators.activity import active_posts, eligible_posts, with_local_time
from spellclock.rules import StudyRules
from tests.awkward import EDGE_CASE_LANG_TAGS
from tests.builders import DAY_2, post, make_posts_df
from tests.compare import assert_same_rows


def test_local_time_applies_utc_offset_and_ignores_session_time_zone(spark):
    posts = [
        post(1, 1, 0, timestamp_ms="1483228800123", utc_offset=3600),
        post(2, 1, 0, timestamp_ms="1483228800123", utc_offset=-18000),
        post(3, 1, 2.5, day="2017-03-12"),
        post(4, 1, 0, timestamp_ms="1483228800123\n"),
        post(5, 1, 0, utc_offset=None),
    ]
    assert_same_rows(
        with_local_time(make_posts_df(spark, posts)).select("id", "ts", "time_bucket"),
        [
            (1, datetime(2017, 1, 1, 1, 0, 0, 123000), "night"),
            (2, datetime(2016, 12, 31, 19, 0, 0, 123000), "evening"),
            (3, datetime(2017, 3, 12, 2, 30), "night"),
            (4, None, "evening"),
        ],
    )


def test_each_time_bucket_spans_six_hours(spark):
    local_time_df = with_local_time(
        make_posts_df(spark, [post(hour, 1, hour + 0.9999) for hour in range(24)])
    )
    expected_buckets = (
        ["night"] * 6 + ["morning"] * 6 + ["afternoon"] * 6 + ["evening"] * 6
    )
    assert_same_rows(
        local_time_df.select("hour", "time_bucket"), list(enumerate(expected_buckets))
    )


@pytest.mark.parametrize(
    ("exact", "kept"), [(False, {"en", "nl", "nl-BE", "zen"}), (True, {"en", "nl"})]
)
def test_eligible_posts_filters_by_language_tag(spark, exact, kept):
    posts_df = make_posts_df(
        spark, [post(1, 1, 0, lang=lang) for lang in ("en", "nl", *EDGE_CASE_LANG_TAGS)]
    )
    assert {row.lang for row in eligible_posts(posts_df, exact).collect()} == kept


@pytest.mark.parametrize(
    ("min_buckets", "kept"), [(2, [1, 1, 2, 3, 4, 5, 6]), (3, [4, 5, 6]), (4, [])]
)
def test_active_posts_requires_min_buckets_per_user_and_archive_day(
    spark, min_buckets, kept
):
    two_buckets = [
        post(1, 1, 1),
        post(1, 1, 1),
        post(2, 1, 7),
        post(3, 1, 13, timestamp_ms=None),
    ]
    three_buckets = [post(4, 2, 1), post(5, 2, 7), post(6, 2, 13)]
    two_days = [post(7, 3, 1), post(8, 3, 7, day=DAY_2)]
    one_valid_post = [
        post(9, 4, 1),
        post(10, 4, 19, timestamp_ms=""),
        post(11, 4, 7, lang="de"),
    ]
    null_user = [post(12, None, 1), post(13, None, 7)]
    posts_df = make_posts_df(
        spark, two_buckets + three_buckets + two_days + one_valid_post + null_user
    )
    assert (
        sorted(
            row.id
            for row in active_posts(
                posts_df, StudyRules(min_buckets=min_buckets)
            ).collect()
        )
        == kept
    )
