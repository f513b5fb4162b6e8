"""Tests for streaming jobs across micro-batches, restarts and batch replays. All posts and typos are synthetic."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spellclock.plain_sql import render_statement
from spellclock.sources import merged_table
from spellclock.sources.archive import stream_archive
from spellclock.sources.schemas import DELETE_NOTICES_SCHEMA, POSTS_SCHEMA
from spellclock.streaming import queries
from spellclock.streaming.deletions import DeletedPosts
from spellclock.streaming.feed import Feed
from spellclock.streaming.intake import ActivePosts, ArchiveIngest, DistinctPosts
from spellclock.streaming.live_figures import (
    BucketAverages,
    HourlyMistakes,
    PostingSessions,
)
from tests.awkward import make_edge_case_posts
from tests.builders import (
    DAY_1,
    DAY_2,
    archive_line,
    make_df,
    make_timestamp,
    post,
    make_posts_df,
    write_archive_file,
)
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, str(tmp_path / "feed"), POSTS_SCHEMA)


@pytest.fixture
def deliver(spark, tmp_path, feed):
    """Return a helper that appends posts to the feed, processes them with a new job instance and reads its output."""

    def run_job(job_factory, posts):
        feed.deliver(make_posts_df(spark, posts))
        job_factory(spark, str(tmp_path / "job")).catch_up(feed.stream())
        return job_factory(spark, str(tmp_path / "job")).read()

    return run_job


def with_failure_before_commit(job_factory):
    """Wrap a job factory so that the job fails after writing a batch but before Spark commits it."""

    def create_job(spark, root):
        job = job_factory(spark, root)
        original_process = job.process

        def process_and_fail(posts_df, batch_id):
            original_process(posts_df, batch_id)
            raise ConnectionError("stopped on purpose")

        job.process = process_and_fail
        return job

    return create_job


@pytest.mark.parametrize(
    "name",
    [
        "stream_active_posts",
        "stream_hourly_mistakes",
        "stream_user_bucket_averages",
        "stream_posting_sessions",
    ],
)
def test_out_of_order_rows_are_counted_exactly_once_after_crash(
    deliver, awkward_dir, dictionary, name
):
    job_factory = {
        "stream_active_posts": ActivePosts,
        "stream_hourly_mistakes": partial(HourlyMistakes, dictionary=dictionary),
        "stream_user_bucket_averages": partial(BucketAverages, dictionary=dictionary),
        "stream_posting_sessions": PostingSessions,
    }[name]
    unordered_posts = make_edge_case_posts()
    deliver(job_factory, unordered_posts[:100])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver(with_failure_before_commit(job_factory), unordered_posts[100:400])
    assert_matches_sql(
        deliver(job_factory, unordered_posts[400:]).toArrow(),
        awkward_dir,
        render_statement(name),
    )


def test_deduplication_keeps_first_post_per_day_and_id_after_crash(deliver):
    deliver(
        DistinctPosts,
        [post(1, 1, 2, "second"), post(1, 1, 1, "first"), post(None, 1, 1)],
    )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver(
            with_failure_before_commit(DistinctPosts),
            [post(1, 1, 3, "third"), post(2, 1, 3, "other")],
        )
    deduplicated_df = deliver(
        DistinctPosts, [post(2, 1, 4, "again"), post(1, 1, 1, "next day", DAY_2)]
    )
    expected = [(DAY_1, 1, "first"), (DAY_1, 2, "other"), (DAY_2, 1, "next day")]
    assert_same_rows(deduplicated_df.select("day", "id", "text"), expected)


def test_posts_are_buffered_until_user_posts_in_second_time_bucket(deliver):
    assert (
        deliver(
            ActivePosts,
            [post(1, 1, 1), post(2, 1, 19, timestamp_ms=None), post(3, 2, 1)],
        ).collect()
        == []
    )
    assert sorted(
        row.id for row in deliver(ActivePosts, [post(4, 1, 7), post(5, 2, 2)]).collect()
    ) == [1, 2, 4]
    assert sorted(
        row.id for row in deliver(ActivePosts, [post(6, 1, 7)]).collect()
    ) == [1, 2, 4, 6]


def test_emitted_posts_are_removed_from_pending_table_and_survive_crash(
    spark, deliver, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged_table, "MAX_DELTAS", 1)
    deliver(ActivePosts, [post(1, 1, 1), post(1, 1, 1), post(2, 2, 1)])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver(with_failure_before_commit(ActivePosts), [post(3, 1, 7), post(4, 3, 1)])
    pending_table = merged_table.PendingTable(
        spark, str(tmp_path / "job" / "held"), ActivePosts.SCHEMA, F.col("day")
    )
    assert sorted(row.id for row in pending_table.read().collect()) == [2, 4]
    assert sorted(
        row.id for row in deliver(ActivePosts, [post(5, 2, 7)]).collect()
    ) == [1, 1, 2, 3, 5]


def test_duplicate_id_updates_averages_of_earlier_rows(deliver, dictionary):
    job_factory = partial(BucketAverages, dictionary=dictionary)
    columns = ("time_bucket", "num_posts", "avg_mistake_ratio")
    averages_df = deliver(job_factory, [post(1, 1, 1, "hello"), post(2, 1, 7, "wrld")])
    assert_same_rows(
        averages_df.select(*columns), [("night", 1, 0.0), ("morning", 1, 1.0)]
    )
    averages_df = deliver(job_factory, [post(1, 1, 13, "helo")])
    assert_same_rows(
        averages_df.select(*columns),
        [("night", 1, 0.5), ("morning", 1, 1.0), ("afternoon", 1, 0.5)],
    )


def test_single_post_batch_writes_only_changed_keys(deliver, dictionary, tmp_path):
    def list_parquet_files(table: str) -> set:
        return set((tmp_path / "job" / table).rglob("*.parquet"))

    def read_updated_user_ids(table: str) -> list[int]:
        new_files = list_parquet_files(table) - files_before
        return sorted(
            user_id
            for file in new_files
            for user_id in pq.ParquetFile(file).read()["user_id"].to_pylist()
        )

    job_factory = partial(BucketAverages, dictionary=dictionary)
    other_posts = [
        post(10 * user_id + hour, user_id, hour, "hello")
        for user_id in range(1, 50)
        for hour in (1, 7)
    ]
    deliver(job_factory, [*other_posts, post(21, 99, 1, "helo")])
    files_before = list_parquet_files("averages") | list_parquet_files("coverage")
    # This post makes user 99 active, so their earlier post is aggregated with user 2's post that has the same id.
    averages_df = deliver(job_factory, [post(1000, 99, 7, "world")])
    assert (read_updated_user_ids("averages"), read_updated_user_ids("coverage")) == (
        [2, 99, 99],
        [99],
    )
    expected = [
        (2, "night", 1, 0.5),
        (2, "morning", 1, 0.0),
        (99, "night", 1, 0.5),
        (99, "morning", 1, 0.0),
    ]
    assert_same_rows(averages_df.filter("user_id IN (2, 99)").drop("day"), expected)


@pytest.mark.parametrize(
    "query", [queries.stream_archive_ingest, queries.stream_posting_sessions]
)
def test_rerun_with_same_output_dir_is_idempotent(spark, awkward_dir, tmp_path, query):
    for _ in range(2):
        result_df = query(spark, awkward_dir, output=str(tmp_path))
        assert_matches_sql(
            result_df.toArrow(), awkward_dir, render_statement(query.__name__)
        )
    assert (tmp_path / "checkpoint").is_dir()


def test_rows_behind_the_watermark_are_reported(spark, tmp_path, feed, caplog):
    notice_feed = Feed(spark, str(tmp_path / "notices"), DELETE_NOTICES_SCHEMA)
    job = DeletedPosts(spark, str(tmp_path / "job"))
    for post_hour, notice_hour in [(10, 10), (11, 11), (12, 1)]:
        feed.deliver(make_posts_df(spark, [post(1, 1, post_hour)]))
        notice_feed.deliver(
            make_df(
                spark,
                [(1, 1, None, make_timestamp(notice_hour))],
                DELETE_NOTICES_SCHEMA,
            )
        )
        job.catch_up(feed.stream(), notice_feed.stream())
    assert job.late_rows() == {2: 1}
    assert "1 rows of batch 2" in caplog.text


def test_late_post_merges_two_sessions_across_midnight(deliver):
    assert deliver(PostingSessions, [post(1, 1, 23.5), post(2, 1, 24.5)]).count() == 2
    assert_same_rows(
        deliver(PostingSessions, [post(3, 1, 24)]),
        [(1, make_timestamp(23.5), make_timestamp(24.5), 3)],
    )


def test_delete_notices_join_posts_across_runs_in_any_arrival_order(
    spark, tmp_path, feed
):
    notice_feed = Feed(spark, str(tmp_path / "notices"), DELETE_NOTICES_SCHEMA)
    conf_before = spark.conf.getAll
    batches = [
        (
            [post(1, 1, 0), post(3, 1, 0), post(4, 1, 40)],
            [(2, 1, None, make_timestamp(1)), (9, 1, None, make_timestamp(40))],
        ),
        (
            [post(2, 1, 49), post(2, 1, 49)],
            [(1, 1, None, make_timestamp(48)), (3, 1, None, make_timestamp(48.5))],
        ),
    ]
    for posts, notices in batches:
        feed.deliver(make_posts_df(spark, posts))
        notice_feed.deliver(make_df(spark, notices, DELETE_NOTICES_SCHEMA))
        DeletedPosts(spark, str(tmp_path / "job")).catch_up(
            feed.stream(), notice_feed.stream()
        )
    matches_df = DeletedPosts(spark, str(tmp_path / "job")).read()
    assert_same_rows(
        matches_df.select("id", "delay_seconds"), [(1, 48 * 3600), (2, -48 * 3600)]
    )
    assert spark.conf.getAll == conf_before


def test_most_duplicates_are_dropped_before_stateful_operators(spark, tmp_path, feed):
    notice_feed = Feed(spark, str(tmp_path / "notices"), DELETE_NOTICES_SCHEMA)
    job = DeletedPosts(spark, str(tmp_path / "job"))
    feed.deliver(make_posts_df(spark, [post(1, 1, 0)] * 5000))
    notice_feed.deliver(
        make_df(spark, [(1, 1, None, make_timestamp(1))] * 5000, DELETE_NOTICES_SCHEMA)
    )
    query = job.start(feed.stream(), notice_feed.stream(), interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert (
        operators
        and sum(
            operator.customMetrics.get("numDroppedDuplicateRows", 0)
            for operator in operators
        )
        < 20
    )
    assert job.read().count() == 1


def test_streaming_ingest_loads_each_new_file_once(spark, tmp_path):
    def add_file(path, post_id):
        write_archive_file(
            tmp_path / "archive", path, [archive_line(post(post_id, 1, 1))]
        )

    add_file("2017-01/02/00/a.json.bz2", 1)
    add_file("2017-01/02/00/a.json.bz2.tmp", 1)
    job = ArchiveIngest(spark, str(tmp_path / "job"))
    job.catch_up(stream_archive(spark, str(tmp_path / "archive")))
    add_file("2017-01/01/23/a.json.bz2", 2)
    add_file("2017-01/02/00/b.json.bz2", 3)
    query = job.start(
        stream_archive(spark, str(tmp_path / "archive"), max_files_per_batch=1),
        interval="0 seconds",
    )
    query.processAllAvailable()
    query.stop()
    assert_same_rows(
        job.read().select("day", "id"), [(DAY_2, 1), (DAY_1, 2), (DAY_2, 3)]
    )
