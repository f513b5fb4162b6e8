"""Tests for the archive, word lists and stored tables. Archive lines are synthetic; some are deliberately malformed."""

import bz2
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spellclock.operators.dictionary import count_entries
from spellclock.session import session_settings
from spellclock.sources import archive, merged_table, workspace
from spellclock.sources.day_table import DayTable
from spellclock.sources.files import CommitLog
from spellclock.sources.merged_table import DeltaTable, CopyOnWriteTable
from spellclock.sources.wordlists import read_word_file, create_word_list_df
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    archive_line,
    get_file_mtimes,
    make_df,
    post,
    write_archive_file,
)
from tests.compare import assert_same_rows, plan_of

COUNTS_SCHEMA = "day STRING, amount BIGINT"


def test_reads_only_archive_files_for_requested_days(spark, tmp_path):
    paths = [
        "01/00/a.json.bz2",
        "02/23/a.json.bz2",
        "02/23/a.json.bz2.tmp",
        "02/a.json.bz2",
        "02/23/b/a.json.bz2",
    ]
    for post_id, path in enumerate(paths):
        write_archive_file(
            tmp_path, f"2017-01/{path}", [archive_line(post(post_id, 1, 0))]
        )

    def read_days(days):
        return archive.read_archive(spark, str(tmp_path), days).select("day", "id")

    assert_same_rows(read_days(None), [(DAY_1, 0), (DAY_2, 1)])
    assert_same_rows(read_days([DAY_2, DAY_2, DAY_3]), [(DAY_2, 1)])
    assert_same_rows(read_days([DAY_3]), [])


def test_malformed_line_yields_null_row_and_type_mismatch_yields_null_field(
    spark, tmp_path
):
    lines = [
        '{"user": {"id": 9007199254740993, "utc_offset": "late"}, "text": "caf\\u00e9", "id": 1}',
        '{"id": "two", "text": 2.5, "user": {"id": 2, "utc_offset": -3600}}',
        '{"id": 3, "text": "cut off", "user": {"id"',
        '{"id": 4, "text": "more follows"} {"id": 5}',
        "{'id': 6}",
        '[{"id": 7}]',
        " \t",
    ]
    write_archive_file(tmp_path, "2017-01/01/00/a.json.bz2", lines)
    assert_same_rows(
        archive.read_archive(spark, str(tmp_path)).select(
            "id", "text", "user_id", "utc_offset"
        ),
        [(1, "café", 2**53 + 1, None), (None, "2.5", 2, -3600), *[(None,) * 4] * 4],
    )


def test_string_columns_preserve_raw_json_of_non_string_values(spark, tmp_path):
    lines = [
        '{"id": 1, "text": 1.50, "lang": 1e3, "timestamp_ms": 1483228800000.0, "user": {"name": -0, "id": 7}}',
        '{"id": 2, "text": {"a":[1.50,"2\\"3"]}, "lang": true, "timestamp_ms": 1483228800000, "user": {"id": "x"}}',
        '{"id": 3, "text": "1.50", "lang": "[1e3]", "timestamp_ms": "0", "user": {"name": 1E400}}',
    ]
    write_archive_file(tmp_path, "2017-01/01/00/a.json.bz2", lines)
    assert_same_rows(
        archive.read_archive(spark, str(tmp_path)).select(
            "id", "text", "lang", "timestamp_ms", "username", "user_id"
        ),
        [
            (1, "1.50", "1e3", "1483228800000.0", "-0", 7),
            (2, '{"a":[1.50,"2\\"3"]}', "true", "1483228800000", None, None),
            (3, "1.50", "[1e3]", "0", "1E400", None),
        ],
    )


def test_crafted_lines_cannot_spoof_or_break_completeness_check(spark, tmp_path):
    lines = [
        '{"id": 1, "end_of_line": true, "line_hash": {"a": 1}, "fault": "x", "pair": []}',
        '{"id":3,"text":"x"},{"end_of_line":true}] junk',
        '{"id":4},{"line_hash":"0"}]} junk',
        '{"id":5},{"id":6}',
        '{"id":7}],"pair":[{"id":8}',
    ]
    write_archive_file(tmp_path, "2017-01/01/00/a.json.bz2", lines)
    assert_same_rows(
        archive.read_archive(spark, str(tmp_path)).select("id"), [(1,), *[(None,)] * 4]
    )


def test_readers_raise_on_files_spark_would_skip(spark, tmp_path):
    write_archive_file(tmp_path, "2017-01/01/00/_b.json.bz2", ['{"id": 1}'])
    for read in (archive.read_archive, archive.stream_archive):
        with pytest.raises(ValueError, match="_b.json.bz2"):
            read(spark, str(tmp_path))


def test_restore_archive_limits_file_count_per_hour(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "LINES_PER_PIECE", 1)
    monkeypatch.setattr(archive, "FILES_PER_GROUP", 2)
    rows = [
        (f"2017-01/01/05/_{file_no}.json.bz2", line_no, "{}")
        for file_no in range(30)
        for line_no in range(30)
    ]
    archive.restore_archive(
        make_df(spark, rows, "path STRING, line_no BIGINT, line STRING"), str(tmp_path)
    )
    assert (
        len(list(tmp_path.glob("2017-01/01/05/*.json.bz2")))
        == 2 * archive.GROUPS_PER_HOUR
    )
    assert archive.read_archive(spark, str(tmp_path)).count() == len(rows)


def test_restore_archive_splits_large_file_and_preserves_line_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "LINES_PER_PIECE", 4)
    lines = ["één", "", *"abcdefgh"]
    rows = [
        ("2017-01/01/05/a b.json.bz2", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    archive.restore_archive(
        make_df(spark, rows[::-1], "path STRING, line_no BIGINT, line STRING"),
        str(tmp_path),
    )
    part_files = sorted(tmp_path.glob("2017-01/01/05/*.json.bz2"))
    assert len(part_files) == 3
    assert (
        b"".join(bz2.decompress(file.read_bytes()) for file in part_files)
        .decode()
        .splitlines()
        == lines
    )


def test_file_and_in_memory_word_lists_combine_into_one_dictionary(spark, tmp_path):
    file = tmp_path / "dutch.txt"
    file.write_text("Één\r\néén\n\nad hoc\n...\nwater\n", encoding="utf-8")
    words_df = read_word_file(spark, str(file), "nl").union(
        create_word_list_df(spark, ["Water", "it's", "RT"], "en")
    )
    expected = [
        ("nl", "één", 2),
        ("nl", "ad hoc", 1),
        ("nl", "water", 1),
        ("en", "water", 1),
        ("en", "its", 1),
    ]
    assert_same_rows(count_entries(words_df), expected)


def test_replace_overwrites_only_specified_day_partitions(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA)
    assert table.read().collect() == []
    table.replace(
        make_df(
            spark, [(DAY_1, 1), (DAY_2, 2), (DAY_3, 3), ("../odd", 4)], COUNTS_SCHEMA
        )
    )
    mtimes_before = get_file_mtimes(tmp_path / "table" / f"day={DAY_1}")

    table.replace(
        make_df(spark, [(DAY_2, 20)], COUNTS_SCHEMA), [DAY_2, DAY_3, "../odd"]
    )
    assert_same_rows(table.read(), [(DAY_1, 1), (DAY_2, 20)])
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "table" / f"day={DAY_1}") == mtimes_before
    )


def add_up(stored, changes):
    return stored.union(changes).groupBy("day").agg(F.sum("amount").alias("amount"))


@pytest.mark.parametrize(
    "batches", [("monday", "tuesday"), (0, 1)], ids=["named", "numbered"]
)
def test_merge_is_atomic_and_idempotent(spark, tmp_path, batches):
    def open_table():
        return CopyOnWriteTable(spark, str(tmp_path), COUNTS_SCHEMA, F.col("day"))

    def fail_while_writing(stored, changes):
        return changes.withColumn(
            "amount", F.raise_error(F.lit("executor lost")).cast("long")
        )

    first_df = make_df(spark, [(DAY_1, 1), (DAY_2, 2)], COUNTS_SCHEMA)
    second_df = make_df(spark, [(DAY_2, 10)], COUNTS_SCHEMA)
    open_table().merge(batches[0], first_df, add_up)
    with pytest.raises(PySparkException, match="executor lost"):
        open_table().merge(batches[1], second_df, fail_while_writing)
    assert_same_rows(open_table().read(), first_df)

    for batch_id, changes in [
        (batches[1], second_df),
        (batches[1], second_df),
        (batches[0], first_df),
    ]:
        open_table().merge(batch_id, changes, add_up)
    assert_same_rows(open_table().read(), [(DAY_1, 1), (DAY_2, 12)])


def test_folder_is_unused_once_all_its_partitions_are_replaced(spark, tmp_path):
    table = CopyOnWriteTable(spark, str(tmp_path), COUNTS_SCHEMA, F.col("day"))
    table.merge(0, make_df(spark, [(DAY_1, 1), (DAY_2, 1)], COUNTS_SCHEMA), add_up)
    table.merge(1, make_df(spark, [(DAY_1, 1)], COUNTS_SCHEMA), add_up)
    assert table.unused_folders() == []
    table.merge(2, make_df(spark, [(DAY_2, 1)], COUNTS_SCHEMA), add_up)
    (unused_folder,) = table.unused_folders()
    assert not any(
        unused_folder.rsplit("/", 1)[1] in file for file in table.read().inputFiles()
    )


def test_deltas_are_idempotent_and_periodically_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_table, "MAX_DELTAS", 2)
    file_counts = []
    for batch_id in (0, 1, 1, 2):
        table = DeltaTable(
            spark, str(tmp_path), COUNTS_SCHEMA, F.col("day"), ["day"], amount=F.sum
        )
        table.add(
            batch_id, make_df(spark, [(DAY_1, 10**batch_id)], COUNTS_SCHEMA), [DAY_1]
        )
        file_counts.append(len(table.deltas().inputFiles()))
    assert file_counts == [1, 2, 2, 1]
    assert_same_rows(table.read(), [(DAY_1, 111)])


def test_concurrent_writer_cannot_overwrite_commit_log_entry(spark, tmp_path):
    first_log = CommitLog(spark, str(tmp_path))
    second_log = CommitLog(spark, str(tmp_path))
    first_log.commit(writer="one")
    with pytest.raises(FileExistsError):
        second_log.commit(writer="other")
    assert CommitLog(spark, str(tmp_path)).state == {"writer": "one"}


def test_intermediate_results_use_checkpoint_dir(spark):
    assert workspace.new_folder_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


@pytest.mark.parametrize(
    ("rows", "is_shuffled"),
    [(10**3, False), (300_000, True), (10**7, False), (10**12, False)],
)
def test_repartitions_only_inputs_that_would_leave_cores_idle(spark, rows, is_shuffled):
    assert (
        "Exchange" in plan_of(workspace.repartition_if_small(spark.range(rows)))
    ) == is_shuffled


@pytest.mark.parametrize(
    ("master", "settings", "tasks"),
    [
        ("yarn", {}, 200),
        ("yarn", {workspace.SHUFFLE_PARTITIONS_KEY: "20000"}, 20_000),
        (
            "yarn",
            {workspace.SHUFFLE_PARTITIONS_KEY: "20000", workspace.TASK_COUNT_KEY: "80"},
            80,
        ),
        ("local[2]", {workspace.SHUFFLE_PARTITIONS_KEY: "500"}, 500),
        ("local[2]", {}, 4),
    ],
)
def test_task_count_prefers_config_over_default_parallelism(
    spark, master, settings, tasks
):
    conf = spark.newSession().conf
    conf.unset(workspace.SHUFFLE_PARTITIONS_KEY)
    for key, value in settings.items():
        conf.set(key, value)
    session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(master=master, defaultParallelism=2)
    )
    assert workspace.get_task_count(session) == tasks


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert workspace.run_concurrently(
        spark, spark.range(3).count, spark.range(5).count
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_session_settings_are_restored_after_error(spark):
    conf_before = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "7", "spark.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "7"
        raise KeyError
    assert spark.conf.getAll == conf_before
