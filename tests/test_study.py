"""End-to-end CLI tests for the study, from archive files to stored results. All posts and typos are synthetic."""

import csv
import json
from pathlib import Path

import pytest

from spellclock import cli
from spellclock.plans import queries, study
from spellclock.plans.output import StudyOutput
from spellclock.rules import StudyRules
from tests.awkward import DUTCH_WORDS, ENGLISH_WORDS, make_edge_case_posts
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    archive_line,
    get_file_mtimes,
    post,
    make_posts_df,
    write_archive_file,
    write_tables,
)
from tests.compare import assert_same_rows


def read_report(report_dir: Path) -> list[list[str]]:
    (csv_file,) = report_dir.glob("*.csv")
    return list(csv.reader(csv_file.read_text().splitlines()))


@pytest.fixture
def command(spark, tmp_path) -> list[str]:
    """Return `study` arguments for a three-day archive in which one user spells worse at night on days 1 and 2."""
    for day, night_text in [(DAY_1, "helo world"), (DAY_2, "helo wrld")]:
        posts = [
            post(1, 1, 7, "hello world", day),
            post(2, 1, 1, night_text, day),
            post(3, 1, 1, "a"),
            post(4, 2, 1),
        ]
        write_archive_file(
            tmp_path / "archive",
            f"2017-01/{day[-2:]}/00/a.json.bz2",
            [*map(archive_line, posts), "{"],
        )
    write_archive_file(
        tmp_path / "archive", "2017-01/03/00/a.json.bz2", ['{"delete": {}}']
    )
    (tmp_path / "english").write_text("\n".join(ENGLISH_WORDS), encoding="utf-8")
    (tmp_path / "dutch").write_text("\n".join(DUTCH_WORDS), encoding="utf-8")
    return [
        "study",
        *(
            f"--{name}={tmp_path / name}"
            for name in ("archive", "english", "dutch", "output")
        ),
    ]


EXPECTED_COUNTS = [
    ["day", "prefilter", "postfilter", "processed"],
    [DAY_1, "5", "3", "2"],
    [DAY_2, "5", "3", "2"],
    [DAY_3, "1", "0", "0"],
]


def test_study_writes_tables_and_reports_idempotently(spark, tmp_path, command):
    for _ in range(2):
        cli.main(command)
        output = StudyOutput(spark, str(tmp_path / "output"))
        assert_same_rows(
            output.scored.read().select("day", "tweet_id", "mistake_ratio"),
            [(DAY_1, 1, 0.0), (DAY_1, 2, 0.5), (DAY_2, 1, 0.0), (DAY_2, 2, 1.0)],
        )
        assert output.spellings.read().count() == 3 + 4
        assert read_report(tmp_path / "output" / "post_counts") == EXPECTED_COUNTS
        test_results = read_report(tmp_path / "output" / "signed_rank_tests")
        assert len(test_results) == 1 + 6
        assert [
            (row[3], row[6]) for row in test_results if row[:2] == ["morning", "night"]
        ] == [("2", "0.25")]


def test_resume_skips_completed_days_and_reports_on_all_days(tmp_path, command):
    cli.main([*command, "--days", DAY_1])
    mtimes_before = get_file_mtimes(
        tmp_path / "output" / "scored_posts" / f"day={DAY_1}"
    )
    cli.main([*command, "--resume"])
    assert (
        mtimes_before
        and get_file_mtimes(tmp_path / "output" / "scored_posts" / f"day={DAY_1}")
        == mtimes_before
    )
    assert read_report(tmp_path / "output" / "post_counts") == EXPECTED_COUNTS

    cli.main(["analyse", "--output", str(tmp_path / "output"), "--days", DAY_2])
    assert ["morning", "night", "1"] in [
        row[:3] for row in read_report(tmp_path / "output" / "signed_rank_tests")
    ]


def test_missing_input_exits_before_writing_output(tmp_path, command):
    with pytest.raises(SystemExit, match="2017-01-04"):
        cli.main([*command, "--days", "2017-01-03..2017-01-04"])
    with pytest.raises(SystemExit, match="no finished scores"):
        cli.main(["analyse", "--output", str(tmp_path / "output")])
    for word_list in ("english", "dutch"):
        (tmp_path / word_list).write_text("")
    with pytest.raises(SystemExit, match="no words"):
        cli.main(command)
    assert not (tmp_path / "output").exists()


def test_resume_after_failure_matches_uninterrupted_run(
    spark, tmp_path, dictionary, monkeypatch
):
    posts = make_posts_df(spark, make_edge_case_posts())
    baseline_output = StudyOutput(spark, str(tmp_path / "unbroken"))
    study.resume(posts, dictionary, baseline_output)

    failed_output = StudyOutput(spark, str(tmp_path / "stopped"))
    original_replace = failed_output.spellings.replace

    def fail_on_second_day(df, days):
        if DAY_2 in days:
            raise ConnectionError
        original_replace(df, days)

    monkeypatch.setattr(failed_output.spellings, "replace", fail_on_second_day)
    with pytest.raises(ConnectionError):
        study.resume(posts, dictionary, failed_output, days_per_step=1)
    assert failed_output.scored.read([DAY_2]).count() > 0

    resumed_output = StudyOutput(spark, str(tmp_path / "stopped"))
    study.resume(posts, dictionary, resumed_output)
    assert resumed_output.complete_days == {
        DAY_1: 1,
        DAY_2: 2,
        DAY_3: 2,
        "2017-01-04": 2,
    }
    assert_same_rows(resumed_output.scored.read(), baseline_output.scored.read())
    assert_same_rows(resumed_output.spellings.read(), baseline_output.spellings.read())


def test_rerun_with_no_scored_posts_clears_day_partition(spark, tmp_path, dictionary):
    posts = make_posts_df(
        spark,
        [
            post(hour, 1, hour, "hello", day)
            for hour in (1, 7)
            for day in (DAY_1, DAY_2)
        ],
    )
    output = StudyOutput(spark, str(tmp_path))
    study.process_days(posts, [DAY_1, DAY_2], dictionary, output)
    study.process_days(posts, [DAY_2], dictionary, output, StudyRules(min_buckets=3))
    assert_same_rows(
        output.summary().drop("finished_in_run"),
        [(DAY_1, 2, 2, 0, 1), (DAY_2, 0, 0, 0, 0)],
    )
    assert_same_rows(
        output.stage_counts([DAY_1, DAY_2]), [(DAY_1, 2, 2, 2), (DAY_2, 2, 0, 0)]
    )


def test_withdraw_removes_deleted_posts_from_completed_study(spark, tmp_path, command):
    cli.main([*command, "--days", DAY_1])
    data_dir = write_tables(tmp_path / "tables", delete_notices=[(2, 1, None, None)])
    cli.main(
        [
            "withdraw",
            "--output",
            str(tmp_path / "output"),
            "--notices",
            f"{data_dir}/delete_notices.parquet",
        ]
    )
    assert [
        row.tweet_id
        for row in StudyOutput(spark, str(tmp_path / "output")).scored.read().collect()
    ] == [1]
    cli.main([*command, "--days", DAY_1])
    assert [
        row.tweet_id
        for row in StudyOutput(spark, str(tmp_path / "output")).scored.read().collect()
    ] == [1]


def test_nightly_runs_exclude_deleted_posts_regardless_of_arrival_order(
    spark, tmp_path, command
):
    def make_notice(post_id, user_id) -> str:
        return json.dumps({"delete": {"status": {"id": post_id, "user_id": user_id}}})

    write_archive_file(
        tmp_path / "archive",
        "2017-01/03/01/a.json.bz2",
        [make_notice(2, 1), make_notice(1, 9), make_notice("1", 1)],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("spellclock-*/**/*.parquet"))
    for day, num_tasks in [(DAY_1, 1), (DAY_3, 2), (DAY_2, 5), (DAY_1, 3)]:
        cli.main(["nightly", *command[1:], "--day", day, "--tasks", str(num_tasks)])
    reports = [
        read_report(run_dir)[1]
        for run_dir in sorted((tmp_path / "output" / "nightly_tests").iterdir())
    ]
    expected = [
        ("1", DAY_1, "2"),
        ("2", DAY_3, "1"),
        ("3", DAY_2, "2"),
        ("4", DAY_1, "2"),
    ]
    assert [(row[0], row[1], row[4]) for row in reports] == expected
    assert [
        row.tweet_id
        for row in spark.read.parquet(
            str(tmp_path / "output" / "scored_posts")
        ).collect()
    ] == [1, 1]
    assert set(checkpoint_dir.glob("spellclock-*/**/*.parquet")) == staged_before


def test_query_rerun_overwrites_previous_output(spark, tmp_path, awkward_dir):
    counts = [
        queries.score_posts(spark, awkward_dir, output=str(tmp_path)).count()
        for _ in range(2)
    ]
    assert (
        counts[0]
        == counts[1]
        == spark.read.parquet(str(tmp_path / "scored_posts")).count()
        > 0
    )


def test_ingest_is_idempotent(spark, tmp_path, command):
    for _ in range(2):
        cli.main(
            [
                "ingest",
                "--archive",
                str(tmp_path / "archive"),
                "--output",
                str(tmp_path / "ingested"),
            ]
        )
    assert spark.read.parquet(str(tmp_path / "ingested" / "posts")).count() == 5 + 5 + 1


def test_preview_shows_posts(tmp_path, command, capsys):
    cli.main(["preview", "--archive", str(tmp_path / "archive"), "--days", DAY_2])
    assert "helo wrld" in capsys.readouterr().out


def test_queries_can_be_listed_and_saved(spark, tmp_path, awkward_dir, capsys):
    cli.main(["list"])
    assert "clean_post_text" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "clean_post_text",
            "--data",
            awkward_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        make_edge_case_posts()
    )


def test_parse_days_accepts_only_valid_dates_and_ranges():
    assert cli.parse_days("2017-01-31..2017-02-01,2017-01-05,2017-01-31") == [
        "2017-01-05",
        "2017-01-31",
        "2017-02-01",
    ]
    for invalid_days in ("2017-01-02..2017-01-01", "tomorrow"):
        with pytest.raises(SystemExit):
            cli.build_parser().parse_args(
                ["analyse", "--output", "x", "--days", invalid_days]
            )
