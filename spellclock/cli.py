"""Study how spelling in short posts changes over the day."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spellclock import catalog
from spellclock.operators.dictionary import Dictionary
from spellclock.plans import study
from spellclock.plans.deletions import remove_deleted_posts
from spellclock.plans.output import StudyOutput
from spellclock.rules import DEFAULT_MATCH, DEFAULT_RULES, MatchRules, StudyRules
from spellclock.session import build_session
from spellclock.sources.archive import archive_days, read_archive, stream_archive
from spellclock.sources.schemas import DELETE_NOTICES_SCHEMA
from spellclock.sources.wordlists import read_word_file
from spellclock.streaming.intake import ArchiveIngest

MAX_DISPLAY_ROWS = 20
MAX_COLUMN_WIDTH = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    arguments = build_parser().parse_args(argv)
    if arguments.command == "list":
        print(_format_query_list())
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spellclock").setLevel(logging.INFO)
    result = arguments.run(build_session(f"spellclock {arguments.command}"), arguments)
    result.show(MAX_DISPLAY_ROWS, MAX_COLUMN_WIDTH)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    days_parser = argparse.ArgumentParser(add_help=False)
    days_parser.add_argument(
        "--days",
        type=parse_days,
        help="days and ranges, as in 2017-01-01..2017-01-03,2017-01-07",
    )
    archive_parser = argparse.ArgumentParser(add_help=False)
    archive_parser.add_argument(
        "--archive", required=True, help="folder that holds YYYY-MM/DD/HH/NAME.json.bz2"
    )

    parser = argparse.ArgumentParser(prog="spellclock", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    command = commands.add_parser(
        "study",
        parents=[archive_parser, days_parser],
        help="score an archive and run the six tests",
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="keep the days that an earlier run finished",
    )
    _add_scoring_options(command)
    command.set_defaults(run=_run_study)

    command = commands.add_parser(
        "nightly",
        parents=[archive_parser],
        help="add one day and its delete notices to a study",
    )
    command.add_argument(
        "--day", required=True, type=date.fromisoformat, help="the archive day to add"
    )
    _add_scoring_options(command)
    command.set_defaults(run=_run_nightly)

    command = commands.add_parser(
        "analyse", parents=[days_parser], help="run the six tests on stored scores"
    )
    command.add_argument(
        "--output", required=True, help="output folder of an earlier study"
    )
    command.set_defaults(run=_run_analyse)

    command = commands.add_parser(
        "withdraw", help="take posts that their authors deleted out of stored scores"
    )
    command.add_argument(
        "--output", required=True, help="output folder of an earlier study"
    )
    command.add_argument(
        "--notices",
        required=True,
        help="Parquet table of delete notices: post_id and user_id",
    )
    command.set_defaults(run=_run_withdraw)

    command = commands.add_parser(
        "ingest",
        parents=[archive_parser],
        help="add an archive's new files to a table of posts",
    )
    command.add_argument(
        "--output",
        required=True,
        help="folder for the table and the stream's checkpoint",
    )
    command.set_defaults(run=_run_ingest)

    command = commands.add_parser(
        "preview",
        parents=[archive_parser, days_parser],
        help="show the first posts of an archive",
    )
    command.set_defaults(run=_run_preview)

    command = commands.add_parser(
        "query", help="run one query on a folder of input tables"
    )
    command.add_argument(
        "name",
        choices=catalog.get_all_queries(),
        metavar="NAME",
        help="a name from `list`",
    )
    command.add_argument(
        "--data", required=True, help="folder that holds the tables as NAME.parquet"
    )
    command.add_argument(
        "--save", help="new folder to store the whole result in, as Parquet"
    )
    command.add_argument(
        "--output", help="folder in which a storing or streaming query keeps its tables"
    )
    command.set_defaults(run=_run_query)

    commands.add_parser("list", help="list the queries")
    return parser


def parse_days(text: str) -> list[str]:
    """Parse comma-separated dates and inclusive `FIRST..LAST` ranges into sorted, distinct ISO dates."""
    days = set()
    for part in text.split(","):
        start, _, end = part.partition("..")
        start_date, end_date = date.fromisoformat(start), date.fromisoformat(
            end or start
        )
        if end_date < start_date:
            raise argparse.ArgumentTypeError(f"{part} ends before it starts")
        days.update(
            start_date + timedelta(days=offset)
            for offset in range((end_date - start_date).days + 1)
        )
    return sorted(day.isoformat() for day in days)


def _add_scoring_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--english", required=True, help="English word list, one entry per line"
    )
    parser.add_argument(
        "--dutch", required=True, help="Dutch word list, one entry per line"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the daily tables and the reports"
    )
    parser.add_argument(
        "--tasks",
        type=int,
        metavar="N",
        help="tasks of the spell check; never changes a result",
    )
    rules = parser.add_argument_group("rules")
    thresholds = {
        "--min-buckets": (
            DEFAULT_RULES.min_buckets,
            "parts of the day in which an author must have posted",
        ),
        "--min-word-len": (DEFAULT_MATCH.min_word_len, "shortest word to check"),
        "--max-length-diff": (
            DEFAULT_MATCH.max_length_diff,
            "greatest length difference to a candidate spelling",
        ),
        "--max-edit-dist": (
            DEFAULT_MATCH.max_edit_dist,
            "greatest edit distance to a candidate spelling",
        ),
    }
    for option, (default, help_text) in thresholds.items():
        rules.add_argument(
            option,
            type=int,
            default=default,
            metavar="N",
            help=f"{help_text} (default {default})",
        )
    rules.add_argument(
        "--exact-languages", action="store_true", help="accept only the tags en and nl"
    )
    rules.add_argument(
        "--by-word",
        action="store_true",
        help="remove a tag or mention without the words after it",
    )
    rules.add_argument("--strip-links", action="store_true", help="remove links")


def _run_study(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    days = _validate_days(spark, arguments.archive, arguments.days)
    output = StudyOutput(spark, arguments.output)
    dictionary = _dictionary(spark, arguments)
    return study.run_study(
        arguments.archive, days, dictionary, output, _rules(arguments), arguments.resume
    )


def _run_nightly(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    (day,) = _validate_days(spark, arguments.archive, [arguments.day.isoformat()])
    output = StudyOutput(spark, arguments.output)
    return study.upsert_study_day(
        arguments.archive, day, _dictionary(spark, arguments), output, _rules(arguments)
    )


def _rules(arguments: argparse.Namespace) -> StudyRules:
    return StudyRules(
        min_buckets=arguments.min_buckets,
        exact_languages=arguments.exact_languages,
        by_word=arguments.by_word,
        strip_links=arguments.strip_links,
        match=MatchRules(
            arguments.min_word_len,
            arguments.max_length_diff,
            arguments.max_edit_dist,
            arguments.tasks,
        ),
    )


def _dictionary(spark: SparkSession, arguments: argparse.Namespace) -> Dictionary:
    word_lists = read_word_file(spark, arguments.english, "en").union(
        read_word_file(spark, arguments.dutch, "nl")
    )
    dictionary = Dictionary.from_word_lists(word_lists)
    if not dictionary.longest:
        raise SystemExit("the word lists hold no words")
    return dictionary


def _run_analyse(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    output = _open_existing_study(spark, arguments.output, arguments.days or ())
    return study.analyse(output, arguments.days or output.complete_days)


def _run_withdraw(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    notices = spark.read.schema(DELETE_NOTICES_SCHEMA).parquet(arguments.notices)
    return remove_deleted_posts(
        _open_existing_study(spark, arguments.output).scored, notices
    )


def _run_ingest(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = ArchiveIngest(spark, arguments.output)
    job.catch_up(stream_archive(spark, arguments.archive))
    return job.read()


def _run_preview(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return read_archive(
        spark,
        arguments.archive,
        _validate_days(spark, arguments.archive, arguments.days),
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    query = catalog.get_all_queries()[arguments.name]
    if arguments.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(f"{arguments.name} keeps no tables; use --save for its result")
    result = query(
        spark,
        arguments.data,
        **({"output": arguments.output} if arguments.output else {}),
    )
    if arguments.save is None:
        return result
    result.write.parquet(arguments.save)
    return spark.read.schema(result.schema).parquet(arguments.save)


def _format_query_list() -> str:
    lines = []
    for package in catalog.PACKAGES:
        lines.append(f"{package}:")
        lines += [
            f"  {name:<32}{catalog.summary(query)}"
            for name, query in catalog.get_package_queries(package).items()
        ]
    return "\n".join(lines)


def _open_existing_study(
    spark: SparkSession, output_dir: str, days: Sequence[str] = ()
) -> StudyOutput:
    output = StudyOutput(spark, output_dir)
    if not output.complete_days or output.missing(days):
        raise SystemExit(
            f"{output_dir} holds no finished scores for {_format_days(output.missing(days))}"
        )
    return output


def _validate_days(
    spark: SparkSession, archive_dir: str, days: list[str] | None
) -> list[str]:
    """Return the requested days (default: all), exiting if any is missing so a typo cannot wipe stored results."""
    available_days = archive_days(spark, archive_dir)
    missing_days = sorted(set(days or ()) - set(available_days))
    if missing_days or not available_days:
        raise SystemExit(
            f"{archive_dir} has no folder for {_format_days(missing_days)}"
        )
    return days or available_days


def _format_days(days: Sequence[str]) -> str:
    return ", ".join(days) or "any day"
