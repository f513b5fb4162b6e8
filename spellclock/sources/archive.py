"""Read flattened posts from the archive and restore its files: bz2 JSON Lines in `YYYY-MM/DD/HH` folders."""

from collections.abc import Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.sources.files import HadoopFileSystem
from spellclock.sources.records import post_fields, with_record, parse_delete_notice
from spellclock.sources.schemas import ARCHIVE_POSTS_SCHEMA
from spellclock.sources.tables import create_empty_df
from spellclock.sources.workspace import (
    new_folder_path,
    run_concurrently,
    repartition_by_keys,
)

# Globs and regular expressions for the archive's directory layout.
DAY_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]/[0-9][0-9]"
DAY_PREFIX_LENGTH = len("YYYY-MM/DD")
HOUR_FOLDER_PATTERN = r"[0-9]{4}-[0-9]{2}/[0-9]{2}/[0-9]{2}/"
ARCHIVE_FILE_PATTERN = HOUR_FOLDER_PATTERN + r"[^/]+\.json\.bz2\z"

READ_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": "*.json.bz2",
    "recursiveFileLookup": True,
}
# Archive files under a day folder that Spark treats as hidden and would silently skip.
HIDDEN_FILES_GLOB = "[0-9][0-9]/[_.]*.json.bz2"

# Each hour is restored as a bounded number of files. Source files are hashed into groups, and fixed-size chunks of
# lines are distributed round-robin across a group's files, so no task has to compress or read an entire large file.
LINES_PER_PIECE = 10_000
GROUPS_PER_HOUR, FILES_PER_GROUP = 4, 16


def is_archive_file(path: Column) -> Column:
    """Check whether an archive-relative path matches `YYYY-MM/DD/HH/NAME.json.bz2`."""
    return path.rlike(r"\A" + ARCHIVE_FILE_PATTERN)


def archive_day(path: Column) -> Column:
    """Extract the day from an archive-relative path as `YYYY-MM-DD`."""
    return F.translate(F.left(path, F.lit(DAY_PREFIX_LENGTH)), "/", "-")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return ~line.rlike(r"[^ \t]")


def archive_days(spark: SparkSession, root: str) -> list[str]:
    """List the days that have a folder in the archive, as `YYYY-MM-DD`."""
    return [
        folder[-DAY_PREFIX_LENGTH:].replace("/", "-")
        for folder in HadoopFileSystem(spark).glob(f"{root}/{DAY_GLOB}")
    ]


def read_archive(
    spark: SparkSession, root: str, days: Iterable[str] | None = None
) -> DataFrame:
    """Read one flattened row per non-blank line, optionally limited to the given days.

    For notices and malformed lines, only `day` is populated.
    """
    return read_posts_and_notices(spark, root, days).drop("withdraws")


def read_posts_and_notices(
    spark: SparkSession, root: str, days: Iterable[str] | None = None
) -> DataFrame:
    """Read the same rows as `read_archive`, plus `withdraws`: the post `id` and `user_id` from each delete notice."""
    available_days = archive_days(spark, root)
    selected_days = (
        available_days if days is None else sorted(set(available_days) & set(days))
    )
    if not selected_days:
        return create_empty_df(
            spark,
            f"{ARCHIVE_POSTS_SCHEMA}, withdraws STRUCT<id: BIGINT, user_id: BIGINT>",
        )
    day_folders = [f"{root}/{'/'.join(day.rsplit('-', 1))}" for day in selected_days]
    _check_no_hidden_files(spark, day_folders)
    return _flatten(spark.read.text(day_folders, **READ_OPTIONS))


def stream_archive(
    spark: SparkSession, root: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as `read_archive`, picking up new files as they arrive."""
    reader = spark.readStream
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    _check_no_hidden_files(spark, [f"{root}/{DAY_GLOB}"])
    return _flatten(reader.text(f"{root}/{DAY_GLOB}", **READ_OPTIONS)).drop("withdraws")


def restore_archive(lines: DataFrame, root: str) -> None:
    """Write `(path, line_no, line)` rows back out as bz2 files in their hour folders under `root`.

    Spark writes and commits the files in a staging folder. Each is then renamed into place, so a stream watching
    `root` never sees a partial file. The number of renames scales with hours, not lines. Lines from files with
    unexpected names are written to `.tmp` files, and lines whose path is not directly in an hour folder are dropped.
    """
    spark, path = lines.sparkSession, F.col("path")
    group_id = F.pmod(F.hash(path), F.lit(GROUPS_PER_HOUR))
    file_index = F.pmod(
        F.floor(F.col("line_no") / LINES_PER_PIECE), F.lit(FILES_PER_GROUP)
    )
    suffix = F.when(is_archive_file(path), "").otherwise(".tmp")
    target_path = F.format_string(
        "%s/%d-%02d.json.bz2%s",
        F.substring_index(path, "/", 3),
        group_id,
        file_index,
        suffix,
    )
    staging_dir = new_folder_path(spark, "restore")
    routed_df = lines.filter(path.rlike(rf"\A{HOUR_FOLDER_PATTERN}[^/]+\z")).withColumn(
        "target", target_path
    )
    sorted_df = (
        repartition_by_keys(routed_df, "target")
        .sortWithinPartitions("target", "line_no")
        .select("target", "line")
    )
    sorted_df.write.partitionBy("target").option("maxRecordsPerFile", 0).text(
        staging_dir, compression="bzip2"
    )

    fs = HadoopFileSystem(spark)

    def publish(part_file: str) -> None:
        fs.publish(
            part_file,
            f"{root}/{unquote(part_file.split('/')[-2].removeprefix('target='))}",
        )

    run_concurrently(
        spark,
        *(
            partial(publish, part_file)
            for part_file in fs.glob(f"{staging_dir}/target=*/part-*")
        ),
    )


def _check_no_hidden_files(spark: SparkSession, day_folders: list[str]) -> None:
    fs = HadoopFileSystem(spark)
    for folder in day_folders:
        if hidden_file := fs.any_match(f"{folder}/{HIDDEN_FILES_GLOB}"):
            raise ValueError(
                f"Spark cannot read a file whose name starts with _ or a dot; rename {hidden_file}"
            )


def _flatten(raw_df: DataFrame) -> DataFrame:
    path = F.substring_index("_metadata.file_path", "/", -4)
    line = F.col("value")
    record = F.col("record")
    lines = raw_df.filter(is_archive_file(path) & ~is_blank(line)).select(
        archive_day(path).alias("day"), line
    )
    fields = post_fields(record) | {"withdraws": parse_delete_notice(record, line)}
    return with_record(lines, "value").withColumns(fields).drop("value", "record")
