"""Archive health checks: line validation and ingestion gap detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spellclock.functions.clock import epoch_millis, epoch_seconds, seconds_between
from spellclock.operators.lookup import Lookup
from spellclock.sources.archive import DAY_PREFIX_LENGTH, is_archive_file, is_blank
from spellclock.sources.records import post_fields, with_record
from spellclock.sources.workspace import materialize

QUARANTINED_KINDS = ("stray_file", "malformed", "incomplete_post")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Label each raw `(path, line_no, line)` row with the first matching `kind`."""
    record = F.col("record")
    fields = post_fields(record)
    null_count = sum(
        fields[name].isNull().cast("int") for name in ("id", "text", "user_id")
    )
    kind = (
        F.when(~is_archive_file(F.col("path")), "stray_file")
        .when(is_blank(F.col("line")), "blank")
        .when(record.isNull(), "malformed")
        .when(record["delete"].isNotNull(), "delete_notice")
        .when(null_count == 3, "other_notice")
        .when(
            (null_count > 0) | epoch_millis(fields["timestamp_ms"]).isNull(),
            "incomplete_post",
        )
        .otherwise("post")
    )
    return with_record(lines, "line").select(*lines.columns, kind.alias("kind"))


def validate_lines(lines: DataFrame, quarantine_folder: str) -> DataFrame:
    """Write invalid lines unchanged to the quarantine folder, and count all lines by day folder and kind."""
    is_invalid = F.col("kind").isin(*QUARANTINED_KINDS)
    classified_lines = materialize(
        classify_lines(lines).withColumn("line", F.when(is_invalid, F.col("line")))
    )
    classified_lines.filter(is_invalid).write.parquet(quarantine_folder, "overwrite")
    return classified_lines.groupBy(
        F.substring("path", 1, DAY_PREFIX_LENGTH).alias("folder"), "kind"
    ).agg(F.count("*").alias("num_lines"), F.count_distinct("path").alias("num_files"))


def find_ingestion_gaps(posts: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Find gaps in `received_at` longer than `min_minutes`, with the number of rows received at the end of each.

    Such a gap cannot fit inside a time slot of `min_minutes`, so only each slot's first and last timestamps matter.
    The unpartitioned window therefore processes one row per slot (144 a day by default), regardless of post volume.
    A second scan counts the rows at the end of each gap.
    """
    slots = posts.groupBy(
        F.floor(epoch_seconds(F.col("received_at")) / (60 * min_minutes)).alias("slot")
    ).agg(
        F.min("received_at").alias("gap_end"),
        F.max("received_at").alias("latest"),
        F.count("*").alias("rows"),
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    candidate_gaps = slots.select(
        F.lag("latest").over(Window.orderBy("slot")).alias("gap_start"), end, "rows"
    )
    gaps = Lookup(
        candidate_gaps,
        ["gap_end"],
        "rows",
        where=end - start > F.make_dt_interval(mins=F.lit(min_minutes)),
    )
    return (
        gaps.join(posts.select(F.col("received_at").alias("gap_end")))
        .groupBy(start, end, seconds_between(start, end).alias("gap_seconds"))
        .agg(F.count("*").alias("rows_at_end"))
    )
