"""Strict parsing of each archive line as a single JSON object.

Spark's parser ignores text after the first value, returns partial results for malformed lines, and reserializes
numbers that it reads as strings. Each line is therefore parsed as the middle element of a three-element array, which
stays intact only if the line is well-formed. The outer elements are sentinels holding the line's hash, which the line
cannot forge. Almost all lines need only this one parse; only those with a type mismatch or a reserialized number are
parsed again.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.sources.schemas import RAW_NOTICE_SCHEMA, RAW_POST_SCHEMA

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_STRING_FIELDS = (
    "text",
    "lang",
    "timestamp_ms",
    "user.name",
    "user.lang",
    "user.time_zone",
)
# Matches the parser's reserialized form of an object, array, decimal, exponent or negative zero.
_RESERIALIZED_PATTERN = (
    r"\A(?:[\[{].*[\]}]|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|\"?-?Infinity\"?|0)\z"
)
# Captures the text up to the next number outside a string (group 1) and that number (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-+.0-9Ee]++)'


def with_record(lines: DataFrame, column: str) -> DataFrame:
    """Parse `column` into a `record` struct of the declared fields, or null if it is not one complete JSON object.

    Non-string values in string fields become JSON text, with number formatting preserved and whitespace removed.
    """
    line = F.col(column)
    line_hash = F.xxhash64(column).cast("string")
    sentinel = F.concat(F.lit('{"line_hash":"'), line_hash, F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"trio":['),
        sentinel,
        F.lit(","),
        line,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def parse_wrapped(*fields: str) -> Column:
        element_schema = ", ".join([*fields, "line_hash STRING"])
        return F.from_json(
            wrapped_json,
            f"trio ARRAY<STRUCT<{element_schema}>>, fault STRING",
            STRICT_JSON_OPTIONS,
        )

    def is_valid(parsed: str) -> Column:
        items = F.col(f"{parsed}.trio")
        has_sentinels = (F.get(items, 0)["line_hash"] == line_hash) & (
            F.get(items, 2)["line_hash"] == line_hash
        )
        return (
            F.col(f"{parsed}.fault").isNull()
            & (F.array_size(items) == 3)
            & has_sentinels
            & F.get(items, 1).isNotNull()
        )

    is_reserialized = reduce(
        or_,
        (
            F.col(f"typed.{name}").rlike(_RESERIALIZED_PATTERN)
            for name in _STRING_FIELDS
        ),
    )
    marked_line = F.regexp_replace(
        line, F.lit(_NEXT_NUMBER_PATTERN), F.format_string('$1"%s:$2"', line_hash)
    )
    restored = F.col("typed")
    marker_pattern = F.format_string('"?%s:([^"]++)"?', line_hash)
    for name in _STRING_FIELDS:
        restored = restored.withField(
            name, F.regexp_replace(f"marked.{name}", marker_pattern, F.lit("$1"))
        )
    return (
        lines.withColumn("parsed", parse_wrapped(RAW_POST_SCHEMA))
        .withColumn(
            "plain",
            F.when(is_valid("parsed"), F.get("parsed.trio", 1).dropFields("line_hash")),
        )
        .withColumn("skimmed", F.when(F.col("plain").isNull(), parse_wrapped()))
        .withColumn(
            "typed",
            F.coalesce(
                "plain", F.when(is_valid("skimmed"), _parse(line, RAW_POST_SCHEMA))
            ),
        )
        .withColumn(
            "marked", F.when(is_reserialized, _parse(marked_line, RAW_POST_SCHEMA))
        )
        .select(
            *lines.columns,
            F.when(F.col("marked").isNull(), F.col("typed"))
            .otherwise(restored)
            .alias("record"),
        )
    )


def post_fields(record: Column) -> dict[str, Column]:
    """Return the ten flattened post columns of a parsed record, keyed by name."""
    author = record["user"]
    return {
        "id": record["id"],
        "text": record["text"],
        "lang": record["lang"],
        "user_lang": author["lang"],
        "user_id": author["id"],
        "username": author["name"],
        "verified": author["verified"],
        "timestamp_ms": record["timestamp_ms"],
        "time_zone": author["time_zone"],
        "utc_offset": author["utc_offset"],
    }


def parse_delete_notice(record: Column, line: Column) -> Column:
    """Extract the deleted post's `id` and `user_id`, or return null if the record is not a delete notice."""
    return F.when(
        record["delete"].isNotNull(),
        _parse(line, RAW_NOTICE_SCHEMA)["delete"]["status"],
    )


def _parse(line: Column, schema: str) -> Column:
    return F.from_json(line, schema, STRICT_JSON_OPTIONS)
