"""Helpers for building small test inputs."""

import bz2
import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spellclock.operators.dictionary import Dictionary
from spellclock.operators.lookup import BROADCAST_LIMIT_KEY
from spellclock.sources.schemas import POSTS_SCHEMA, TABLE_SCHEMAS

DAY_1, DAY_2, DAY_3 = DAYS = ("2017-01-01", "2017-01-02", "2017-01-03")
EPOCH = datetime(1970, 1, 1)


def make_timestamp(hour: float, day: str = DAY_1) -> datetime:
    """Return a naive UTC datetime `hour` hours after the start of `day`."""
    return datetime.fromisoformat(day) + timedelta(milliseconds=round(hour * 3_600_000))


def post(
    post_id: int | None,
    user_id: int | None,
    hour: float,
    text: str | None = "",
    day: str = DAY_1,
    **overrides,
) -> dict:
    """Build a post created and received at the given UTC hour. Defaults to English and a UTC offset of zero."""
    created_at = make_timestamp(hour, day)
    defaults = {
        "day": day,
        "id": post_id,
        "text": text,
        "lang": "en",
        "user_lang": "en",
        "user_id": user_id,
        "username": f"user {user_id}",
        "verified": False,
        "timestamp_ms": str((created_at - EPOCH) // timedelta(milliseconds=1)),
        "time_zone": None,
        "utc_offset": 0,
        "received_at": created_at,
    }
    return defaults | overrides


def archive_line(flat: dict) -> str:
    """Serialize a flat post record as a JSON line in the archive format."""
    author = {
        "id": flat["user_id"],
        "name": flat["username"],
        "lang": flat["user_lang"],
    }
    author |= {name: flat[name] for name in ("verified", "time_zone", "utc_offset")}
    return json.dumps(
        {name: flat[name] for name in ("id", "text", "lang", "timestamp_ms")}
        | {"user": author}
    )


def write_archive_file(root: Path, path: str, lines: Iterable[str]) -> None:
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(bz2.compress("".join(f"{line}\n" for line in lines).encode()))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from rows given as tuples or dicts."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_posts_df(spark: SparkSession, posts: Iterable[dict]) -> DataFrame:
    return make_df(spark, posts, POSTS_SCHEMA)


def make_words_df(spark: SparkSession, **words_by_lang: Iterable[str]) -> DataFrame:
    return make_df(
        spark,
        [(lang, word) for lang, words in words_by_lang.items() for word in words],
        "lang STRING, word STRING",
    )


def make_dictionary(spark: SparkSession, **words_by_lang: Iterable[str]) -> Dictionary:
    return Dictionary.from_word_lists(make_words_df(spark, **words_by_lang))


def write_tables(data_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def low_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session with a very low broadcast limit, so small inputs use the join strategies for large ones."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, 1500)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_file_mtimes(root: Path) -> dict[Path, int]:
    """Return the modification time of every file under `root`."""
    return {file: file.stat().st_mtime_ns for file in root.rglob("*") if file.is_file()}


def _to_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)
