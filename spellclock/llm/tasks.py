"""Helpers for running the package's NumPy code in Spark tasks on size-bounded chunks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.llm.arrays import slice_by_size
from spellclock.sources.files import HadoopFileSystem
from spellclock.sources.workspace import new_folder_path

# This chunk size keeps intermediate arrays within a few tens of megabytes.
PORTION_BYTES = 1024 * 1024
ROW_BYTES = 32
# Spark's default Arrow batches are up to 64 MB, and the JVM and the Python worker each hold several copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 * 1024 * 1024

_SAMPLE_RANGE = 1 << 62
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet = WeakSet()
_package_upload_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors. Skipped if it was loaded from an archive, which implies `--py-files`."""
    with _package_upload_lock:
        if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_folder_path(spark, 'code')}.zip"
        HadoopFileSystem(spark).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(HadoopFileSystem(spark).any_match(path))
        _contexts_with_package.add(spark.sparkContext)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text`, so other input columns cannot collide with intermediate ones."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text())


def iter_text_chunks(texts: pa.Array, limit: int = PORTION_BYTES) -> Iterator[slice]:
    """Yield slices of about `limit` bytes without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, limit)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], schema: str
) -> Callable[[str], Column]:
    """Wrap a function over an array of texts in an Arrow UDF that is called with a text column name."""
    _configure_text_session(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf(schema)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    broadcast_func.value(texts[chunk])
                    for chunk in iter_text_chunks(texts)
                ]
            )
        release_memory()

    return lambda column: text_udf(sanitize_text(column))


def map_in_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    column: str = "text",
    limit: int = PORTION_BYTES,
) -> DataFrame:
    """Apply `func` to chunks holding about `limit` bytes of `column`. Each chunk may produce any number of rows."""
    _configure_text_session(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch[column], limit):
                yield from func(batch[chunk])
        release_memory()

    return df.mapInArrow(process_batches, schema)


def bounded_sample(df: DataFrame, row_count: int, limit: int, *keys: str) -> DataFrame:
    """Sample up to `limit` rows with the smallest key hashes, ordered by hash. `row_count` may be an estimate.

    Prefiltering to about `2 * limit` rows keeps the final task's input from growing with the partition count.
    """
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(_SAMPLE_RANGE))
    fraction = min(1.0, 2 * limit / max(row_count, 1))
    return (
        df.filter(key_hash < int(fraction * _SAMPLE_RANGE))
        .orderBy(key_hash)
        .limit(limit)
    )


def sample_texts(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Sample up to `limit` distinct texts from a column. Only their hashes are sorted and broadcast."""
    texts = df.select(sanitize_text(column)).withColumn("text_hash", F.xxhash64(column))
    sampled_hashes = bounded_sample(
        texts.select("text_hash").distinct(), df.count(), limit, "text_hash"
    )
    return (
        texts.join(F.broadcast(sampled_hashes), "text_hash", "left_semi")
        .select(column)
        .distinct()
    )


def _configure_text_session(spark: SparkSession) -> None:
    """Ship the package to the executors and reduce the Arrow batch size unless it is already configured."""
    distribute_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
