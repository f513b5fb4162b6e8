"""Hadoop file system utilities and a single-file report writer."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Characters that Spark percent-encodes in partition folder names.
_ESCAPED_IN_FOLDER_NAMES = re.compile(r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]""")


class HadoopFileSystem:
    """A wrapper for any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Check whether a file or folder exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern in ascending order."""
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def any_match(self, pattern: str) -> str | None:
        """Return any one path matching a glob pattern, or None if there is no match."""
        fs, hadoop_path = self._locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[0].getPath().toString() if matches else None

    def publish(self, source: str, target: str) -> None:
        """Rename a fully written file or folder to its final path, which must not already exist."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(
            self._path_class(source), hadoop_path
        ):
            raise FileExistsError(f"cannot publish {source} as {target}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under `parent` and delete it recursively on exit."""
        temp_dir = f"{parent}/spellclock-scratch-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small binary file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_path, path)

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


class CommitLog:
    """Job state stored as sequentially numbered JSON files. Each commit adds a file; the latest is the current state.

    Only one writer is supported at a time. A second writer fails when its next sequence number already exists.
    """

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._files = HadoopFileSystem(spark)
        self._folder = log_dir
        entries = self._files.glob(f"{log_dir}/*.json")
        self._last = (
            int(entries[-1].rsplit("/", 1)[1].removesuffix(".json")) if entries else 0
        )
        self.state: dict = (
            json.loads(self._files.read_text(entries[-1])) if entries else {}
        )

    def commit(self, **updates) -> None:
        """Commit a new state with the given keys updated."""
        state = {**self.state, **updates}
        self._files.write_text(
            f"{self._folder}/{self._last + 1:010d}.json", json.dumps(state)
        )
        self._last += 1
        self.state = state


def partition_folder(root: str, column: str, value: str) -> str:
    """Return the Hive-style path that Spark uses for a partition value."""
    escaped_value = _ESCAPED_IN_FOLDER_NAMES.sub(
        lambda match: f"%{ord(match.group()):02X}", value
    )
    return f"{root}/{column}={escaped_value}"


def write_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Write a small DataFrame as a single CSV file with a header, then read it back."""
    report.repartition(1).sortWithinPartitions(*report.columns).write.csv(
        output_dir, mode="overwrite", header=True
    )
    return report.sparkSession.read.csv(output_dir, schema=report.schema, header=True)
