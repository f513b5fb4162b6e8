"""Parquet tables that merge batches of changes with exactly-once semantics."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.operators.lookup import Lookup
from spellclock.sources.files import HadoopFileSystem, CommitLog, partition_folder
from spellclock.sources.tables import column_names, create_empty_df
from spellclock.sources.workspace import materialize_with_metrics

# A batch is identified by a name, such as an archive day, or by a stream's monotonically increasing batch ID.
BatchId = str | int

MAX_DELTAS = 24


class _BatchTable:
    """A table whose writes go to new version folders and become visible once committed with their batch ID.

    This makes writes atomic and idempotent: a failed write leaves the table unchanged, and a replayed batch is skipped.

    Args:
        partition: a non-null partition expression. It must be derived from the row's key, and should co-locate
            the keys that a single batch touches.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partition: Column
    ) -> None:
        self._spark = spark
        self._root = root
        self._schema = schema
        self._columns = column_names(schema)
        self._partition = partition.cast("string")
        self._journal = CommitLog(spark, f"{root}/_journal")

    def has(self, batch_id: BatchId) -> bool:
        """Check whether the batch has already been committed."""
        if isinstance(batch_id, int):
            return batch_id <= self._journal.state.get("last_number", -1)
        return batch_id in self._journal.state.get("names", [])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        versions = self._versions()
        selected_partitions = (
            versions.keys() if partitions is None else versions.keys() & set(partitions)
        )
        paths = [
            self._folder(version, name)
            for name in sorted(selected_partitions)
            for version in versions[name]
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def unused_folders(self) -> list[str]:
        """List unreferenced version folders. The table never deletes them, as a reader may still be using one."""
        active_versions = {
            version for versions in self._versions().values() for version in versions
        }
        version_paths = HadoopFileSystem(self._spark).glob(f"{self._root}/v-*")
        return [
            path
            for path in version_paths
            if path.rsplit("/", 1)[1] not in active_versions
        ]

    def _write(
        self,
        batch_id: BatchId | None,
        rows: DataFrame,
        partitions: Iterable[str],
        replace: bool,
    ) -> None:
        """Append to or overwrite the given partitions, which must include every partition in `rows`."""
        version = f"v-{uuid.uuid4().hex}"
        partitioned_df = rows.select(
            *self._columns, self._partition.alias("part")
        ).hint("rebalance", "part")
        partitioned_df.write.parquet(f"{self._root}/{version}", partitionBy="part")

        fs = HadoopFileSystem(self._spark)
        versions = self._versions()
        for name in set(partitions):
            new_versions = [version] if fs.exists(self._folder(version, name)) else []
            versions[name] = (
                new_versions if replace else versions.get(name, []) + new_versions
            )
        entry = {
            "versions": {
                name: " ".join(version_ids)
                for name, version_ids in versions.items()
                if version_ids
            }
        }
        if isinstance(batch_id, int):
            entry["last_number"] = batch_id
        elif batch_id is not None:
            entry["names"] = [*self._journal.state.get("names", []), batch_id]
        self._journal.commit(**entry)

    def _crowded(self) -> list[str]:
        """List the partitions that need compaction."""
        return [
            name
            for name, versions in self._versions().items()
            if len(versions) > MAX_DELTAS
        ]

    def _versions(self) -> dict[str, list[str]]:
        return {
            name: versions.split()
            for name, versions in self._journal.state.get("versions", {}).items()
        }

    def _folder(self, version: str, partition: str) -> str:
        return partition_folder(f"{self._root}/{version}", "part", partition)


class CopyOnWriteTable(_BatchTable):
    """A table that upserts by rewriting the affected partitions. Suits batches that heavily modify a few partitions."""

    def merge(
        self,
        batch_id: BatchId,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `changes` with `combine(existing_rows, changes)`."""
        if self.has(batch_id):
            return
        changes, metrics = materialize_with_metrics(
            changes, partitions=F.collect_set(self._partition)
        )
        self._write(
            batch_id,
            combine(self.read(metrics["partitions"]), changes),
            metrics["partitions"],
            replace=True,
        )


class MergeOnReadTable(_BatchTable):
    """A table that upserts by appending a new row for each changed key. Suits wide rows that are rarely updated.

    Superseded rows have a lower `revision`. They are filtered out on read and removed when their partition is
    compacted, after more than `MAX_DELTAS` writes.

    Args:
        keys: the primary key columns, which must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition: Column,
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, root, f"{schema}, revision INT", partition)
        self._keys = keys

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest revision of each row, optionally limited to the given partitions."""
        revisions = self._revisions(partitions)
        updates = revisions.filter("revision > 0").groupBy(*self._keys)
        latest = Lookup(
            updates.agg(F.max("revision").alias("latest"), F.count("*").alias("rows")),
            self._keys,
            "rows",
        )
        return (
            latest.join(revisions, "left")
            .filter("revision = coalesce(latest, 0)")
            .select(*self._columns[:-1])
        )

    def merge(
        self,
        batch_id: BatchId,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Insert changes with new, unique keys and resolve key conflicts with `combine(existing_rows, changes)`.

        Conflicts are detected from the key columns alone, so unchanged rows stay in place.
        """
        if not self.has(batch_id):
            changes = changes.select(*self._columns[:-1])
            partitions = changes.agg(F.collect_set(self._partition)).first()[0]
            revisions = self._revisions(partitions)
            conflicts = self._repeated_keys(revisions, changes)
            existing_rows = (
                conflicts.join(revisions)
                .filter("revision = latest")
                .select(*changes.columns)
            )
            merged = combine(
                existing_rows,
                conflicts.join(changes, "left_semi").select(*changes.columns),
            )
            updates = (
                conflicts.join(merged)
                .withColumn("revision", F.expr("coalesce(latest + 1, 0)"))
                .drop("latest")
            )
            inserts = conflicts.join(changes, "left_anti").withColumn(
                "revision", F.lit(0)
            )
            self._write(
                batch_id, inserts.unionByName(updates), partitions, replace=False
            )
        if to_compact := self._crowded():
            self._write(
                None,
                self.read(to_compact).withColumn("revision", F.lit(0)),
                to_compact,
                replace=True,
            )

    def _revisions(self, partitions: Iterable[str] | None) -> DataFrame:
        """Read all revisions, including superseded ones. Rows written by a `CopyOnWriteTable` default to revision 0."""
        return super().read(partitions).fillna(0, ["revision"])

    def _repeated_keys(self, existing: DataFrame, changes: DataFrame) -> Lookup:
        """Find keys in `changes` that already exist or are duplicated, with their `latest` stored revision, if any."""
        keys = existing.select(*self._keys, "revision").unionByName(
            changes.select(*self._keys), allowMissingColumns=True
        )
        key_counts = keys.groupBy(*self._keys).agg(
            F.max("revision").alias("latest"),
            F.count("*").alias("rows"),
            F.count("revision").alias("stored"),
        )
        return Lookup(
            key_counts.filter("rows > greatest(stored, 1)").drop("stored"),
            self._keys,
            "rows",
        )


class DeltaTable(_BatchTable):
    """A table that upserts by appending deltas for changed keys only. Suits small updates to large partitions.

    Deltas are aggregated per key on read. A partition with more than `MAX_DELTAS` writes is compacted to one version.

    Args:
        keys: the primary key columns.
        aggregates: an associative and commutative aggregate function for each non-key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition: Column,
        keys: Sequence[str],
        **aggregates: Callable[[str], Column],
    ) -> None:
        super().__init__(spark, root, schema, partition)
        self._keys = keys
        self._aggregates = [
            agg_fn(name).alias(name) for name, agg_fn in aggregates.items()
        ]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the aggregated rows, optionally limited to the given partitions."""
        return self.combine(self.deltas(partitions))

    def deltas(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Scan the unaggregated deltas, so that callers can filter by key before any shuffle."""
        return super().read(partitions)

    def combine(self, deltas: DataFrame) -> DataFrame:
        """Aggregate deltas into one row per key."""
        return (
            deltas.groupBy(*reversed(self._keys))
            .agg(*self._aggregates)
            .select(*self._columns)
        )

    def add(
        self, batch_id: BatchId, deltas: DataFrame, partitions: Iterable[str]
    ) -> None:
        """Append a batch of deltas, all of which must belong to the given partitions."""
        if not self.has(batch_id):
            self._write(batch_id, deltas, partitions, replace=False)
        if to_compact := self._crowded():
            self._write(None, self.read(to_compact), to_compact, replace=True)


class PendingTable(_BatchTable):
    """A table that buffers rows for a later batch. Writes append, and compaction drops rows no longer pending."""

    def add(
        self,
        batch_id: BatchId,
        rows: DataFrame,
        partitions: Iterable[str],
        filter_pending: Callable[[DataFrame, list[str]], DataFrame],
    ) -> None:
        """Append a batch of rows, all of which must belong to the given partitions.

        Partitions with more than `MAX_DELTAS` writes are then overwritten with
        `filter_pending(partition_rows, partition_names)`.
        """
        if not self.has(batch_id):
            self._write(batch_id, rows, partitions, replace=False)
        if to_compact := self._crowded():
            self._write(
                None,
                filter_pending(self.read(to_compact), to_compact),
                to_compact,
                replace=True,
            )
