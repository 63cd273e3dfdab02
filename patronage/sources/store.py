"""Parquet result tables with atomic commits.

Overwriting a Parquet folder in place exposes a partial table to readers if the job fails. Instead, every write
goes to a new folder, and each commit adds a small JSON manifest listing the current folders of every table.
A store supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import copy
import logging
import time
from collections import defaultdict
from collections.abc import Callable, Container, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.sources.files import HadoopPath, SequentialJsonLog, ManagedFolder
from patronage.sources.layout import PartitionLayout
from patronage.sources.literals import to_struct_type, create_literal_df
from patronage.sources.scratch import new_scratch_folder

log = logging.getLogger(__name__)

# Compaction threshold: the maximum number of append and upsert folders per partition.
MAX_FOLDERS = 16
# Hours to retain a superseded folder, so that in-flight reads can finish.
GRACE_SETTING = "spark.patronage.graceHours"
_GRACE_HOURS = "24"
# The catalog database in which published tables are registered as views. If unset, temporary views are used.
DATABASE_SETTING = "spark.patronage.database"

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _parse_partition_path(path: str) -> tuple[str, int | None]:
    """Split a path into its write folder and partition value (``None`` for unpartitioned tables)."""
    folder, _, partition = path.partition("/partition=")
    return folder, int(partition) if partition else None


@dataclass
class _ManifestEntry:
    """A table's metadata and paths, oldest first: ``parts`` hold base rows and ``changes`` hold upserts by ``keys``."""

    schema: dict
    layout: PartitionLayout | None = None
    parts: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    change_sets: int = 0

    def __post_init__(self) -> None:
        self.layout = self.layout and PartitionLayout(*self.layout)


class Store:
    """The tables under one output folder, as of its latest commit.

    ``root`` defaults to a new folder under ``spark.checkpoint.dir``. ``marks`` holds small JSON metadata values,
    such as a stream's last batch, that are committed atomically with the tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            new_scratch_folder(spark, "output")
            if root is None
            else HadoopPath(spark, root)
        )
        self.marks: dict[str, Any] = {}
        self._tables: dict[str, _ManifestEntry] = {}
        self._commits = SequentialJsonLog(self.root / "_commits")
        self._unused_since: dict[ManagedFolder, float | None] = {}
        if manifest := self._commits.latest():
            self.marks = manifest["marks"]
            self._tables = {
                name: _ManifestEntry(**entry)
                for name, entry in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._commits.count

    def layout(self, name: str) -> PartitionLayout | None:
        return self._tables[name].layout

    def read(
        self,
        name: str,
        key_filter: Transform = _identity,
        partitions: Container[int] | None = None,
    ) -> DataFrame:
        """Read a table, or only the given ``partitions``, merging upserts on read.

        ``key_filter`` runs before upserts are applied, so it must reference only key columns.
        """
        table = self._tables[name]
        base_paths, change_paths = (
            [
                path
                for path in paths
                if partitions is None or _parse_partition_path(path)[1] in partitions
            ]
            for paths in (table.parts, table.changes)
        )
        base_df = key_filter(self._scan(table, base_paths))
        if not change_paths:
            return base_df
        changes_df = key_filter(self._scan(table, change_paths, are_changes=True))
        upserts_df = (
            _get_latest_changes(changes_df, table.keys)
            .filter(~F.col("deletes"))
            .select(*base_df.columns)
        )
        return upserts_df.unionByName(base_df.join(changes_df, table.keys, "left_anti"))

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Atomically commit the block's writes and ``marks``, or roll back if it fails.

        Reads inside the block see its uncommitted writes.
        """
        previous_state = copy.deepcopy((self.marks, self._tables))
        try:
            yield
            tables = {name: asdict(entry) for name, entry in self._tables.items()}
            self._commits.add({"marks": self.marks, "tables": tables})
        except BaseException:
            self.marks, self._tables = previous_state
            raise
        self._remove_superseded()

    def declare(
        self, name: str, schema: StructType | str, layout: PartitionLayout | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(
            name, _ManifestEntry(to_struct_type(schema).jsonValue(), layout)
        )

    def snapshot(self, name: str, snapshot_name: str) -> None:
        """Create a zero-copy snapshot of a table under ``snapshot_name``."""
        self._tables[snapshot_name] = copy.deepcopy(self._tables[name])

    def publish(self, name: str, rows: DataFrame) -> int:
        """Overwrite a table in its own commit and register it. Record, log and return its row count."""
        with self.commit():
            self.replace(name, rows)
            # Counting reads only Parquet footers. An Observation would avoid that read, but it leaves the session
            # unserializable in Spark 4.1, which breaks every MLlib model that holds a training summary.
            row_count = self.marks[f"{name}_rows_published"] = self.read(name).count()
        self.register(name)
        log.info("wrote %d rows to %s in %s", row_count, name, self.root.uri)
        return row_count

    def register(self, name: str) -> None:
        """Create or replace a view in Spark's catalog over the current version of a published table."""
        if database := self.spark.conf.get(DATABASE_SETTING, None):
            [folder] = self._tables[name].parts
            path = (self.root / folder).qualified_uri.replace("`", "``")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{path}`"
            )
        else:
            self.read(name).createOrReplaceTempView(name)

    def replace(
        self, name: str, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> None:
        """Overwrite the table with ``rows``."""
        self._tables[name] = _ManifestEntry(
            rows.schema.jsonValue(), layout, self._write(name, rows, layout)
        )

    def append(
        self, name: str, rows: DataFrame, layout: PartitionLayout | None = None
    ) -> DataFrame:
        """Append ``rows`` and return a scan of the new files for cheap reuse. ``layout`` applies only to new tables."""
        self.declare(name, rows.schema, layout)
        table = self._tables[name]
        paths = self._write(name, rows, table.layout)
        table.parts = [*table.parts, *paths]
        return self._scan(table, paths)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        delete: Column | None = None,
    ) -> None:
        """Upsert ``rows`` by non-null ``keys``, writing only the changes. Rows matching ``delete`` are deleted."""
        is_deleted = F.lit(False) if delete is None else delete
        table = self._tables.get(name)
        if table is None or not (table.parts or table.changes):
            self.append(name, rows.filter(~is_deleted))
            return
        table.keys, table.change_sets = list(keys), table.change_sets + 1
        changes_df = rows.withColumns(
            {"change_set": F.lit(table.change_sets), "deletes": is_deleted}
        )
        table.changes += self._write(name, changes_df, table.layout)
        self.compact(name)

    def drop_partitions(self, name: str, partitions: Container[int | None]) -> None:
        self._forget(
            self._tables[name],
            lambda path: _parse_partition_path(path)[1] in partitions,
        )

    def compact(self, name: str, transform: Transform = _identity) -> None:
        """Compact partitions with more than ``MAX_FOLDERS`` folders, applying ``transform`` to their rows.

        The oldest (base) folder holds most of the data. It is rewritten only once the newer (delta) folders total
        at least half its size, so compaction cost scales with the volume of changes rather than the full history.
        """
        table = self._tables[name]
        paths_by_partition = defaultdict(list)
        for path in (*table.parts, *table.changes):
            paths_by_partition[_parse_partition_path(path)[1]].append(path)
        partitions_to_rewrite = set()
        paths_to_merge = set()
        for partition, (base_path, *delta_paths) in paths_by_partition.items():
            if len(delta_paths) < MAX_FOLDERS:
                continue
            if (
                2 * sum((self.root / path).size() for path in delta_paths)
                >= (self.root / base_path).size()
            ):
                partitions_to_rewrite.add(partition)
            else:
                paths_to_merge.update(delta_paths)
        if partitions_to_rewrite:
            rows = self.read(name, partitions=partitions_to_rewrite)
            self.drop_partitions(name, partitions_to_rewrite)
            self.append(name, transform(rows))
        if append_paths := sorted(paths_to_merge.intersection(table.parts)):
            self.append(name, transform(self._scan(table, append_paths)))
        if change_paths := sorted(paths_to_merge.intersection(table.changes)):
            merged_df = _get_latest_changes(
                self._scan(table, change_paths, are_changes=True), table.keys
            )
            table.changes += self._write(name, merged_df, table.layout)
        self._forget(table, paths_to_merge.__contains__)

    def unused_folders(self) -> list[str]:
        """List table folders not referenced by the latest commit. They are safe to delete once no job uses them."""
        all_folders = {
            f"{name}/{folder}" for name in self for folder in (self.root / name).names()
        }
        return [
            (self.root / folder).uri
            for folder in sorted(all_folders - self._folders_in_use())
        ]

    def _folders_in_use(self) -> set[str]:
        return {
            _parse_partition_path(path)[0]
            for table in self._tables.values()
            for path in (*table.parts, *table.changes)
        }

    @staticmethod
    def _forget(table: _ManifestEntry, should_remove: Callable[[str], bool]) -> None:
        table.parts = [path for path in table.parts if not should_remove(path)]
        table.changes = [path for path in table.changes if not should_remove(path)]

    def _scan(
        self, table: _ManifestEntry, paths: Sequence[str], are_changes: bool = False
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if are_changes:
            schema.add("change_set", "integer").add("deletes", "boolean")
        if not paths:
            return create_literal_df(self.spark, [], schema)
        folders = sorted(
            {f"{self.root.uri}/{_parse_partition_path(path)[0]}" for path in paths}
        )
        if table.layout is None:
            return self.spark.read.schema(schema).parquet(*folders)
        reader = self.spark.read.schema(
            schema.add("write", "string").add("partition", "long")
        )
        partition_keys = ", ".join(
            repr(path.partition("/write=")[2].replace("partition=", ""))
            for path in paths
        )
        rows = reader.option("basePath", folders[0].rpartition("/")[0]).parquet(
            *folders
        )
        return rows.filter(
            f"concat(write, '/', `partition`) IN ({partition_keys})"
        ).drop("write", "partition")

    def _write(
        self, name: str, rows: DataFrame, layout: PartitionLayout | None
    ) -> list[str]:
        """Write ``rows`` to a new folder and return its relative path, or one path per partition if partitioned."""
        folder = ManagedFolder(
            self.root, f"{name}/{'write=' if layout else ''}v{self.version + 1}"
        )
        self._unused_since[folder] = None
        if layout is None:
            rows.write.parquet(folder.uri)
            return [folder.name]
        rows = rows.withColumn("partition", F.expr(layout.partition))
        rows = rows.hint("rebalance", "partition") if layout.gather else rows
        rows.sortWithinPartitions("partition", *layout.order).write.partitionBy(
            "partition"
        ).parquet(folder.uri)
        return [f"{folder.name}/{partition}" for partition in folder.names()]

    def _remove_superseded(self) -> None:
        """Delete folders written by this instance that have been unreferenced for at least the grace period."""
        referenced_folders = self._folders_in_use()
        now = time.monotonic()
        grace_seconds = 3600 * float(self.spark.conf.get(GRACE_SETTING, _GRACE_HOURS))
        for folder, unused_since in list(self._unused_since.items()):
            if unused_since is None:
                self._unused_since[folder] = (
                    None if folder.name in referenced_folders else now
                )
            elif now - unused_since >= grace_seconds:
                folder.remove()
                del self._unused_since[folder]


def _get_latest_changes(changes_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest change for each key. Assumes at most one row per key in each folder."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("change_set"))
    )
    return (
        changes_df.withColumn("age", row_number).filter(F.col("age") == 1).drop("age")
    )


def publish(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Overwrite the table ``name`` under ``output_dir`` with ``df``, log its row count and read it back."""
    store = Store(df.sparkSession, output_dir)
    store.publish(name, df)
    return store.read(name)
