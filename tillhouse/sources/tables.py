"""Atomic multi-table writes to Parquet, with snapshot isolation for concurrent readers.

Overwriting a Parquet directory deletes it first, so a crash loses data and a concurrent reader may find none.
Instead, every write goes to a new directory, ``_versions/<table>/write=<id>``, and a small versioned manifest lists
the directories in each table. Publishing the next manifest is the only step visible to readers, and only one
of two concurrent writers can succeed. Nothing is ever deleted, so existing snapshots remain readable. The leading
underscore hides the versions from plain Parquet readers, which would otherwise read them all as one table.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tillhouse.feeds import quoted
from tillhouse.session import new_scratch_path
from tillhouse.sources.folders import Folder
from tillhouse.sources.logs import CODEC, empty_table

_MANIFESTS = "_manifests"
_VERSIONS = "_versions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PublishConflictError(RuntimeError):
    """A concurrent writer published first. The transaction must be retried from the latest snapshot."""


@dataclass
class Snapshot:
    """The tables under ``root`` as of one manifest version.

    Tracks each table's schema and data directories, with their sizes in bytes. ``notes`` holds arbitrary
    metadata committed atomically with the tables, such as a bookmark.
    """

    spark: SparkSession
    root: str
    version: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, dict[str, int]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Self:
        """Load the latest snapshot, or an empty one if nothing has been published."""
        versions = Folder(spark, f"{root}/{_MANIFESTS}").names("[0-9]*")
        return cls.at(spark, root, max(map(int, versions), default=0))

    @classmethod
    def at(cls, spark: SparkSession, root: str, version: int) -> Self:
        """Load the snapshot at the given version."""
        if version == 0:
            return cls(spark, root)
        manifest = Folder(spark, f"{root}/{_MANIFESTS}").read_text(
            f"{version}/manifest.json"
        )
        return cls(spark, root, version, **json.loads(manifest))

    def and_earlier(self) -> Iterator["Snapshot"]:
        """Iterate over this snapshot and all earlier ones, newest first."""
        return (
            Snapshot.at(self.spark, self.root, version)
            for version in range(self.version, 0, -1)
        )

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List data directories not referenced by the last ``keep_versions`` snapshots, for manual cleanup.

        These hold expired versions or orphaned files from failed writes. Writes for the next version are excluded.
        """
        retained_snapshots = islice(self.and_earlier(), max(keep_versions, 1))
        referenced = {
            f"{table}/{folder.partition('/')[0]}"
            for snapshot in retained_snapshots
            for table, folders in snapshot.folders.items()
            for folder in folders
        }
        all_folders = Folder(self.spark, f"{self.root}/{_VERSIONS}").names("*/write=v*")
        candidates = [
            name
            for name in all_folders
            if int(re.search(r"/write=v(\d+)", name)[1]) <= self.version
        ]
        return [
            f"{self.root}/{_VERSIONS}/{name}"
            for name in candidates
            if name not in referenced
        ]

    def has(self, table: str) -> bool:
        return table in self.schemas

    def home(self, table: str) -> str:
        """Return the base path for all versions of the table."""
        return f"{self.root}/{_VERSIONS}/{table}"

    def paths(self, table: str) -> list[str]:
        """Return the paths of the table's Parquet directories."""
        return [f"{self.home(table)}/{folder}" for folder in self.folders[table]]

    def check_intact(self, table: str) -> None:
        """Raise if any of the table's files are missing or truncated, which a read may not detect."""
        table_folder = Folder(self.spark, self.home(table))
        for folder, size in self.folders[table].items():
            if not table_folder.exists(folder) or table_folder.size(folder) != size:
                raise OSError(
                    f"{table_folder.path}/{folder} no longer holds the {size} bytes that were written"
                )

    def read(self, table: str, if_missing: str | None = None) -> DataFrame:
        """Read the table with its stored schema.

        If the table does not exist, return an empty DataFrame with schema ``if_missing``, or raise if none is given.
        """
        if not self.has(table):
            if if_missing:
                return empty_table(self.spark, if_missing)
            raise LookupError(f"No table {table} is published under {self.root}")
        return self._read_folders(table, self.folders[table])

    def _read_folders(self, table: str, folders: Collection[str]) -> DataFrame:
        base_path = self.home(table)
        schema = StructType.fromJson(self.schemas[table])
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*[f"{base_path}/{folder}" for folder in folders]).select(
            *map(quoted, schema.names)
        )


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which become visible to other readers after ``publish``."""

    @classmethod
    def begin(cls, spark: SparkSession, root: str) -> Self:
        """Begin a transaction from the latest snapshot.

        Raises if tables exist without manifests, since treating the store as empty would silently reset it.
        """
        folder = Folder(spark, root)
        if not folder.exists(_MANIFESTS):
            untracked = folder.names(f"{_VERSIONS}/*") or list(
                filter(folder.is_file, folder.names("*/*.parquet"))
            )
            # Check again: a concurrent writer may have initialized the store and written these tables.
            if untracked and not folder.exists(_MANIFESTS):
                raise RuntimeError(
                    f"{root} holds tables, such as {untracked[0]}, but no {_MANIFESTS} folder"
                )
            Folder(spark, f"{root}/{_MANIFESTS}").create()
        return cls.latest(spark, root)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Without ``rebalance``, rows are written without a shuffle, in one file per task and partition.
        """
        if partition_by and rebalance:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            df = df.hint("rebalance", *partition_by)
        self.folders[table] = self._sizes(table, [self._write(table, df, partition_by)])

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to an unpartitioned table and return only the new rows, read back from storage."""
        folder = self._write(table, df, ())
        self.folders[table] = self.folders.get(table, {}) | self._sizes(table, [folder])
        return self._read_folders(table, [folder])

    def merge_small_folders(
        self, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the most recently appended directories into one, applying ``transform`` to their rows.

        Older directories are retained while each is larger than all later ones combined, so most of the
        table is rarely rewritten.
        """
        retained = {}
        to_compact = dict(self.folders[table])
        for folder, size in self.folders[table].items():
            if 2 * size <= sum(to_compact.values()):
                break
            retained[folder] = to_compact.pop(folder)
        if to_compact:
            compacted_folder = self._write(
                table, transform(self._read_folders(table, to_compact)), ()
            )
            self.folders[table] = retained | self._sizes(table, [compacted_folder])

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions: Sequence[Row],
    ) -> None:
        """Overwrite only the listed partitions with ``df``. Partition values must be numeric or null.

        Rows are written without a shuffle, so each task should hold rows from only a few partitions.
        """
        stale_partitions = {
            "/".join(
                f"{name}={_NULL_PARTITION if row[name] is None else row[name]}"
                for name in partition_by
            )
            for row in partitions
        }
        partition_glob = "/".join(f"{name}=*" for name in partition_by)
        table_folder = Folder(self.spark, self.home(table))

        def list_partition_folders(folder: str) -> list[str]:
            return (
                [folder]
                if "/" in folder
                else table_folder.names(f"{folder}/{partition_glob}")
            )

        existing_folders = [
            leaf
            for folder in self.folders[table]
            for leaf in list_partition_folders(folder)
        ]
        retained_folders = [
            leaf
            for leaf in existing_folders
            if leaf.partition("/")[2] not in stale_partitions
        ]
        new_folders = list_partition_folders(self._write(table, df, partition_by))
        self.folders[table] = self._sizes(table, retained_folders + new_folders)

    def check_current(self) -> None:
        """Fail fast on a write conflict, rather than doing more work before ``publish`` detects it."""
        if Folder(self.spark, f"{self.root}/{_MANIFESTS}").exists(
            str(self.version + 1)
        ):
            raise self._conflict()

    def publish(self, **notes) -> Snapshot:
        """Atomically commit all writes and the ``notes`` metadata. A transaction can be published only once."""
        manifest = {
            "schemas": self.schemas,
            "folders": self.folders,
            "notes": {**self.notes, **notes},
        }
        published = Folder(self.spark, f"{self.root}/{_MANIFESTS}").add_once(
            str(self.version + 1),
            lambda path: Folder(self.spark, path).write_text(
                "manifest.json", json.dumps(manifest)
            ),
        )
        if not published:
            raise self._conflict()
        return Snapshot(self.spark, self.root, self.version + 1, **manifest)

    def _conflict(self) -> PublishConflictError:
        return PublishConflictError(
            f"Version {self.version + 1} of {self.root} was published by another writer"
        )

    def _write(self, table: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        folder = f"write=v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(
            f"{self.home(table)}/{folder}",
            partitionBy=list(partition_by) or None,
            compression=CODEC,
        )
        self.schemas[table] = df.schema.jsonValue()
        return folder

    def _sizes(self, table: str, folders: list[str]) -> dict[str, int]:
        table_folder = Folder(self.spark, self.home(table))
        return {folder: table_folder.size(folder) for folder in folders}


def publish_table(
    df: DataFrame, table: str, root: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite one table under ``root``, or in a new scratch directory, and read it back."""
    spark = df.sparkSession
    txn = Transaction.begin(spark, root or new_scratch_path(spark, table))
    txn.replace(table, df, partition_by)
    return txn.publish().read(table)
