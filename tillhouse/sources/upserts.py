"""Append-only and merge-on-read tables that support frequent small writes without a full rewrite."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.rows import first_per_key
from tillhouse.sources.tables import Transaction, Snapshot


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that writes one directory per batch.

    Files are sorted by ``key``, so lookups of recent keys can skip old data using Parquet statistics. Small
    directories are compacted once the directory count exceeds ``compact_after``. If ``schema`` is set, reading
    the table before its first batch returns an empty DataFrame.
    """

    name: str
    key: tuple[str, ...]
    schema: str | None = None
    compact_after: int = 24

    def read(self, snapshot: Snapshot, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the keys in ``matching``, a DataFrame with one key column."""
        df = snapshot.read(self.name, if_missing=self.schema)
        return (
            filter_by_keys(df, matching)
            if matching is not None and snapshot.has(self.name)
            else df
        )

    def append(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the new rows, read back from storage for reuse."""
        if txn.has(self.name) and len(txn.paths(self.name)) > self.compact_after:
            txn.merge_small_folders(self.name, self._compacted)
        return txn.append(self.name, df.sortWithinPartitions(*self.key))

    def _compacted(self, df: DataFrame) -> DataFrame:
        """Range-partition on all columns to spread a hot key across several files, then sort by key."""
        non_key_columns = [name for name in df.columns if name not in self.key]
        return df.repartitionByRange(*self.key, *non_key_columns).sortWithinPartitions(
            *self.key
        )


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per ``key``. Changes are appended, and reads keep the latest per key.

    An upsert therefore writes only the changed rows. Superseded rows are removed during compaction.
    """

    def read(self, snapshot: Snapshot, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, filtering by ``matching`` before deduplicating to minimize the shuffle."""
        df = super().read(snapshot, matching)
        if not snapshot.has(self.name):
            return df
        if len(snapshot.paths(self.name)) > 1:
            df = self._last_written(df)
        return df.filter(~F.col("_deleted")).drop("_version", "_deleted")

    def upsert(
        self, txn: Transaction, df: DataFrame, delete_if: Column | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and write tombstones for rows matching ``delete_if``.

        Returns the written rows, read back from storage. Call at most once per table per transaction.
        """
        is_deleted = F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        versioned_df = df.withColumns(
            {"_version": F.lit(txn.version + 1).cast("long"), "_deleted": is_deleted}
        )
        return self.append(txn, versioned_df).select(*df.columns)

    def _compacted(self, df: DataFrame) -> DataFrame:
        return self._last_written(df.repartitionByRange(*self.key))

    def _last_written(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, [F.desc("_version")])
