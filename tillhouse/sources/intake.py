"""Ingest files into a warehouse's raw tables, which retain every delivered row, and log the source files.

Files are ingested in numbered batches. Each batch is staged, committed by a single rename, and then moved into the
tables. If the move is interrupted, the next caller completes it. Files are identified by path and arrival time, so
each is ingested exactly once, whether by a batch load or by a stream, with or without that stream's checkpoint.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, FEEDS, Feed, quoted
from tillhouse.operators.joins import hash_table_bytes, size_aware_join
from tillhouse.operators.rows import get_time_range
from tillhouse.session import concurrent_map
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import FILE_COLUMNS, FILE_VERDICTS_SCHEMA
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import input_path
from tillhouse.sources.logs import Log

_BATCHES = "_batches"
_FILES = "files"
_SKIPPED = "skipped"


@dataclass(frozen=True)
class Intake:
    spark: SparkSession
    root: str

    @property
    def raw_folder(self) -> str:
        """The folder of raw tables, laid out as input for the built-in queries and streams."""
        return f"{self.root}/raw"

    @property
    def files(self) -> Log:
        """The log of all processed files and their verdicts."""
        return Log(
            self.spark,
            input_path(self.raw_folder, "delivered_files"),
            FILE_VERDICTS_SCHEMA,
            "parquet",
        )

    @property
    def skipped_files(self) -> Log:
        return Log(self.spark, f"{self.root}/skipped_files", FILE_VERDICTS_SCHEMA)

    @property
    def erasures(self) -> Log:
        """The log of customers whose personal data was erased and whose records are no longer ingested."""
        return Log(
            self.spark,
            f"{self.root}/erasures",
            "customer_id string, erased_at timestamp",
            "parquet",
        )

    def without_erased(self, df: DataFrame) -> DataFrame:
        """Filter out erased customers. Rows with a null ``customer_id`` are kept."""
        if not self.erasures.has("*"):
            return df
        erased_ids = self.erasures.read().select(CUSTOMERS.key)
        (size_bytes,) = erased_ids.agg(hash_table_bytes(CUSTOMERS.key)).first()
        return size_aware_join(
            df, erased_ids, CUSTOMERS.key, "anti", size_bytes
        ).select(*map(quoted, df.columns))

    def raw(self, feed: Feed) -> Log:
        return Log(
            self.spark,
            input_path(self.raw_folder, f"raw_{feed.name}"),
            feed.raw_schema,
            "parquet",
        )

    def last_batch(self) -> int:
        """Finish moving the last committed batch into the tables and return its ID, or 0 if there is none."""
        batches_dir = self._batches()
        last_batch_id = max(map(int, batches_dir.names("[0-9]*")), default=0)
        logs = self._logs(FEEDS)
        for part in batches_dir.names(f"{last_batch_id}/parts/*"):
            batches_dir.move(
                part, f"{logs[part.split('/')[-1]].path}/batch={last_batch_id}"
            )
        return last_batch_id

    def feeds(self, batch_id: int | None = None) -> list[Feed]:
        """Return the feeds with their evolved schemas as of ``batch_id``, which defaults to the latest batch."""
        batch_id = self.last_batch() if batch_id is None else batch_id
        columns = (
            json.loads(self._batches().read_text(f"{batch_id}/columns.json"))
            if batch_id
            else {}
        )
        return [feed.with_columns(*columns.get(feed.name, ())) for feed in FEEDS]

    def tables(self, after: int = 0, up_to: int | None = None) -> dict[str, DataFrame]:
        """Read the raw rows of a range of batches (all by default), keyed by feed name."""
        up_to = self.last_batch() if up_to is None else up_to
        return {
            feed.name: self.raw(feed).read_numbered(after + 1, up_to)
            for feed in self.feeds(up_to)
        }

    def ingest_folders(
        self, folders: Mapping[str, str], archived: bool = False
    ) -> None:
        """Ingest new files from the feed folders. Files are listed before reading so none is misreported as empty."""
        files = csv_files.read_file_metadata(self.spark, folders)
        self.ingest(
            csv_files.read_feed_lines(self.spark, folders, archived=archived),
            files,
            archived,
        )

    def ingest(
        self, lines: DataFrame, files: DataFrame | None = None, archived: bool = False
    ) -> None:
        """Ingest the files in ``lines`` that have not been ingested yet.

        A ``files`` listing avoids rereading old files and lets files without lines be logged. Without one, the lines
        are assumed to come from a stream's many small files and are compacted. For ``archived`` see ``CsvBatch.rows``.
        """
        while True:
            with Folder.temporary(self.spark, "intake") as temp_dir:
                if self._try_to_ingest(lines, files, archived, temp_dir):
                    return

    def adopt(self, raw_tables: Mapping[str, DataFrame]) -> None:
        """Import external raw tables, keyed by feed name, as a new batch."""
        while not self._accept(
            (last_batch_id := self.last_batch()) + 1,
            self.feeds(last_batch_id),
            raw_tables,
        ):
            continue

    def copy_to(self, target: "Intake") -> None:
        """Copy all batches to a new intake, excluding the customer records that ``target`` has erased."""
        logs = self._logs(self.feeds())
        target_logs = target._logs(FEEDS)
        filters = {CUSTOMERS.name: target.without_erased}
        concurrent_map(
            self.spark,
            lambda name: logs[name].copy_to(target_logs[name], filters.get(name)),
            logs,
        )
        self._batches().copy_texts("[0-9]*/columns.json", target._batches())

    def _try_to_ingest(
        self,
        lines: DataFrame,
        files: DataFrame | None,
        archived: bool,
        temp_dir: Folder,
    ) -> bool:
        last_batch_id = self.last_batch()
        ingested = self.files.read_numbered(1, last_batch_id) if last_batch_id else None
        if ingested is not None and files is not None:
            files = temp_dir.store(files.join(ingested, list(FILE_COLUMNS), "anti"))
            earliest_arrival, _ = get_time_range(files, "arrived_at")
            if earliest_arrival is None:
                return True
            lines = lines.filter(F.col("arrived_at") >= earliest_arrival)
        batch = csv_files.read_csv_batch(lines, f"{temp_dir.path}/headers", ingested)
        verdicts = batch.verdicts(files)
        if files is None and verdicts.isEmpty():
            return True
        feeds = [batch.widened(feed) for feed in self.feeds(last_batch_id)]
        parts = {
            feed.name: batch.rows(feed, archived)
            for feed in feeds
            if feed.name in batch.layouts
        }
        if files is None:
            parts = {name: df.hint("rebalance") for name, df in parts.items()}
        return self._accept(
            last_batch_id + 1,
            feeds,
            parts | {_FILES: verdicts, _SKIPPED: batch.skipped_files(files)},
        )

    def _accept(
        self, batch_id: int, feeds: Sequence[Feed], parts: Mapping[str, DataFrame]
    ) -> bool:
        """Commit a batch. Return False if another writer already committed this ID, possibly with the same files."""
        logs = self._logs(feeds)
        parts = {
            name: self.without_erased(df) if name == CUSTOMERS.name else df
            for name, df in parts.items()
        }

        def write_batch(folder: str) -> None:
            concurrent_map(
                self.spark,
                lambda name: logs[name].write(parts[name], f"{folder}/parts/{name}"),
                parts,
            )
            columns = {feed.name: feed.columns for feed in feeds}
            Folder(self.spark, folder).write_text("columns.json", json.dumps(columns))

        committed = self._batches().add_once(str(batch_id), write_batch)
        self.last_batch()
        return committed

    def _logs(self, feeds: Sequence[Feed]) -> dict[str, Log]:
        return {feed.name: self.raw(feed) for feed in feeds} | {
            _FILES: self.files,
            _SKIPPED: self.skipped_files,
        }

    def _batches(self) -> Folder:
        return Folder(self.spark, f"{self.raw_folder}/{_BATCHES}")
