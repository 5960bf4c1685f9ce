"""Warehouse storage layout: four curated tables, a reject log per feed, and the control logs."""

import json
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import Feed
from tillhouse.run import Run
from tillhouse.sources.folders import Folder
from tillhouse.sources.intake import Intake
from tillhouse.sources.logs import (
    AUDIT_SCHEMA,
    RECONCILIATION_SCHEMA,
    Log,
    get_reject_log,
)
from tillhouse.sources.tables import Transaction, Snapshot

DIM_CUSTOMER = "dim_customer_scd2"
DIM_PRODUCT = "dim_product_scd1"
FACT_ORDERS = "fact_orders"
FACT_INVENTORY = "fact_inventory"
CURATED_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS, FACT_INVENTORY)

_STARTED_FOLDER = "_started"
_INPUTS_FOLDER = "_inputs"
_FILENAME_TIME_FORMAT = "%Y%m%dT%H%M%S.%f%z"


class RunInput(NamedTuple):
    """The input bounds of a run, which loads ingested rows up to ``batch``.

    ``overtaken`` means a later run had already started, so only rows that arrived by this run's time are loaded.
    """

    batch: int
    overtaken: bool


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to a warehouse folder. All state is stored under ``root``."""

    spark: SparkSession
    root: str

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot of the curated tables."""
        return Snapshot.latest(self.spark, self.root)

    def begin(self) -> Transaction:
        """Begin a transaction on the curated tables."""
        return Transaction.begin(self.spark, self.root)

    def note_start(self, run: Run) -> None:
        """Write a start marker that makes the run visible to other loads and the watchdog."""
        marker_name = f"{run.id}_{run.time:{_FILENAME_TIME_FORMAT}}_{quote(run.job_name, safe='')}"
        Folder(self.spark, f"{self.root}/{_STARTED_FOLDER}/{marker_name}").create()

    def started_runs(self) -> list[Run]:
        """Return all started runs, finished or not, sorted by run time."""
        markers = (
            name.split("_", 2)
            for name in Folder(self.spark, f"{self.root}/{_STARTED_FOLDER}").names()
        )
        runs = (
            Run(int(run_id), datetime.strptime(ts, _FILENAME_TIME_FORMAT), unquote(job))
            for run_id, ts, job in markers
        )
        return sorted(runs, key=lambda run: run.time)

    @property
    def intake(self) -> Intake:
        """The store of rows and files ingested so far."""
        return Intake(self.spark, self.root)

    def input_of(self, run: Run) -> RunInput | None:
        """Return the input bounds that ``pinned_rows`` recorded for the run, or ``None`` if not yet pinned."""
        input_folder = Folder(self.spark, f"{self.root}/{_INPUTS_FOLDER}/{run.label}")
        return (
            RunInput(*json.loads(input_folder.read_text("input.json")))
            if input_folder.exists()
            else None
        )

    def pinned_rows(self, run: Run) -> dict[str, DataFrame]:
        """Return ingested rows by feed name, pinned on the run's first call so that retries ignore later arrivals."""

        def write_run_input(path: str) -> None:
            run_input = RunInput(
                self.intake.last_batch(),
                any(other.time > run.time for other in self.started_runs()),
            )
            Folder(self.spark, path).write_text("input.json", json.dumps(run_input))

        Folder(self.spark, f"{self.root}/{_INPUTS_FOLDER}").add_once(
            run.label, write_run_input
        )
        batch, has_later_run = self.input_of(run)
        arrival_filter = (
            F.col("arrived_at") <= run.time if has_later_run else F.lit(True)
        )
        return {
            name: df.filter(arrival_filter)
            for name, df in self.intake.tables(up_to=batch).items()
        }

    def copy_runs_to(self, target: "Warehouse") -> None:
        """Copy start markers, input bounds and control logs to a new warehouse, so no run is repeated or lost."""
        for run in self.started_runs():
            target.note_start(run)
        Folder(self.spark, self.root).copy_texts(
            f"{_INPUTS_FOLDER}/run-*/input.json", Folder(self.spark, target.root)
        )
        self.reconciliation.copy_to(target.reconciliation)
        self.audit.copy_to(target.audit)

    def rejects(self, feed: Feed) -> Log:
        """Return the feed's reject log, including all columns added through schema evolution."""
        (evolved_feed,) = (
            known_feed
            for known_feed in self.intake.feeds()
            if known_feed.name == feed.name
        )
        return get_reject_log(
            self.spark, self.root, evolved_feed.with_columns(*feed.columns)
        )

    @property
    def reconciliation(self) -> Log:
        return Log(self.spark, f"{self.root}/reconciliation", RECONCILIATION_SCHEMA)

    @property
    def audit(self) -> Log:
        return Log(self.spark, f"{self.root}/audit", AUDIT_SCHEMA)
