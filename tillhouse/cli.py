"""The command line: one subcommand for each job that a scheduler or an operator starts."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from types import ModuleType

from pyspark.sql import SparkSession

from tillhouse.models import queries as model_queries
from tillhouse.operators import queries as operator_queries
from tillhouse.plans import curate, erasure, incremental, publish, serving, watchdog
from tillhouse.plans import queries as plan_queries
from tillhouse.plans.load import load_ingested, run_load
from tillhouse.plans.status import (
    extra_values,
    fact_coverage,
    ingested_files,
    served_rows,
    stored_rows,
)
from tillhouse.plans.warehouse import DIM_CUSTOMER, FACT_ORDERS, Warehouse
from tillhouse.quality import queries as quality_queries
from tillhouse.quality.deliveries import check_folder
from tillhouse.reports import queries as report_queries
from tillhouse.run import JOB_NAME, Run
from tillhouse.session import build_session, settings
from tillhouse.sources.csv_files import get_feed_folders, read_feed_lines
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import publish_table
from tillhouse.streaming import arrivals
from tillhouse.streaming import jobs as stream_jobs


def _public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = _public_functions(
    operator_queries, plan_queries, quality_queries, report_queries, model_queries
)
STREAMS = _public_functions(stream_jobs)
SUMMARIES = {
    "rows": stored_rows,
    "files": ingested_files,
    "months": fact_coverage,
    "extras": extra_values,
    "served": served_rows,
    "waiting": lambda warehouse: watchdog.count_pending_rows(warehouse, Run.now().time),
}


def check_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a verdict on every file in the landing folder."""
    publish_table(check_folder(spark, args.landing), "file_check", args.output).groupBy(
        "verdict"
    ).count().show()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the five CSV feed folders into the warehouse. Repeat it with the same --run-time to restart it."""
    run = _create_and_log_run(args)
    warehouse = Warehouse(spark, args.warehouse)
    before = warehouse.intake.last_batch()
    run_load(
        spark,
        get_feed_folders(args.landing),
        warehouse.root,
        run,
        archived=args.archived,
    )
    warehouse.reconciliation.read(run.label).show(truncate=False)
    log = warehouse.intake.skipped_files
    if skipped := log.read_numbered(before + 1, warehouse.intake.last_batch()).count():
        print(f"Files skipped: {skipped}, listed in {log.path}")


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new CSV files, each once, and then load the warehouse."""
    lines = read_feed_lines(spark, get_feed_folders(args.landing), streaming=True)
    warehouse = Warehouse(spark, args.warehouse)
    with settings(spark, arrivals.small_file_settings()):
        if args.ingest_only:
            arrivals.ingest(lines, warehouse, args.every).awaitTermination()
        else:
            arrivals.load_on_arrival(lines, warehouse, args.every)


def reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the warehouse from the rows that it has ingested, without reading any CSV file again."""
    run = _create_and_log_run(args)
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.intake.last_batch():
        raise SystemExit(
            f"{warehouse.root} has ingested no files; a reload would empty its tables"
        )
    load_ingested(warehouse, run).reconciliation.read(run.label).show(truncate=False)


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """From now on, keep each curated table readable as plain Parquet in the warehouse's folder of its name."""
    warehouse = Warehouse(spark, args.warehouse)
    serving.start_serving(warehouse)
    if "run_id" in warehouse.snapshot().notes:
        serving.refresh_served_tables(warehouse)


def update_fact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update an order fact in the output folder from the rows that were ingested since its last update."""
    snapshot = incremental.apply_ingested_batches(
        args.output, _open_existing_warehouse(spark, args.warehouse).intake, Run.now()
    )
    print(f"Ingested batches applied: {snapshot.notes['batch']}")


def adopt_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a new warehouse from an existing Type 2 customer dimension in Parquet."""
    curate.import_customer_history(
        Warehouse(spark, args.warehouse), spark.read.parquet(args.history), args.repair
    )


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a successor of the warehouse without the details of listed or long-inactive customers."""
    warehouse = _open_existing_warehouse(spark, args.warehouse)
    if args.ids:
        ids = spark.read.text(args.ids).select("value").toDF("customer_id")
    else:
        versions, orders = map(warehouse.snapshot().read, (DIM_CUSTOMER, FACT_ORDERS))
        known_before = versions.filter(
            versions["effective_start_date"] < args.inactive_since
        )
        ids = erasure.find_lapsed_customers(known_before, orders, args.inactive_since)
    erasure.erase_customers(warehouse, ids, args.successor, Run.now().time)
    print(
        f"Load into {args.successor} from now on. {warehouse.root} holds the details until you remove it."
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the eighteen business reports of the last load."""
    reports = publish.publish_reports(
        _open_existing_warehouse(spark, args.warehouse).snapshot(), args.output
    )
    publish.compute_control_totals(reports).orderBy("report").show(truncate=False)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a SQL query over the tables of the last load."""
    publish.register_views(_open_existing_warehouse(spark, args.warehouse).snapshot())
    spark.sql(args.query).show(args.rows, truncate=False)


def catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Point the views in a database of Spark's catalog at the last load, for other sessions and dashboards."""
    publish.publish_to_catalog(
        _open_existing_warehouse(spark, args.warehouse).snapshot(), args.database
    )


def alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the failed loads, failed reconciliations and loads that died silently or are overdue."""
    raised = publish.publish_alerts(
        _open_existing_warehouse(spark, args.warehouse),
        args.output,
        allowed=timedelta(hours=args.hours),
    )
    raised.orderBy("alert_timestamp", ascending=False).show(truncate=False)


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sum up what the warehouse holds: rows, ingested files, months, extra columns, served folders, or waiting rows."""
    summary = SUMMARIES[args.of](_open_existing_warehouse(spark, args.warehouse))
    summary.orderBy(*summary.columns).show(args.rows, truncate=False)


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the table folders that the last versions don't need and that may be removed."""
    for folder in (
        _open_existing_warehouse(spark, args.warehouse)
        .snapshot()
        .unused_folders(args.keep)
    ):
        print(folder)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made check, report or model on a folder of input tables, and publish its result."""
    function = QUERIES[args.name]
    result = function(
        spark,
        args.inputs,
        **{name: _parse_argument(function, name, text) for name, text in args.set},
    )
    publish_table(result, args.name, args.output).show(args.rows)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep tables in the output folder up to date with a folder of growing input tables."""
    STREAMS[args.name](spark, args.inputs, args.output, args.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *positionals: str, names: dict[str, Callable] | None = None
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        if names:
            options.add_argument(
                "name", choices=names, metavar="name", help="one of those below"
            )
            options.formatter_class = argparse.RawDescriptionHelpFormatter
            options.epilog = "\n".join(
                f"{name:30}{function.__doc__}" for name, function in names.items()
            )
        for name in positionals:
            options.add_argument(name)
        return options

    rows = {"type": int, "default": 50, "help": "how many rows to print"}
    pairs = {"nargs": 2, "action": "append", "default": []}
    every = {"help": "keep running and look this often, such as '5 minutes'"}

    command(check_files, "landing", "output")
    loading = command(load, "landing", "warehouse")
    loading.add_argument(
        "--archived",
        action="store_true",
        help="files may state source_file and arrived_at",
    )
    watching = command(watch, "landing", "warehouse")
    watching.add_argument("--every", **every)
    watching.add_argument(
        "--ingest-only", action="store_true", help="fill the raw tables without loading"
    )
    for options in (loading, command(reload, "warehouse")):
        options.add_argument(
            "--run-time",
            type=_instant,
            default=Run.now().time,
            help="ISO time; default now",
        )
        options.add_argument(
            "--job-name", default=JOB_NAME, help="the name in the logs"
        )
    command(update_fact, "warehouse", "output")
    command(serve, "warehouse")
    adopting = command(adopt_history, "history", "warehouse")
    adopting.add_argument(
        "--repair", action="store_true", help="mend copies, flags, gaps and overlaps"
    )
    erasing = command(erase, "warehouse", "successor").add_mutually_exclusive_group(
        required=True
    )
    erasing.add_argument("--ids", help="a text file with one customer id on each line")
    erasing.add_argument(
        "--inactive-since",
        type=date.fromisoformat,
        help="older customers without an order since",
    )
    command(report, "warehouse", "output")
    command(sql, "warehouse", "query").add_argument("--rows", **rows)
    command(catalog, "warehouse", "database")
    command(alerts, "warehouse", "output").add_argument(
        "--hours", type=float, default=1, help="that a load may take"
    )
    summing_up = command(status, "warehouse")
    summing_up.add_argument("--of", choices=SUMMARIES, default="rows")
    summing_up.add_argument("--rows", **rows)
    command(unused, "warehouse").add_argument(
        "--keep", type=int, default=3, help="how many versions to keep"
    )
    querying = command(query, "inputs", "output", names=QUERIES)
    querying.add_argument(
        "--set",
        **pairs,
        metavar=("PARAMETER", "VALUE"),
        help="such as: today 2026-06-01",
    )
    querying.add_argument("--rows", **rows)
    command(stream, "inputs", "output", names=STREAMS).add_argument("--every", **every)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.job(build_session(), args)


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A mistyped folder must not pass for a warehouse with nothing to report."""
    if not Folder(spark, root).exists():
        raise SystemExit(f"There is no warehouse at {root}")
    return Warehouse(spark, root)


def _create_and_log_run(args: argparse.Namespace) -> Run:
    run = Run.at(args.run_time, args.job_name)
    print(f"Run {run.id} at {run.time.isoformat()}")
    return run


def _parse_argument(function: Callable, name: str, text: str) -> object:
    """Read text as the value of a function's optional parameter."""
    optional = dict(list(inspect.signature(function).parameters.items())[2:])
    if name not in optional:
        raise SystemExit(
            f"{function.__name__} has no parameter {name}; it has: {', '.join(optional) or 'none'}"
        )
    readers = {
        date: date.fromisoformat,
        datetime: _instant,
        Run: lambda time: Run.at(_instant(time)),
    }
    return readers.get(optional[name].annotation, str)(text)


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)
