"""Publish warehouse tables as SQL views, reports for dashboards, and alerts for on-call engineers."""

from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.operators import scd2
from tillhouse.operators.rows import union_all
from tillhouse.plans.warehouse import (
    CURATED_TABLES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_ORDERS,
    Warehouse,
)
from tillhouse.plans.watchdog import MAX_LOAD_DURATION, get_run_statuses
from tillhouse.quality.monitoring import detect_run_alerts
from tillhouse.reports import kpis
from tillhouse.run import Run
from tillhouse.session import concurrent_map, materialize
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import Transaction, Snapshot, publish_table


def register_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Register the snapshot's tables as temporary views and return the DataFrames by view name.

    ``products`` is an alias for the product dimension. ``customers`` contains only current customer versions,
    so joining it to a fact table doesn't duplicate revenue for each historical version.
    """
    views = {table: snapshot.read(table) for table in CURATED_TABLES}
    views |= {
        "products": views[DIM_PRODUCT],
        "customers": scd2.get_current_versions(views[DIM_CUSTOMER]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def publish_to_catalog(snapshot: Snapshot, database: str) -> None:
    """Persist the views from ``register_views`` in an existing database, for all sessions sharing the metastore.

    Each view switches to the new snapshot atomically. Running queries continue to read the old files.
    """
    views = {table: _select_all_sql(snapshot, table) for table in CURATED_TABLES}
    views["products"] = views[DIM_PRODUCT]
    views["customers"] = (
        f"SELECT * FROM ({views[DIM_CUSTOMER]}) WHERE current_flag = 'Y'"
    )
    for name, query in views.items():
        snapshot.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def publish_reports(snapshot: Snapshot, report_folder: str) -> Snapshot:
    """Write each business report for the snapshot to its own folder and publish them in one atomic commit."""
    spark = snapshot.spark
    views = register_views(snapshot)
    txn = Transaction.begin(spark, report_folder)
    with Folder.temporary(spark, "roll-ups") as staging:

        def materialize_rollup(name: str) -> DataFrame:
            return materialize(
                kpis.roll_up(views[FACT_ORDERS], *kpis.ROLLUP_KEYS[name]),
                f"{staging.path}/{name}",
            )

        rollups = concurrent_map(spark, materialize_rollup, kpis.ROLLUP_KEYS)
        reports = kpis.all_reports(
            rollups, views[FACT_INVENTORY], views["products"], views["customers"]
        )
        concurrent_map(spark, lambda name: txn.replace(name, reports[name]), reports)
    return txn.publish(warehouse_version=snapshot.version)


def compute_control_totals(reports: Snapshot) -> DataFrame:
    """Return each published report's row count and the sum of its last column, for reconciling dashboards."""

    def select_last_column(name: str) -> DataFrame:
        df = reports.read(name)
        value = F.col(df.columns[-1]).cast("double")
        return df.select(
            F.lit(name).alias("report"),
            F.lit(True).alias("is_row"),
            value.alias("value"),
        )

    names = list(reports.schemas)
    report_names_df = reports.spark.range(1).select(
        F.explode(F.lit(names)).alias("report")
    )
    return (
        union_all([*map(select_last_column, names), report_names_df])
        .groupBy("report")
        .agg(
            F.count("is_row").alias("row_count"),
            money_sum("value").alias("control_total"),
        )
    )


def publish_alerts(
    warehouse: Warehouse,
    alert_folder: str,
    now: datetime | None = None,
    allowed: timedelta = MAX_LOAD_DURATION,
) -> DataFrame:
    """Write log-based alerts and one alert per overdue load to a folder for a notifier to pick up."""
    log_alerts = detect_run_alerts(
        warehouse.audit.read(), warehouse.reconciliation.read()
    )
    overdue_alerts = (
        get_run_statuses(warehouse, now or Run.now().time, allowed)
        .filter("status = 'OVERDUE'")
        .selectExpr(
            "run_id",
            "job_name",
            "'LOAD_OVERDUE' AS alert",
            "started_at AS alert_timestamp",
        )
    )
    return publish_table(
        union_all([log_alerts, overdue_alerts]), "alerts", alert_folder
    )


def _select_all_sql(snapshot: Snapshot, table: str) -> str:
    """Build a query that reads a curated table with its stored schema, even if it has no files to infer it from."""
    dtypes, (path,) = snapshot.read(table).dtypes, snapshot.paths(table)
    folder = Folder(snapshot.spark, path)
    if folder.size() == 0:
        return (
            "SELECT "
            + ", ".join(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in dtypes)
            + " LIMIT 0"
        )
    select_list = ", ".join(
        f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in dtypes
    )
    return f"SELECT {select_list} FROM parquet.`{unquote(folder.uri)}`"
