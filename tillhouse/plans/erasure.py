"""Erase customers' personal data (PII) from a warehouse while retaining their orders.

PII also exists in raw rows, rejects, older versions and files orphaned by failed loads. An erasure therefore writes a
new warehouse that never contained it, and the caller must then decommission the entire old folder. The new warehouse
tracks ingested files and erased IDs, so later loads cannot reintroduce the data, even if a file is redelivered.
"""

import uuid
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, FEEDS
from tillhouse.operators.facts import CUSTOMER_DETAILS, PERIOD_COLUMNS
from tillhouse.operators.joins import lookup, filter_by_keys
from tillhouse.operators.rows import union_all
from tillhouse.plans import serving
from tillhouse.plans.warehouse import DIM_CUSTOMER, FACT_ORDERS, Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.intake import Intake
from tillhouse.sources.tables import PublishConflictError


def find_lapsed_customers(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Return the IDs of customers with no order on or after ``cutoff``. Orders with a null date count as recent."""
    active_ids = (
        orders.filter(F.isnull("order_date") | (F.col("order_date") >= cutoff))
        .select("customer_id")
        .distinct()
    )
    return (
        customers.select("customer_id")
        .dropna()
        .distinct()
        .join(active_ids, "customer_id", "anti")
    )


def erase_customers(
    warehouse: Warehouse, customer_ids: DataFrame, target_path: str, erased_at: datetime
) -> Warehouse:
    """Copy the warehouse to ``target_path`` as if the customer records for ``customer_ids`` had never been loaded.

    Null IDs are ignored, and previously erased IDs keep their original timestamp. The target folder is created
    atomically. Pause loads first: if the warehouse changes during the copy, this fails rather than lose the change.
    """
    parent, separator, name = target_path.rstrip("/").rpartition("/")

    def write_target(path: str) -> None:
        initial_state = _get_load_state(warehouse)
        target = Warehouse(warehouse.spark, path)
        prior_erasures = warehouse.intake.erasures
        prior_erasures.copy_to(target.intake.erasures)
        new_ids = (
            customer_ids.select("customer_id")
            .dropna()
            .distinct()
            .join(prior_erasures.read(), "customer_id", "anti")
        )
        target.intake.erasures.append(
            f"erasure-{uuid.uuid4().hex}",
            new_ids.withColumn("erased_at", F.lit(erased_at)),
        )
        _copy_without_erased(warehouse, target)
        if _get_load_state(warehouse) != initial_state:
            raise PublishConflictError(
                f"{warehouse.root} changed during the erasure; pause its loads and start again"
            )

    if not Folder(warehouse.spark, parent if separator else ".").add_once(
        name, write_target
    ):
        raise FileExistsError(f"{target_path} exists already")
    return Warehouse(warehouse.spark, target_path)


def audit_personal_data(warehouse: Warehouse, lapsed_ids: DataFrame) -> DataFrame:
    """For each output containing PII, count all rows, rows matching ``lapsed_ids``, and rows with a name or email."""
    snapshot = warehouse.snapshot()
    lapsed_flags = lapsed_ids.select(
        "customer_id", F.lit(True).alias("lapsed")
    ).distinct()
    outputs = {table: snapshot.read(table) for table in (DIM_CUSTOMER, FACT_ORDERS)}
    outputs["rejects_customers"] = warehouse.rejects(CUSTOMERS).read()
    has_name_or_email = F.coalesce("customer_name", "email").isNotNull().alias("named")
    return union_all(
        lookup(
            df.select("customer_id", has_name_or_email), lapsed_flags, "customer_id"
        ).agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.count("lapsed").alias("lapsed_rows"),
            F.count_if("named").alias("named_rows"),
        )
        for name, df in outputs.items()
    )


def _get_load_state(warehouse: Warehouse) -> tuple:
    return (
        warehouse.snapshot().version,
        warehouse.intake.last_batch(),
        warehouse.started_runs(),
    )


def _copy_without_erased(source: Warehouse, target: Warehouse) -> None:
    snapshot = source.snapshot()
    txn = target.begin()
    target_intake = target.intake

    def copy_table(table: str) -> None:
        snapshot.check_intact(table)
        df = snapshot.read(table)
        if table == FACT_ORDERS:
            txn.replace(
                table,
                _anonymize_erased_customers(df, target_intake),
                PERIOD_COLUMNS,
                rebalance=False,
            )
        else:
            txn.replace(
                table, target_intake.without_erased(df) if table == DIM_CUSTOMER else df
            )

    copy_tasks = [partial(copy_table, table) for table in snapshot.schemas]
    for feed in FEEDS:
        row_filter = target_intake.without_erased if feed is CUSTOMERS else None
        copy_tasks.append(
            partial(source.rejects(feed).copy_to, target.rejects(feed), row_filter)
        )
    copy_tasks += [
        partial(source.intake.copy_to, target_intake),
        partial(source.copy_runs_to, target),
    ]
    run_concurrently(source.spark, copy_tasks)
    txn.publish(**snapshot.notes)
    if serving.is_served(source):
        serving.start_serving(target)
        if snapshot.has(FACT_ORDERS):
            serving.refresh_served_tables(target)


def _anonymize_erased_customers(fact: DataFrame, intake: Intake) -> DataFrame:
    """Null out erased customers' details and drop the duplicate rows caused by multiple current versions.

    Other customers' rows are read month by month and copied without repartitioning.
    """
    null_details = {name: F.lit(None).cast("string") for name in CUSTOMER_DETAILS}
    erased = filter_by_keys(fact, intake.erasures.read().select("customer_id"))
    return intake.without_erased(fact).unionByName(
        erased.withColumns(null_details).distinct().hint("rebalance", *PERIOD_COLUMNS)
    )
