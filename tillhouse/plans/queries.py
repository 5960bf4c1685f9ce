"""Batch jobs that read a folder of input tables, write output tables, and return the stored result.

Each call uses a new scratch folder under ``spark.checkpoint.dir``.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, INVENTORY, ORDERS, PAYMENTS, PRODUCTS, Feed
from tillhouse.operators import scd2
from tillhouse.operators.cleaning import rejects
from tillhouse.plans import curate, incremental, publish
from tillhouse.plans.warehouse import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_ORDERS,
    Warehouse,
)
from tillhouse.run import YEAR_END_RUN, Run
from tillhouse.session import run_concurrently, materialize, new_scratch_path
from tillhouse.sources.inputs import (
    read_all_raw,
    read_clean,
    read_input,
    read_raw,
    read_valid,
)
from tillhouse.sources.tables import publish_table

PARTIAL_FEED_START = datetime(2025, 1, 1, tzinfo=timezone.utc)
BOOKMARK = datetime(2025, 12, 1, tzinfo=timezone.utc)


def reject_customers(
    spark: SparkSession, data_dir: str, run: Run = YEAR_END_RUN
) -> DataFrame:
    """Quarantine customer rows with a missing ID, name or email address."""
    return _quarantine(spark, data_dir, CUSTOMERS, run)


def reject_products(
    spark: SparkSession, data_dir: str, run: Run = YEAR_END_RUN
) -> DataFrame:
    """Quarantine product rows with a missing ID, name, category or price."""
    return _quarantine(spark, data_dir, PRODUCTS, run)


def reject_orders(
    spark: SparkSession, data_dir: str, run: Run = YEAR_END_RUN
) -> DataFrame:
    """Quarantine order rows with any missing field."""
    return _quarantine(spark, data_dir, ORDERS, run)


def reject_payments(
    spark: SparkSession, data_dir: str, run: Run = YEAR_END_RUN
) -> DataFrame:
    """Quarantine payment rows with any missing field."""
    return _quarantine(spark, data_dir, PAYMENTS, run)


def reject_inventory(
    spark: SparkSession, data_dir: str, run: Run = YEAR_END_RUN
) -> DataFrame:
    """Quarantine inventory rows with any missing field."""
    return _quarantine(spark, data_dir, INVENTORY, run)


def scd2_initial_load(
    spark: SparkSession, data_dir: str, run: Run = YEAR_END_RUN
) -> DataFrame:
    """Create the customer dimension in an empty warehouse, with one current version per customer."""
    return _merge_customers(_new_warehouse(spark), data_dir, run)


def scd2_merge(
    spark: SparkSession, data_dir: str, run: Run = YEAR_END_RUN
) -> DataFrame:
    """Merge the customer feed into a warehouse seeded with the existing customer history."""
    warehouse = _new_warehouse(spark)
    curate.import_customer_history(
        warehouse, read_input(spark, data_dir, "customer_history")
    )
    return _merge_customers(warehouse, data_dir, run)


def scd2_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer dimension from all past deliveries, with a version for every change."""
    return publish_table(
        scd2.replay(read_valid(spark, data_dir, CUSTOMERS), scd2.CUSTOMER_DIMENSION),
        DIM_CUSTOMER,
    )


def scd2_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the existing customer history, repairing duplicates, incorrect current flags, gaps and overlaps."""
    warehouse = _new_warehouse(spark)
    curate.import_customer_history(
        warehouse, read_input(spark, data_dir, "customer_history"), repair=True
    )
    return warehouse.snapshot().read(DIM_CUSTOMER)


def scd1_refresh(
    spark: SparkSession, data_dir: str, run: Run = YEAR_END_RUN
) -> DataFrame:
    """Rebuild the product dimension from the full feed."""
    txn = _new_warehouse(spark).begin()
    curate.refresh_products(txn, read_raw(spark, data_dir, PRODUCTS), run)
    return txn.publish().read(DIM_PRODUCT)


def scd1_upsert(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PARTIAL_FEED_START,
    run: Run = YEAR_END_RUN,
) -> DataFrame:
    """Build the product dimension as of ``since``, then upsert the rows that arrived at or after that time."""
    warehouse = _new_warehouse(spark)
    raw_df = read_raw(spark, data_dir, PRODUCTS)
    initial_txn = warehouse.begin()
    curate.refresh_products(
        initial_txn, raw_df.filter(F.col("arrived_at") < since), Run.at(since)
    )
    initial_txn.publish()
    txn = warehouse.begin()
    curate.upsert_products(txn, raw_df.filter(F.col("arrived_at") >= since), run)
    return txn.publish().read(DIM_PRODUCT).drop("processed_timestamp")


def fact_orders(
    spark: SparkSession, data_dir: str, run: Run = YEAR_END_RUN
) -> DataFrame:
    """Write all clean orders joined to customers, products and payments, partitioned by year and month."""
    txn = _new_warehouse(spark).begin()
    orders = read_raw(spark, data_dir, ORDERS)
    payments = read_raw(spark, data_dir, PAYMENTS)
    customers, products = (
        materialize(read_clean(spark, data_dir, feed)) for feed in (CUSTOMERS, PRODUCTS)
    )
    curate.build_order_fact(txn, orders, payments, customers, products, run)
    return txn.publish().read(FACT_ORDERS)


def fact_inventory(
    spark: SparkSession, data_dir: str, run: Run = YEAR_END_RUN
) -> DataFrame:
    """Write all clean inventory rows enriched with product name, category and price."""
    txn = _new_warehouse(spark).begin()
    products = read_clean(spark, data_dir, PRODUCTS)
    curate.build_inventory_fact(
        txn, read_raw(spark, data_dir, INVENTORY), products, run
    )
    return txn.publish().read(FACT_INVENTORY)


def fact_orders_incremental(
    spark: SparkSession,
    data_dir: str,
    bookmark: datetime = BOOKMARK,
    run: Run = YEAR_END_RUN,
) -> DataFrame:
    """Build the order fact as of ``bookmark``, load later arrivals incrementally, and return the changed rows."""
    root = new_scratch_path(spark, "incremental")
    raw_dfs = read_all_raw(spark, data_dir, incremental.ORDER_FEEDS)
    incremental.update_order_fact(root, raw_dfs, Run.at(bookmark), until=bookmark)
    return incremental.read_last_changes(
        incremental.update_order_fact(root, raw_dfs, run)
    )


def run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import historical audit and reconciliation logs into a warehouse and publish the resulting alerts."""
    warehouse = _new_warehouse(spark)
    logs = {
        "audit_history": warehouse.audit,
        "reconciliation_history": warehouse.reconciliation,
    }
    import_tasks = [
        partial(log.append, "history", read_input(spark, data_dir, name))
        for name, log in logs.items()
    ]
    run_concurrently(spark, import_tasks)
    return publish.publish_alerts(warehouse, new_scratch_path(spark, "alerts"))


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def _quarantine(spark: SparkSession, data_dir: str, feed: Feed, run: Run) -> DataFrame:
    reject_log = _new_warehouse(spark).rejects(feed)
    reject_log.append(run.label, rejects(read_raw(spark, data_dir, feed), feed, run))
    return reject_log.read()


def _merge_customers(warehouse: Warehouse, data_dir: str, run: Run) -> DataFrame:
    txn = warehouse.begin()
    curate.merge_customers(txn, read_raw(warehouse.spark, data_dir, CUSTOMERS), run)
    return txn.publish().read(DIM_CUSTOMER)
