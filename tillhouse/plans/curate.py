"""Pipeline steps that each write one curated table within a warehouse transaction."""

from pyspark.sql import DataFrame

from tillhouse.feeds import CUSTOMERS, INVENTORY, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.operators import facts, scd1, scd2
from tillhouse.operators.cleaning import clean
from tillhouse.operators.joins import find_hot_keys
from tillhouse.operators.scd2 import CUSTOMER_DIMENSION
from tillhouse.plans.warehouse import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_ORDERS,
    Warehouse,
)
from tillhouse.run import Run
from tillhouse.session import settings
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import Transaction

# Each task widens its rows and then sorts them by month, so have AQE split every large partition, not just skewed ones.
_FACT_WRITE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0",
}


def import_customer_history(
    warehouse: Warehouse, history: DataFrame, repair: bool = False
) -> None:
    """Initialize a warehouse from an external SCD Type 2 customer dimension.

    Without ``repair``, inconsistencies are kept: a customer with two current versions gets duplicate order fact rows.
    """
    txn = warehouse.begin()
    if txn.has(DIM_CUSTOMER):
        raise ValueError(f"{warehouse.root} already has a customer dimension")
    imported = scd2.adopt(history, CUSTOMER_DIMENSION)
    txn.replace(
        DIM_CUSTOMER, scd2.repair(imported, CUSTOMER_DIMENSION) if repair else imported
    )
    txn.publish()


def merge_customers(txn: Transaction, raw_customers: DataFrame, run: Run) -> None:
    """Merge the customer feed into the stored dimension.

    An initial load runs only if the dimension has never been published. An unreadable dimension fails the step.
    """
    snapshot = clean(raw_customers, CUSTOMERS)
    if txn.has(DIM_CUSTOMER):
        txn.check_intact(DIM_CUSTOMER)
        with Folder.temporary(txn.spark, "versions") as temp_dir:
            txn.replace(
                DIM_CUSTOMER,
                scd2.merge(
                    txn.read(DIM_CUSTOMER),
                    snapshot,
                    CUSTOMER_DIMENSION,
                    run,
                    temp_dir.store,
                ),
            )
    else:
        txn.replace(DIM_CUSTOMER, scd2.initial_load(snapshot, CUSTOMER_DIMENSION, run))


def refresh_products(txn: Transaction, raw_products: DataFrame, run: Run) -> None:
    """Overwrite the product dimension with the full feed."""
    txn.replace(DIM_PRODUCT, scd1.refresh(clean(raw_products, PRODUCTS), run))


def upsert_products(txn: Transaction, raw_products: DataFrame, run: Run) -> None:
    """Upsert a partial feed into the product dimension, recording each row's outcome in ``change_type``."""
    upserted = scd1.upsert(
        txn.read(DIM_PRODUCT), clean(raw_products, PRODUCTS), PRODUCTS.key
    )
    txn.replace(DIM_PRODUCT, scd1.refresh(upserted, run))


def build_order_fact(
    txn: Transaction,
    raw_orders: DataFrame,
    raw_payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    run: Run,
) -> None:
    """Rebuild the order fact table, partitioned by year and month."""
    orders = clean(raw_orders, ORDERS)
    payments = clean(raw_payments, PAYMENTS)
    hot_orders = find_hot_keys(raw_payments, "order_id")
    fact = facts.fact_orders(
        orders, customers, products, payments, run, hot_orders, demand=raw_orders
    )
    write_order_fact(txn, fact)


def write_order_fact(txn: Transaction, fact: DataFrame) -> None:
    """Write the output of ``facts.fact_orders`` directly from the join tasks, avoiding another shuffle."""
    with settings(txn.spark, _FACT_WRITE_SETTINGS):
        txn.replace(FACT_ORDERS, fact, facts.PERIOD_COLUMNS, rebalance=False)


def build_inventory_fact(
    txn: Transaction, raw_inventory: DataFrame, products: DataFrame, run: Run
) -> None:
    """Rebuild the inventory fact table."""
    txn.replace(
        FACT_INVENTORY,
        facts.fact_inventory(clean(raw_inventory, INVENTORY), products, run),
    )
