"""Compute clean feeds, dimension views and facts at their stated grain from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import CUSTOMERS, INVENTORY, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.operators import facts, scd2
from tillhouse.operators.cleaning import get_latest_rows
from tillhouse.operators.scd2 import CUSTOMER_DIMENSION
from tillhouse.run import YEAR_END_RUN, Run
from tillhouse.sources.inputs import read_clean, read_input, read_valid


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest row that has a name and an email address."""
    return read_clean(spark, data_dir, CUSTOMERS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest row that has a name, a category and a positive price."""
    return read_clean(spark, data_dir, PRODUCTS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest row that has a customer, a product and a positive quantity."""
    return read_clean(spark, data_dir, ORDERS)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's latest complete row."""
    return read_clean(spark, data_dir, PAYMENTS)


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory ID's most recently ingested row with non-negative stock and reorder level."""
    return read_clean(spark, data_dir, INVENTORY)


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as new, changed, unchanged or absent for the next SCD2 merge."""
    return scd2.compute_change_set(
        _read_history(spark, data_dir),
        clean_customers(spark, data_dir),
        CUSTOMER_DIMENSION,
    )


def scd2_merge_actions(
    spark: SparkSession, data_dir: str, run: Run = YEAR_END_RUN
) -> DataFrame:
    """Dry-run the SCD2 merge and return every resulting version, marked as kept, closed, changed or new."""
    return scd2.merge_with_actions(
        _read_history(spark, data_dir),
        clean_customers(spark, data_dir),
        CUSTOMER_DIMENSION,
        run,
    )


def scd2_current(
    spark: SparkSession, data_dir: str, run: Run = YEAR_END_RUN
) -> DataFrame:
    """Return each customer's current version after merging the feed into the history."""
    return scd2.get_current_versions(scd2_merge_actions(spark, data_dir, run)).select(
        *CUSTOMERS.columns, scd2.START_COLUMN
    )


def scd2_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's name and address as of the order date."""
    attributes = ["customer_name", "city", "state", scd2.START_COLUMN]
    history = scd2.replay(read_valid(spark, data_dir, CUSTOMERS), CUSTOMER_DIMENSION)
    orders = clean_orders(spark, data_dir).select(
        "order_id", "customer_id", "order_date"
    )
    joined = scd2.join_version_as_of(
        orders,
        history.select("customer_id", *attributes, scd2.END_COLUMN),
        "customer_id",
        "order_date",
    )
    return joined.select(*orders.columns, *attributes)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's end-of-day price history with effective dates, which the dimension does not retain."""
    prices = scd2.replay(
        read_valid(spark, data_dir, PRODUCTS), scd2.PRICE_DIMENSION, daily=True
    )
    return prices.select("product_id", "price", scd2.START_COLUMN, scd2.END_COLUMN)


def one_payment_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its amount, highest-priority payment and payment count."""
    payments = get_latest_rows(read_valid(spark, data_dir, PAYMENTS), PAYMENTS)
    return facts.one_payment_per_order(
        clean_orders(spark, data_dir), clean_products(spark, data_dir), payments
    )


def stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock count per product and warehouse."""
    return facts.get_stock_positions(read_valid(spark, data_dir, INVENTORY))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2.adopt(
        read_input(spark, data_dir, "customer_history"), CUSTOMER_DIMENSION
    )
