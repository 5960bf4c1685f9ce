"""Entry points for streaming jobs that read append-only input tables, such as a warehouse's ``raw`` directory.

Each job stores its tables and checkpoint under ``root``. Product lookups use a snapshot taken at job start.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import PRODUCTS
from tillhouse.session import materialize
from tillhouse.sources.inputs import SCHEMAS, input_path, read_clean
from tillhouse.streaming import customers, orders, payments, stock, triggers
from tillhouse.streaming.batches import stream_table


def clean_orders(
    spark: SparkSession, data_dir: str, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid row for each order, and quarantine incomplete rows."""
    return orders.start_order_upsert_stream(
        _read_input_stream(spark, data_dir, "raw_orders"), root, run=None, every=every
    )


def customer_versions(
    spark: SparkSession, data_dir: str, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the SCD Type 2 customer dimension, with a version for every change."""
    return customers.start_customer_scd2_stream(
        _read_input_stream(spark, data_dir, "raw_customers"),
        root,
        run=None,
        every=every,
    )


def daily_revenue(
    spark: SparkSession, data_dir: str, root: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate order counts, units and revenue by day and category."""
    return orders.start_daily_revenue_stream(
        _read_input_stream(spark, data_dir, "raw_orders"),
        _load_products(spark, data_dir),
        root,
        every,
    )


def order_payments(
    spark: SparkSession, data_dir: str, root: str, every: str | None = None
) -> StreamingQuery:
    """Match each order to its first successful payment within seven days."""
    streams = (
        _read_input_stream(spark, data_dir, name)
        for name in ("raw_orders", "raw_payments")
    )
    return payments.start_payment_matching_stream(*streams, root, every)


def low_stock(
    spark: SparkSession, data_dir: str, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of stock below its reorder level."""
    return stock.start_low_stock_stream(
        _read_input_stream(spark, data_dir, "raw_inventory"),
        _load_products(spark, data_dir),
        root,
        every,
    )


def load_requests(
    spark: SparkSession, data_dir: str, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one load request per session of file-arrival notifications."""
    return triggers.start_load_request_stream(
        _read_input_stream(spark, data_dir, "arrival_notices"), root, every
    )


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, input_path(data_dir, name), SCHEMAS[name])


def _load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(read_clean(spark, data_dir, PRODUCTS))
