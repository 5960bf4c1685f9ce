"""Entry points that run the data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import CUSTOMERS, INVENTORY, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.operators.cleaning import get_latest_rows
from tillhouse.operators.rows import union_all
from tillhouse.quality import (
    deliveries,
    identity,
    integrity,
    monitoring,
    profiling,
    repairs,
)
from tillhouse.sources.csv_files import explode_file_lines
from tillhouse.sources.inputs import (
    read_all_raw,
    read_clean,
    read_input,
    read_raw,
    read_valid,
    create_tuned_session,
)


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing file for an invalid location, schema drift and ragged rows."""
    files = read_input(spark, data_dir, "landing_files")
    return deliveries.check_files(files, explode_file_lines(files))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile arrival notices against the landing files."""
    files = read_input(spark, data_dir, "landing_files")
    notices = read_input(spark, data_dir, "arrival_notices")
    return deliveries.reconcile_notices(files, notices)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cast result of each distinct raw number or date string, including those that cast to null."""
    return profiling.profile_conversions(
        read_all_raw(spark, data_dir, (PRODUCTS, ORDERS, INVENTORY))
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column for nulls, blanks, padding, distinct values and length."""
    return profiling.profile_feeds(read_all_raw(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate business keys and whether their rows have conflicting values."""
    return profiling.find_duplicate_keys(read_all_raw(spark, data_dir))


def row_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by disposition: loaded, superseded, incomplete, unparsable or out of range."""
    return profiling.summarize_row_disposition(
        read_all_raw(create_tuned_session(spark, data_dir), data_dir)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: customers and products that account for at least 0.5% of the raw order feed."""
    return profiling.find_frequent_keys(
        read_raw(spark, data_dir, ORDERS), ["customer_id", "product_id"]
    )


def scd2_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored SCD2 customer history for inconsistent current flags, gaps and overlaps."""
    return integrity.validate_scd2_history(
        read_input(spark, data_dir, "customer_history"), CUSTOMERS.key
    )


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact table grain violations: multiple rows per order, or per product and warehouse."""
    order_ids = read_valid(spark, data_dir, ORDERS).select(ORDERS.key).distinct()
    payments = read_clean(spark, data_dir, PAYMENTS)
    inventory = read_clean(spark, data_dir, INVENTORY)
    return integrity.find_grain_violations(order_ids, payments, inventory)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys that reference customers, products or orders that were not loaded."""
    return integrity.find_orphan_keys(
        read_all_raw(create_tuned_session(spark, data_dir), data_dir)
    )


def unloaded_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List business keys with no valid row, along with the source file and invalid columns to report upstream."""
    return repairs.find_unloaded_keys(
        read_all_raw(create_tuned_session(spark, data_dir), data_dir)
    )


def misspelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a parent key for each orphan key that differs from it only in case or padding."""
    return repairs.find_misspelled_keys(
        read_all_raw(create_tuned_session(spark, data_dir), data_dir)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly reported revenue against order revenue, double-counted revenue and paid revenue."""
    orders, products, payments = (
        read_clean(spark, data_dir, feed) for feed in (ORDERS, PRODUCTS, PAYMENTS)
    )
    return integrity.reconcile_revenue(orders, products, payments)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue at current prices with revenue at the prices as of each order date."""
    return integrity.compute_revenue_restatement(
        read_clean(spark, data_dir, ORDERS), read_valid(spark, data_dir, PRODUCTS)
    )


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's revenue from orders that arrived or were updated after month end."""
    orders = get_latest_rows(read_valid(spark, data_dir, ORDERS), ORDERS)
    return integrity.summarize_late_orders(
        orders, read_clean(spark, data_dir, PRODUCTS)
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag past loads with a sudden drop or spike in source row count."""
    return monitoring.detect_volume_anomalies(
        read_input(spark, data_dir, "reconciliation_history")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by any shared email address in the customer feed or history."""
    sources = [
        read_raw(spark, data_dir, CUSTOMERS),
        read_input(spark, data_dir, "customer_history"),
    ]
    return identity.resolve_identities(
        union_all(df.select("customer_id", "email") for df in sources)
    )
