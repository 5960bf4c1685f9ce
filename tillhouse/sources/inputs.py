"""Read the input tables of the built-in queries from a folder with one ``<name>.parquet`` file or folder per table.

The ``raw`` folder of a warehouse that ingests files on arrival uses this layout for the five feeds.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import FEEDS, ORDERS, PAYMENTS, PRODUCTS, Feed
from tillhouse.operators import facts
from tillhouse.operators.cleaning import clean, get_valid_rows
from tillhouse.operators.joins import find_hot_keys
from tillhouse.operators.rows import union_all
from tillhouse.session import clone_session
from tillhouse.sources.logs import AUDIT_SCHEMA, RECONCILIATION_SCHEMA

SCHEMAS = {
    **{f"raw_{feed.name}": feed.raw_schema for feed in FEEDS},
    "customer_history": (
        "customer_id string, customer_name string, email string, city string, state string, gender string,"
        " effective_start_date date, effective_end_date date, current_flag string,"
        " processed_timestamp timestamp"
    ),
    "audit_history": AUDIT_SCHEMA,
    "reconciliation_history": RECONCILIATION_SCHEMA,
    "landing_files": "file_path string, arrived_at timestamp, content string",
    "arrival_notices": "notice_id bigint, noticed_at timestamp, payload string",
}

# A raw row takes about seven bytes in Parquet, and twenty times that in an aggregation hash table.
_SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
_PARTITIONS_PER_SCAN_TASK = 3
_ROWS_PER_PARTITION = 1_000_000


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        input_path(data_dir, name), recursiveFileLookup=True
    )


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's full history of raw rows, with values as strings."""
    return read_input(spark, data_dir, f"raw_{feed.name}")


def read_all_raw(
    spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...] = FEEDS
) -> dict[str, DataFrame]:
    """Read the raw tables of ``feeds``, keyed by feed name."""
    return {feed.name: read_raw(spark, data_dir, feed) for feed in feeds}


def create_tuned_session(
    spark: SparkSession, data_dir: str, feeds: tuple[Feed, ...] = FEEDS
) -> SparkSession:
    """Create a session for high-cardinality aggregations on ``feeds``, scaling task count rather than task size."""
    session = clone_session(spark, _SMALL_TASK_CONF)
    partitions_key = "spark.sql.shuffle.partitions"
    scan_tasks = sum(
        read_raw(session, data_dir, feed).rdd.getNumPartitions() for feed in feeds
    )
    session.conf.set(
        partitions_key,
        max(
            int(spark.conf.get(partitions_key)), _PARTITIONS_PER_SCAN_TASK * scan_tasks
        ),
    )
    return session


def get_partition_conf(
    spark: SparkSession, raw_tables: Iterable[DataFrame]
) -> dict[str, object]:
    """Return settings like those of ``create_tuned_session`` for raw tables from any source.

    Each scan task reads up to 32 small files.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    row_count = union_all(df.select() for df in raw_tables).count()
    return _SMALL_TASK_CONF | {
        "spark.sql.files.openCostInBytes": "256k",
        partitions_key: max(
            int(spark.conf.get(partitions_key)), row_count // _ROWS_PER_PARTITION
        ),
    }


def read_valid(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's valid, parsed rows before deduplication."""
    return get_valid_rows(read_raw(spark, data_dir, feed), feed)


def read_clean(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's latest valid row per key."""
    return clean(read_raw(spark, data_dir, feed), feed)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clean order of a known product, with the product details and the amount."""
    return facts.with_product(
        read_clean(spark, data_dir, ORDERS),
        read_clean(spark, data_dir, PRODUCTS),
        "inner",
    )


def read_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order fact rows without dimension lookups: one per clean order and payment, or one if it has none."""
    payments = read_raw(spark, data_dir, PAYMENTS)
    hot_order_ids = find_hot_keys(payments, "order_id")
    return facts.with_payments(
        read_clean(spark, data_dir, ORDERS), clean(payments, PAYMENTS), hot_order_ids
    )
