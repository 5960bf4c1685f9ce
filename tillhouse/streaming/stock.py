"""Streaming updates to the table of stock below its reorder level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import INVENTORY
from tillhouse.operators.cleaning import get_valid_rows
from tillhouse.operators.facts import POSITION_KEYS, stock_count_sort_key
from tillhouse.operators.joins import lookup
from tillhouse.sources.tables import Transaction
from tillhouse.sources.upserts import UpsertTable
from tillhouse.streaming.batches import maintain_tables

LOW_STOCK = UpsertTable(
    "low_stock",
    POSITION_KEYS,
    "product_id string, warehouse_id string, product_name string, stock_quantity int, reorder_level int,"
    " shortfall int, last_updated date",
)


def start_low_stock_stream(
    raw_inventory: DataFrame, products: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert and delete ``LOW_STOCK`` rows as stock counts arrive. Late-arriving older counts are ignored.

    The streaming state holds only the latest count for each product and warehouse, so it grows with the
    number of keys rather than over time.
    """
    latest_counts = (
        get_valid_rows(raw_inventory, INVENTORY)
        .groupBy(*POSITION_KEYS)
        .agg(F.min(stock_count_sort_key()).alias("count"))
    )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        updates = lookup(
            batch, products.select("product_id", "product_name"), "product_id"
        ).select(
            *POSITION_KEYS,
            "product_name",
            "count.stock_quantity",
            "count.reorder_level",
            (F.col("count.reorder_level") - F.col("count.stock_quantity")).alias(
                "shortfall"
            ),
            "count.last_updated",
        )
        LOW_STOCK.upsert(txn, updates, delete_if=F.col("shortfall") <= 0)

    return maintain_tables(latest_counts, root, process_batch, every)
