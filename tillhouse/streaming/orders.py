"""Tables maintained incrementally from the raw order stream, independent of row order and batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import ORDERS
from tillhouse.functions.money import money_sum
from tillhouse.operators.cleaning import get_rows_to_upsert
from tillhouse.operators.facts import with_product
from tillhouse.operators.rows import union_all
from tillhouse.run import Run
from tillhouse.sources.tables import Transaction, Snapshot
from tillhouse.sources.upserts import UpsertTable
from tillhouse.streaming.batches import maintain_tables, with_quarantine

_ORDER_SCHEMA = "order_id string, customer_id string, product_id string, quantity int, order_date date, arrived_at timestamp"
CLEAN_ORDERS = UpsertTable("clean_orders", ("order_id",), _ORDER_SCHEMA)
# Each order's contribution to the totals, stored so that it can be retracted exactly.
_BOOKED_ORDERS = UpsertTable(
    "booked_orders",
    ("order_id",),
    f"{_ORDER_SCHEMA}, category string, total_amount double",
)
_DAILY_REVENUE_TABLE = "daily_revenue"
# Integer parts sum exactly. Storing fractions separately avoids losing cent precision to a huge erroneous order.
_DAILY_REVENUE_SCHEMA = "order_date date, category string, total_orders bigint, units bigint, whole double, fraction double"


def start_order_upsert_stream(
    raw_orders: DataFrame, root: str, run: Run | None, every: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest valid row into ``CLEAN_ORDERS``, and quarantine incomplete rows."""

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        CLEAN_ORDERS.upsert(
            txn, _get_rows_to_upsert(batch, CLEAN_ORDERS, txn).drop("replaced")
        )

    return maintain_tables(
        raw_orders, root, with_quarantine(process_batch, ORDERS, run), every
    )


def start_daily_revenue_stream(
    raw_orders: DataFrame, products: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate order counts, units and revenue by day and category. Corrections retract the rows they replace."""

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        updates = with_product(
            _get_rows_to_upsert(batch, _BOOKED_ORDERS, txn), products
        ).drop("product_name", "price")
        upserted_df = _BOOKED_ORDERS.upsert(txn, updates)
        retractions = upserted_df.filter(F.isnotnull("replaced")).select("replaced.*")
        totals = (
            union_all(
                [
                    txn.read(_DAILY_REVENUE_TABLE, _DAILY_REVENUE_SCHEMA),
                    _to_revenue_deltas(upserted_df, 1),
                    _to_revenue_deltas(retractions, -1),
                ]
            )
            .groupBy("order_date", "category")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("total_orders", "units", "whole")
                ],
                money_sum("fraction").alias("fraction"),
            )
        )
        txn.replace(_DAILY_REVENUE_TABLE, totals.filter(F.col("total_orders") > 0))

    return maintain_tables(raw_orders, root, process_batch, every)


def daily_revenue(snapshot: Snapshot) -> DataFrame:
    """Read the daily totals. Undated orders are grouped under a null date, unknown products under a null category."""
    totals = snapshot.read(_DAILY_REVENUE_TABLE, if_missing=_DAILY_REVENUE_SCHEMA)
    return totals.withColumn("revenue", F.col("whole") + F.col("fraction")).drop(
        "whole", "fraction"
    )


def _get_rows_to_upsert(
    batch: DataFrame, table: UpsertTable, snapshot: Snapshot
) -> DataFrame:
    return get_rows_to_upsert(
        batch, table.read(snapshot, matching=batch.select(ORDERS.key)), ORDERS
    )


def _to_revenue_deltas(orders: DataFrame, sign: int) -> DataFrame:
    amount = sign * F.col("total_amount")
    return orders.select(
        "order_date",
        "category",
        F.lit(sign).alias("total_orders"),
        (sign * F.col("quantity")).alias("units"),
        F.rint(amount).alias("whole"),
        (amount - F.rint(amount)).alias("fraction"),
    )
