"""Matching the order stream with the payment stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import ORDERS, PAID, PAYMENTS
from tillhouse.functions.dates import MICROS_PER_SECOND
from tillhouse.operators.cleaning import get_valid_rows
from tillhouse.operators.joins import splittable_join
from tillhouse.operators.rows import union_all
from tillhouse.sources.tables import Transaction
from tillhouse.sources.upserts import AppendTable, UpsertTable
from tillhouse.streaming.batches import maintain_tables

MATCH_WINDOW_MICROS = 168 * 3600 * MICROS_PER_SECOND
PAYMENT_MATCHES = UpsertTable(
    "order_payments",
    ("order_id",),
    "order_id string, ordered_at timestamp, paid_at timestamp, wait_seconds bigint",
)
_ORDER_EVENTS = AppendTable(
    "order_events",
    ("order_id",),
    "order_id string, ordered_at timestamp, paid_at timestamp",
)


def start_payment_matching_stream(
    raw_orders: DataFrame, raw_payments: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``PAYMENT_MATCHES`` with each order's first arrival and first successful payment within seven days.

    The payment may arrive before the order. Unlike a watermarked outer join, this emits unpaid orders
    immediately, updates them once paid, and does not treat a correction arriving weeks later as a new order.
    """
    order_events = get_valid_rows(raw_orders, ORDERS).select(
        "order_id", F.col("arrived_at").alias("ordered_at")
    )
    successful_payments = get_valid_rows(raw_payments, PAYMENTS).filter(
        F.col("payment_status") == PAID
    )
    payment_events = successful_payments.select(
        "order_id", F.col("arrived_at").alias("paid_at")
    )
    return maintain_tables(
        union_all([order_events, payment_events]), root, _rematch_affected_orders, every
    )


def _rematch_affected_orders(batch: DataFrame, draft: Transaction) -> None:
    """Recompute the payment match for every order in the batch from its full event history."""
    previous_events = _ORDER_EVENTS.read(draft, matching=batch.select("order_id"))
    events = _ORDER_EVENTS.append(draft, batch).unionByName(previous_events)
    first_arrivals = (
        events.groupBy("order_id").agg(F.min("ordered_at").alias("ordered_at")).dropna()
    )
    wait_micros = F.unix_micros("paid_at") - F.unix_micros("ordered_at")
    matches = (
        splittable_join(events.drop("ordered_at"), first_arrivals, "order_id", "inner")
        .groupBy("order_id", "ordered_at")
        .agg(
            F.min(
                F.when(F.abs(wait_micros) <= MATCH_WINDOW_MICROS, F.col("paid_at"))
            ).alias("paid_at")
        )
        .withColumn("wait_seconds", (wait_micros / MICROS_PER_SECOND).cast("long"))
    )
    PAYMENT_MATCHES.upsert(draft, matches)
