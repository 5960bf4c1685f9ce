"""Build the order and inventory fact tables.

Facts use the current price and address regardless of order date, and keep rows with no matching customer or
product. The order fact is built in steps, so a query that needs only some columns can skip the other joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import INVENTORY, ORDERS, PAID, PAYMENTS
from tillhouse.operators.joins import (
    fits_broadcast,
    lookup,
    find_hot_dimension_rows,
    salted_left_join,
    splittable_join,
)
from tillhouse.operators.rows import first_per_key
from tillhouse.run import Run

PERIOD_COLUMNS = ("year", "month")
POSITION_KEYS = ("product_id", "warehouse_id")
CUSTOMER_DETAILS = ("customer_name", "email", "city", "state")
PRODUCT_DETAILS = ("product_name", "category", "price")
PAYMENT_DETAILS = ("payment_id", "payment_status", "payment_mode")
STOCK_DETAILS = ("stock_quantity", "reorder_level", "last_updated")


def with_period(orders: DataFrame) -> DataFrame:
    """Add the year and month of the order date."""
    return orders.withColumns(
        {"year": F.year("order_date"), "month": F.month("order_date")}
    )


def with_payments(
    orders: DataFrame, payments: DataFrame, hot_orders: DataFrame | None = None
) -> DataFrame:
    """Left join orders to payments, producing one row per payment, or a single row for an order with none.

    ``hot_orders``, from ``joins.find_hot_keys``, contains order IDs with too many payments for one task.
    """
    return salted_left_join(
        orders, payments.select(*PAYMENTS.columns), "order_id", "payment_id", hot_orders
    )


def with_product(
    orders: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Add product attributes and ``total_amount``. ``how="inner"`` drops orders with no matching product."""
    return with_amount(
        splittable_join(
            orders, products.select("product_id", *PRODUCT_DETAILS), "product_id", how
        )
    )


def with_amount(priced_orders: DataFrame) -> DataFrame:
    """Add or recompute ``total_amount``."""
    return priced_orders.withColumn("total_amount", F.col("quantity") * F.col("price"))


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's name and address."""
    return lookup(
        orders, customers.select("customer_id", *CUSTOMER_DETAILS), "customer_id"
    )


def fact_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    payments: DataFrame,
    run: Run,
    hot_orders: DataFrame | None = None,
    demand: DataFrame | None = None,
) -> DataFrame:
    """Build the order fact with one row per order and payment, each with the full order amount.

    Payments are joined first, while the orders are narrow and still partitioned by ID. The dimensions should be cheap
    to read twice, since their size is measured. Small ones are broadcast after the last shuffle to avoid shuffling
    their attributes. If both are small, that shuffle rebalances by month. No other shuffle includes year and month.

    If both are large, orders for the hot products in ``demand`` still skip the shuffle by product. ``demand`` is any
    table with about one ``product_id`` per order, such as the raw feed. It affects only the plan, not the result.
    """
    rows = with_payments(orders.select(*ORDERS.columns), payments, hot_orders)
    dimensions = {
        "product_id": products.select("product_id", *PRODUCT_DETAILS),
        "customer_id": customers.select("customer_id", *CUSTOMER_DETAILS),
    }
    large_dimension_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    if not large_dimension_keys:
        rows = with_period(rows).hint("rebalance", *PERIOD_COLUMNS)
    if len(large_dimension_keys) == len(dimensions):
        rows = _with_large_dimensions(
            rows, dimensions["product_id"], dimensions["customer_id"], demand
        )
    else:
        for key in large_dimension_keys:
            rows = lookup(rows, dimensions.pop(key), key)
        for key, dimension in dimensions.items():
            rows = rows.join(F.broadcast(dimension), key, "left")
    return with_amount(with_period(rows)).select(
        "order_id",
        "customer_id",
        *CUSTOMER_DETAILS,
        "product_id",
        *PRODUCT_DETAILS,
        "quantity",
        "total_amount",
        *PAYMENT_DETAILS,
        "order_date",
        *PERIOD_COLUMNS,
        F.lit(run.time).alias("processed_timestamp"),
    )


def _with_large_dimensions(
    rows: DataFrame, products: DataFrame, customers: DataFrame, demand: DataFrame | None
) -> DataFrame:
    """Join both dimensions, broadcasting hot products after the customer shuffle and joining the rest before it."""
    hot_products = (
        None
        if demand is None
        else find_hot_dimension_rows(products, demand, "product_id")
    )
    if hot_products is None:
        return lookup(lookup(rows, products, "product_id"), customers, "customer_id")
    hot_keys = F.broadcast(hot_products.select("product_id"))
    non_hot_rows = lookup(
        rows.join(hot_keys, "product_id", "anti"), products, "product_id"
    )
    rows = non_hot_rows.unionByName(
        rows.join(hot_keys, "product_id", "semi"), allowMissingColumns=True
    )
    hot_details = F.broadcast(
        hot_products.select(
            "product_id", *[F.col(n).alias(f"_{n}") for n in PRODUCT_DETAILS]
        )
    )
    joined = lookup(rows, customers, "customer_id").join(
        hot_details, "product_id", "left"
    )
    return joined.withColumns(
        {name: F.coalesce(name, f"_{name}") for name in PRODUCT_DETAILS}
    )


def fact_inventory(inventory: DataFrame, products: DataFrame, run: Run) -> DataFrame:
    """Build the inventory fact with one row per inventory ID, enriched with product attributes."""
    product_details = products.select("product_id", *PRODUCT_DETAILS)
    return lookup(
        inventory.select(*INVENTORY.columns), product_details, "product_id"
    ).select(
        "inventory_id",
        "product_id",
        *PRODUCT_DETAILS,
        "warehouse_id",
        *STOCK_DETAILS,
        F.lit(run.time).alias("processed_timestamp"),
    )


def with_payment_summary(
    orders: DataFrame, payments: DataFrame, **measures: Column
) -> DataFrame:
    """Add ``payment_count`` and the payment aggregates in ``measures``, keeping one row per order."""
    summary = payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return orders.join(summary.hint("merge"), "order_id", "left").fillna(
        {"payment_count": 0}
    )


def with_fact_row_count(
    orders: DataFrame, payments: DataFrame, **measures: Column
) -> DataFrame:
    """Add the payment summary and ``fact_rows``, each order's row count in the order fact, without join fan-out."""
    order_summary = with_payment_summary(orders, payments, **measures)
    return order_summary.withColumn("fact_rows", F.greatest("payment_count", F.lit(1)))


def one_payment_per_order(
    orders: DataFrame, products: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the order fact with one row per order, so payment retries don't double-count revenue.

    Successful payments take priority, followed by the latest ``arrived_at`` and then the highest payment ID.
    """
    priority = F.struct(
        (F.col("payment_status") == PAID).alias("paid"), "arrived_at", *PAYMENT_DETAILS
    )
    return with_product(
        with_payment_summary(orders, payments, best=F.max(priority)), products
    ).select(
        *ORDERS.columns,
        "total_amount",
        *[f"best.{name}" for name in PAYMENT_DETAILS],
        "payment_count",
    )


def stock_count_sort_key() -> Column:
    """Return an ascending sort key that puts the current stock count first: latest count date, then latest arrival."""
    return F.struct(
        F.isnull("last_updated").alias("undated"),
        (-F.unix_date("last_updated")).alias("count_age"),
        (-F.unix_micros("arrived_at")).alias("arrival_age"),
        "inventory_id",
        *STOCK_DETAILS,
    )


def get_stock_positions(counts: DataFrame) -> DataFrame:
    """Return the latest count per product and warehouse from valid inventory rows, even if they arrive out of order."""
    return first_per_key(counts, POSITION_KEYS, [stock_count_sort_key()]).select(
        *POSITION_KEYS, "inventory_id", *STOCK_DETAILS
    )
