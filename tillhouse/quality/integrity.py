"""Integrity checks for the curated tables: grain, foreign keys, SCD2 history and revenue."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import (
    CUSTOMERS,
    FEEDS_BY_NAME,
    INVENTORY,
    ORDERS,
    PAID,
    PAYMENTS,
    PRODUCTS,
)
from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import money_sum
from tillhouse.operators import facts
from tillhouse.operators.cleaning import clean, is_valid, parse_columns, dedup_order
from tillhouse.operators.joins import as_of_join
from tillhouse.operators.rows import first_per_key, union_all
from tillhouse.operators.scd2 import END_COLUMN, START_COLUMN, is_current

# Foreign key relations as (child feed, parent feed). The child references the parent's key.
RELATIONS = {
    "order_customer": (ORDERS, CUSTOMERS),
    "order_product": (ORDERS, PRODUCTS),
    "payment_order": (PAYMENTS, ORDERS),
    "inventory_product": (INVENTORY, PRODUCTS),
}


def find_grain_violations(
    orders: DataFrame, payments: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Find duplicate orders in the order fact and duplicate product-warehouse pairs in the inventory fact.

    Both are derived from the clean feeds, so neither fact table has to be built.
    """
    duplicate_orders = (
        payments.groupBy("order_id")
        .count()
        .filter("count > 1")
        .join(orders, "order_id", "semi")
    )
    duplicate_positions = (
        inventory.groupBy(*facts.POSITION_KEYS).count().filter("count > 1")
    )
    return union_all(
        [
            duplicate_orders.withColumn("table_name", F.lit("fact_orders")),
            duplicate_positions.withColumn("table_name", F.lit("fact_inventory")),
        ]
    ).select(
        "table_name",
        "order_id",
        *facts.POSITION_KEYS,
        F.col("count").alias("row_count"),
    )


def find_orphan_keys(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign keys with no matching row in the clean parent feed.

    ``in_raw_feed`` distinguishes parents dropped during cleaning from those never delivered.
    Each feed is cleaned once, regardless of how many relations it has.
    """
    join_keys = ["relation", "missing_key"]

    def build_key_struct(relation: str) -> Column:
        _, parent = RELATIONS[relation]
        return F.struct(
            F.lit(relation).alias("relation"), F.col(parent.key).alias("missing_key")
        )

    def get_foreign_keys(name: str) -> DataFrame:
        key_structs = [
            build_key_struct(relation)
            for relation, (child, _) in RELATIONS.items()
            if child.name == name
        ]
        return clean(raw_dfs[name], FEEDS_BY_NAME[name]).select(
            F.inline(F.array(*key_structs))
        )

    def get_parent_keys(relation: str) -> DataFrame:
        _, parent = RELATIONS[relation]
        df = parse_columns(raw_dfs[parent.name], parent).select(
            build_key_struct(relation), is_valid(parent)
        )
        return df.toDF("reference", "is_valid").select("reference.*", "is_valid")

    child_names = dict.fromkeys(child.name for child, _ in RELATIONS.values())
    fk_counts = (
        union_all(map(get_foreign_keys, child_names))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("row_count"))
    )
    parents = (
        union_all(map(get_parent_keys, RELATIONS))
        .groupBy(*join_keys)
        .agg((F.count_if("is_valid") > 0).alias("is_clean"))
    )
    return (
        fk_counts.join(parents.hint("merge"), join_keys, "left")
        .filter(~F.col("is_clean").eqNullSafe(True))
        .select(*join_keys, "row_count", F.isnotnull("is_clean").alias("in_raw_feed"))
    )


def validate_scd2_history(history: DataFrame, key: str) -> DataFrame:
    """Validate an SCD2 dimension's current flags and effective dates, returning one row per key and violation.

    Gaps and overlaps are checked between adjacent versions, ordered by start and then end date. Versions with
    the same start date are pre-aggregated, so the window sees one row per key and day. Within such a group,
    every version except the last has a successor with the same start date.
    """
    start = F.col(START_COLUMN)
    end = F.col(END_COLUMN)
    start_stats = history.groupBy(key, START_COLUMN).agg(
        F.count("*").alias("versions"),
        F.count_if(is_current()).alias("current"),
        F.bool_or(is_current() == end.isNotNull()).alias("flag_mismatch"),
        F.bool_or(end < start).alias("ends_before_start"),
        F.count_if(end.isNull() | (end > start)).alias("lasting"),
        F.when(F.count(end) == F.count("*"), F.max(end)).alias("last_end"),
    )
    last_end = F.col("last_end")
    next_start = F.col("next_start")
    overlaps_next = next_start.isNotNull() & (
        last_end.isNull() | (last_end > next_start)
    )
    checks = {
        "many_current": F.sum("current") > 1,
        "no_current": F.sum("current") == 0,
        "flag_mismatch": F.bool_or("flag_mismatch"),
        "ends_before_start": F.bool_or("ends_before_start"),
        "overlap": F.bool_or((F.col("lasting") > 1) | overlaps_next),
        "gap": F.bool_or(
            (F.col("ends_before_start") & (F.col("versions") > 1))
            | (last_end < next_start)
        ),
    }
    return (
        start_stats.withColumn(
            "next_start",
            F.lead(START_COLUMN).over(Window.partitionBy(key).orderBy(START_COLUMN)),
        )
        .groupBy(key)
        .agg(
            F.sum("versions").alias("version_count"),
            *[check.alias(name) for name, check in checks.items()],
        )
        .unpivot([key, "version_count"], list(checks), "problem", "found")
        .filter("found")
        .select(key, "problem", "version_count")
    )


def reconcile_revenue(
    orders: DataFrame, products: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute how much monthly fact revenue is duplicated by payment fan-out and how much was successfully paid."""
    enriched_orders = facts.with_fact_row_count(
        orders, payments, is_paid=F.bool_or(F.col("payment_status") == PAID)
    )
    amount = F.col("total_amount")
    fact_rows = F.col("fact_rows")
    revenue_exprs = {
        "reported_revenue": amount * fact_rows,
        "order_revenue": amount,
        "repeated_revenue": F.when(fact_rows > 1, amount * (fact_rows - 1)),
        "paid_revenue": F.when(F.col("is_paid"), amount),
    }
    return (
        facts.with_period(facts.with_product(enriched_orders, products))
        .groupBy(*facts.PERIOD_COLUMNS)
        .agg(
            *[money_sum(expr).alias(name) for name, expr in revenue_exprs.items()],
            F.count_if(amount.isNull()).alias("unpriced_orders"),
        )
        .fillna(0.0, list(revenue_exprs))
    )


def compute_revenue_restatement(
    orders: DataFrame, valid_products: DataFrame
) -> DataFrame:
    """Compare monthly revenue at prices as of the order date with revenue at current prices.

    Orders with no date, or dated before their product first appeared in the feed, are excluded.
    """
    dated_products = valid_products.withColumn("since", utc_date("arrived_at"))
    latest_price = F.first("price").over(
        Window.partitionBy("product_id").orderBy(F.desc("since"))
    )
    prices = first_per_key(
        dated_products, ["product_id", "since"], dedup_order(valid_products, PRODUCTS)
    ).select(
        "product_id",
        "since",
        F.col("price").alias("price_then"),
        latest_price.alias("price_now"),
    )
    daily_sales = (
        orders.filter(F.isnotnull("order_date"))
        .groupBy("product_id", "order_date")
        .agg(F.count("*").alias("orders"), F.sum("quantity").alias("units"))
    )
    as_of_price = F.col("price_then")
    current_price = F.col("price_now")
    priced_sales = as_of_join(
        daily_sales, prices, "product_id", "order_date", "since"
    ).filter(as_of_price.isNotNull())
    return (
        facts.with_period(priced_sales)
        .groupBy(*facts.PERIOD_COLUMNS)
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum(
                F.when(as_of_price != current_price, F.col("orders")).otherwise(0)
            ).alias("repriced_orders"),
            money_sum(F.col("units") * as_of_price).alias("revenue_then"),
            money_sum(F.col("units") * current_price).alias("revenue_now"),
        )
    )


def summarize_late_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize, per month, the orders that arrived or were last redelivered after month end.

    Helps decide when to close a month. ``orders`` holds clean orders with the ``arrived_at`` of the row
    retained by deduplication.
    """
    days_late = F.date_diff(utc_date("arrived_at"), F.last_day("order_date"))
    return (
        facts.with_period(
            facts.with_product(orders.filter(F.isnotnull("order_date")), products)
        )
        .groupBy(*facts.PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(days_late > 0).alias("late_orders"),
            F.count_if(days_late > 7).alias("over_a_week_late"),
            F.coalesce(
                money_sum(F.when(days_late > 0, F.col("total_amount"))), F.lit(0.0)
            ).alias("late_revenue"),
            F.greatest(F.max(days_late), F.lit(0)).alias("days_until_final"),
        )
    )
