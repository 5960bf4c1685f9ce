"""The eighteen standard KPI reports on the curated tables.

Reports use the grain of the order fact table: an order is counted once per payment, regardless of status, or
once if it has no payment. Fact tables are published together with their dimensions and hold denormalized names,
categories and addresses, so only brand and gender need a join, which runs after aggregation. Ties are broken by
the grouping key, and nulls sort last.

In place of the fact table, each report also accepts a *rollup* that contains its grouping columns. Each rollup
row represents ``fact_rows`` fact rows, and ``total_amount`` is the sum of their amounts.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, rounded_mean, rounded_sum
from tillhouse.operators.facts import PERIOD_COLUMNS

# All seventeen order reports derive from these rollups, so publishing them takes only three fact table scans.
ROLLUP_KEYS = {
    "by_month": (*PERIOD_COLUMNS, "payment_mode", "payment_status"),
    "by_customer": ("customer_id", "customer_name", "city", "state"),
    "by_product": ("product_id", "product_name", "category"),
}


def roll_up(fact: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the fact table by ``keys``. Rows with a null amount are grouped separately to keep averages correct."""
    grouped = fact.groupBy(*keys, F.isnull("total_amount").alias("_unpriced"))
    return grouped.agg(_total_amount(), _order_count(fact, "fact_rows")).drop(
        "_unpriced"
    )


def total_revenue(fact: DataFrame) -> DataFrame:
    """Return total revenue across all orders."""
    return fact.agg(_rounded_revenue("total_revenue"))


def total_orders(fact: DataFrame) -> DataFrame:
    """Return the row count of the fact table."""
    return fact.agg(_order_count(fact))


def average_order_value(fact: DataFrame) -> DataFrame:
    """Return the average amount per fact row, excluding null amounts."""
    mean = rounded_mean("total_amount", _order_count(fact))
    return fact.filter(F.isnotnull("total_amount")).agg(
        mean.alias("average_order_value")
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Return revenue by month, with undated orders last."""
    return (
        fact.groupBy(*PERIOD_COLUMNS)
        .agg(_rounded_revenue())
        .orderBy(*map(F.asc_nulls_last, PERIOD_COLUMNS))
    )


def highest_revenue_month(fact: DataFrame) -> DataFrame:
    """Return the month with the highest revenue, breaking ties by earliest month."""
    return _sort_descending(monthly_revenue(fact), "revenue", *PERIOD_COLUMNS).limit(1)


def orders_by_year(fact: DataFrame) -> DataFrame:
    """Count orders by year, with undated orders last."""
    return (
        fact.groupBy("year").agg(_order_count(fact)).orderBy(F.asc_nulls_last("year"))
    )


def top_customers(fact: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top customers by spend, including those missing from the customer feed."""
    spend = fact.groupBy("customer_id").agg(_rounded_revenue("customer_spend"))
    return _sort_descending(spend, "customer_spend", "customer_id").limit(limit)


def revenue_by_city(fact: DataFrame) -> DataFrame:
    """Return revenue by the customer's current city; unknown customers are grouped under null."""
    return _sort_descending(
        fact.groupBy("city").agg(_rounded_revenue()), "revenue", "city"
    )


def city_revenue_share(fact: DataFrame) -> DataFrame:
    """Return each city's percentage of revenue. The grand total is summed from city totals, not from the fact table."""
    city_totals = fact.groupBy("city").agg(_total_amount())
    share = F.try_divide(
        100 * F.col("total_amount"), city_totals.agg(_total_amount()).scalar()
    )
    shares = city_totals.select("city", F.round(share, 2).alias("revenue_percentage"))
    return _sort_descending(shares, "revenue_percentage", "city")


def revenue_by_state(fact: DataFrame) -> DataFrame:
    """Return revenue by the customer's current state, excluding unknown customers."""
    by_state = fact.filter(F.isnotnull("customer_name")).groupBy("state")
    return _sort_descending(by_state.agg(_rounded_revenue()), "revenue", "state")


def customer_demographics(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return buyer count and revenue by gender, excluding unknown customers."""
    customer_totals = fact.groupBy("customer_id").agg(_total_amount())
    by_gender = customer_totals.join(
        customers.select("customer_id", "gender").distinct(), "customer_id"
    ).groupBy("gender")
    return _sort_descending(
        by_gender.agg(F.count("*").alias("total_customers"), _rounded_revenue()),
        "revenue",
        "gender",
    )


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Return revenue and order count by current category, excluding unknown products."""
    by_category = fact.filter(F.isnotnull("category")).groupBy("category")
    return _sort_descending(
        by_category.agg(_rounded_revenue(), _order_count(fact)), "revenue", "category"
    )


def revenue_by_brand(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue and order count by current brand, excluding unknown products."""
    product_totals = fact.groupBy("product_id").agg(
        _total_amount(), _order_count(fact, "fact_rows")
    )
    by_brand = product_totals.join(
        products.select("product_id", "brand"), "product_id"
    ).groupBy("brand")
    return _sort_descending(
        by_brand.agg(_rounded_revenue(), _order_count(product_totals)),
        "revenue",
        "brand",
    )


def top_products(fact: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top product names by revenue. Products with the same name are aggregated together."""
    by_name = fact.filter(F.isnotnull("product_name")).groupBy("product_name")
    return _sort_descending(
        by_name.agg(_order_count(fact), _rounded_revenue()), "revenue", "product_name"
    ).limit(limit)


def revenue_by_product(fact: DataFrame) -> DataFrame:
    """Return unrounded revenue by product name; unknown products are grouped under null."""
    product_totals = fact.groupBy("product_name").agg(_total_amount("revenue"))
    return _sort_descending(product_totals, "revenue", "product_name")


def revenue_by_payment_method(fact: DataFrame) -> DataFrame:
    """Return order count and revenue by payment method; orders with no payment are grouped under null."""
    by_method = fact.groupBy(F.col("payment_mode").alias("payment_method"))
    return _sort_descending(
        by_method.agg(_order_count(fact), _rounded_revenue()),
        "revenue",
        "payment_method",
    )


def orders_by_payment_status(fact: DataFrame) -> DataFrame:
    """Count orders by payment status; orders with no payment are grouped under null."""
    return fact.groupBy("payment_status").agg(_order_count(fact))


def low_stock(inventory_fact: DataFrame) -> DataFrame:
    """Return inventory rows whose stock quantity is strictly below the reorder level."""
    below_reorder_level = inventory_fact.filter(
        F.col("stock_quantity") < F.col("reorder_level")
    )
    return below_reorder_level.select("product_name", "warehouse_id", "stock_quantity")


def all_reports(
    rollups: Mapping[str, DataFrame],
    inventory_fact: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> dict[str, DataFrame]:
    """Build all reports, keyed by name, from the ``ROLLUP_KEYS`` rollups. ``customers`` holds current versions only."""
    by_month, by_customer, by_product = (rollups[name] for name in ROLLUP_KEYS)
    return {
        "total_revenue": total_revenue(by_month),
        "total_orders": total_orders(by_month),
        "average_order_value": average_order_value(by_month),
        "monthly_revenue": monthly_revenue(by_month),
        "highest_revenue_month": highest_revenue_month(by_month),
        "orders_by_year": orders_by_year(by_month),
        "revenue_by_payment_method": revenue_by_payment_method(by_month),
        "orders_by_payment_status": orders_by_payment_status(by_month),
        "top_customers": top_customers(by_customer),
        "revenue_by_city": revenue_by_city(by_customer),
        "city_revenue_share": city_revenue_share(by_customer),
        "revenue_by_state": revenue_by_state(by_customer),
        "customer_demographics": customer_demographics(by_customer, customers),
        "revenue_by_category": revenue_by_category(by_product),
        "revenue_by_brand": revenue_by_brand(by_product, products),
        "top_products": top_products(by_product),
        "revenue_by_product": revenue_by_product(by_product),
        "low_stock": low_stock(inventory_fact),
    }


def _total_amount(alias: str = "total_amount") -> Column:
    return money_sum("total_amount").alias(alias)


def _rounded_revenue(alias: str = "revenue") -> Column:
    return rounded_sum("total_amount").alias(alias)


def _order_count(fact: DataFrame, alias: str = "total_orders") -> Column:
    is_rollup = "fact_rows" in fact.columns
    return (
        F.coalesce(F.sum("fact_rows"), F.lit(0)) if is_rollup else F.count("*")
    ).alias(alias)


def _sort_descending(df: DataFrame, measure: str, *tiebreakers: str) -> DataFrame:
    return df.orderBy(F.desc_nulls_last(measure), *map(F.asc_nulls_last, tiebreakers))
