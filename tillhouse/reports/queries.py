"""Entry points that compute reports directly from a directory of input tables, without loading a warehouse.

Each report builds only the parts of the order fact table it needs and aggregates as early as possible.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, INVENTORY, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.operators import facts
from tillhouse.reports import customers, kpis, payments, sales, sketches, stock
from tillhouse.run import YEAR_END_RUN
from tillhouse.sources.inputs import (
    read_clean,
    read_order_payments,
    read_sales,
    read_valid,
    create_tuned_session,
)
from tillhouse.sources.tables import publish_table

TODAY = YEAR_END_RUN.date
FIRST_STOCK_MONTH = date(2023, 1, 1)
LAST_STOCK_MONTH = date(2025, 12, 1)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue across all orders."""
    return kpis.total_revenue(_rollup_by_product(spark, data_dir))


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the order fact table."""
    return kpis.total_orders(_rollup_by_order(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order amount."""
    return kpis.average_order_value(_rollup_by_product(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month."""
    return kpis.monthly_revenue(facts.with_period(_priced_orders(spark, data_dir)))


def highest_revenue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the highest revenue."""
    return kpis.highest_revenue_month(
        facts.with_period(_priced_orders(spark, data_dir))
    )


def orders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by calendar year."""
    return kpis.orders_by_year(facts.with_period(_rollup_by_order(spark, data_dir)))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend."""
    return kpis.top_customers(_priced_orders(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by the customer's current city."""
    return kpis.revenue_by_city(_rollup_by_customer(spark, data_dir))


def city_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's percentage of total revenue."""
    return kpis.city_revenue_share(_rollup_by_customer(spark, data_dir))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by the customer's current state."""
    return kpis.revenue_by_state(_rollup_by_customer(spark, data_dir))


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer count and revenue by gender."""
    return kpis.customer_demographics(
        _priced_orders(spark, data_dir), read_clean(spark, data_dir, CUSTOMERS)
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count by the product's current category."""
    return kpis.revenue_by_category(_rollup_by_product(spark, data_dir))


def revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count by the product's current brand."""
    return kpis.revenue_by_brand(
        _rollup_by_product(spark, data_dir), read_clean(spark, data_dir, PRODUCTS)
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by revenue."""
    return kpis.top_products(_rollup_by_product(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by product name."""
    return kpis.revenue_by_product(_rollup_by_product(spark, data_dir))


def revenue_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by payment method."""
    fact = facts.with_product(
        read_order_payments(spark, data_dir), read_clean(spark, data_dir, PRODUCTS)
    )
    return kpis.revenue_by_payment_method(fact)


def orders_by_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by payment status."""
    return kpis.orders_by_payment_status(read_order_payments(spark, data_dir))


def low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory rows whose stock quantity is below the reorder level."""
    inventory = read_clean(spark, data_dir, INVENTORY)
    products = read_clean(spark, data_dir, PRODUCTS)
    return kpis.low_stock(facts.fact_inventory(inventory, products, YEAR_END_RUN))


def revenue_rollup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Overwrite the dashboard extract in ``folder`` (a new directory by default) and read it back."""
    spark = create_tuned_session(spark, data_dir, (ORDERS, PRODUCTS, CUSTOMERS))
    tables = (
        read_clean(spark, data_dir, feed) for feed in (ORDERS, PRODUCTS, CUSTOMERS)
    )
    return publish_table(sales.revenue_rollup(*tables), "revenue_rollup", folder)


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth by category."""
    return sales.category_growth(read_sales(spark, data_dir))


def top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per state and year."""
    return sales.top_products_by_state(
        read_sales(spark, data_dir), read_clean(spark, data_dir, CUSTOMERS)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    return sales.abc_classes(
        read_clean(spark, data_dir, ORDERS), read_clean(spark, data_dir, PRODUCTS)
    )


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with at least five buyers in common."""
    return sales.product_affinity(read_clean(spark, data_dir, ORDERS))


def customer_rfm(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    return customers.rfm_scores(
        customers.rfm_measures(read_sales(spark, data_dir), today)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month."""
    return customers.cohort_retention(read_clean(spark, data_dir, ORDERS))


def customer_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves by year, origin state and destination state."""
    return customers.state_moves(read_valid(spark, data_dir, CUSTOMERS))


def unpaid_order_ageing(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Aggregate unsettled orders by customer and age band."""
    tables = (
        read_clean(spark, data_dir, feed) for feed in (ORDERS, PRODUCTS, PAYMENTS)
    )
    return payments.unpaid_order_ageing(*tables, today)


def payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per payment mode, how many orders with a failed payment were eventually paid."""
    return payments.payment_recovery(
        *(read_clean(spark, data_dir, feed) for feed in (ORDERS, PRODUCTS, PAYMENTS))
    )


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate how many days each product's stock will last."""
    products = read_clean(spark, data_dir, PRODUCTS)
    orders = read_clean(spark, data_dir, ORDERS)
    return stock.days_of_cover(
        products, _read_stock_positions(spark, data_dir), orders, today
    )


def month_end_stock(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_STOCK_MONTH,
    last_month: date = LAST_STOCK_MONTH,
) -> DataFrame:
    """Return month-end stock quantity and value by warehouse."""
    stock_counts = read_valid(spark, data_dir, INVENTORY)
    products = read_clean(spark, data_dir, PRODUCTS)
    return stock.month_end_stock(stock_counts, products, first_month, last_month)


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers from warehouses with surplus stock to those with low stock."""
    return stock.transfer_plan(_read_stock_positions(spark, data_dir))


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase quantity for each low-stock position after transfers."""
    return stock.replenishment_plan(_read_stock_positions(spark, data_dir))


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a buyer sketch per category and month to ``folder`` and use them to estimate distinct buyers per period."""
    monthly_sketches = sketches.buyer_sketches(read_sales(spark, data_dir))
    return sketches.distinct_buyers(
        publish_table(monthly_sketches, "buyer_sketches", folder)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper-tail quantiles of order amounts by category."""
    return sketches.order_value_quantiles(read_sales(spark, data_dir))


def _rollup_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the fact table by order, without dimension joins. ``quantity`` is summed over each order's fact rows."""
    orders = facts.with_fact_row_count(
        read_clean(spark, data_dir, ORDERS), read_clean(spark, data_dir, PAYMENTS)
    )
    return orders.withColumn("quantity", F.col("quantity") * F.col("fact_rows"))


def _priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.with_product(
        _rollup_by_order(spark, data_dir), read_clean(spark, data_dir, PRODUCTS)
    )


def _rollup_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantities by product before joining prices, to avoid join skew from best sellers."""
    sum_exprs = [F.sum(name).alias(name) for name in ("quantity", "fact_rows")]
    product_totals = (
        _rollup_by_order(spark, data_dir).groupBy("product_id").agg(*sum_exprs)
    )
    return facts.with_product(product_totals, read_clean(spark, data_dir, PRODUCTS))


def _rollup_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts by customer before joining customer attributes, to avoid join skew from the guest account."""
    customer_totals = kpis.roll_up(_priced_orders(spark, data_dir), "customer_id")
    return facts.with_customer(customer_totals, read_clean(spark, data_dir, CUSTOMERS))


def _read_stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.get_stock_positions(read_valid(spark, data_dir, INVENTORY))
