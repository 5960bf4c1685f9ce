"""Train and evaluate models on a directory of input tables.

Models and result tables are saved to ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import ORDERS, PRODUCTS
from tillhouse.models import categories, customers, demand, payments, recommendations
from tillhouse.operators.facts import with_product
from tillhouse.reports.customers import rfm_measures
from tillhouse.run import YEAR_END_RUN
from tillhouse.session import new_scratch_path
from tillhouse.sources.inputs import (
    read_clean,
    read_order_payments,
    read_raw,
    read_sales,
    create_tuned_session,
)
from tillhouse.sources.tables import publish_table

LAST_HALF_YEAR_START = date(2025, 7, 1)
LAST_QUARTER_START = date(2025, 10, 1)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    today: date = YEAR_END_RUN.date,
    folder: str | None = None,
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    rfm = rfm_measures(read_sales(spark, data_dir), today)
    return customers.assign_segments(rfm, folder or new_scratch_path(spark, "model"))


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_QUARTER_START,
    folder: str | None = None,
) -> DataFrame:
    """Predict which customers order again in the quarter after the cutoff, to identify churn risk."""
    orders = read_clean(spark, data_dir, ORDERS)
    return customers.predict_repeat_purchases(
        orders, cutoff, folder or new_scratch_path(spark, "model")
    )


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_HALF_YEAR_START,
    folder: str | None = None,
) -> DataFrame:
    """Predict payment failures after the cutoff from payment mode and order features."""
    order_payments = with_product(
        read_order_payments(spark, data_dir), read_clean(spark, data_dir, PRODUCTS)
    )
    return payments.predict_payment_failures(
        order_payments, cutoff, folder or new_scratch_path(spark, "model")
    )


def product_category_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_HALF_YEAR_START,
    folder: str | None = None,
) -> DataFrame:
    """Suggest categories for products that are uncategorized or changed after the cutoff."""
    raw_products = read_raw(spark, data_dir, PRODUCTS)
    cutoff_ts = datetime.combine(cutoff, time(), timezone.utc)
    return categories.suggest_categories(
        raw_products, cutoff_ts, folder or new_scratch_path(spark, "model")
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_QUARTER_START,
    folder: str | None = None,
) -> DataFrame:
    """Forecast unit sales per category for the three months from the cutoff, alongside actuals."""
    return publish_table(
        demand.forecast_demand(read_sales(spark, data_dir), cutoff),
        "demand_forecast",
        folder,
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_HALF_YEAR_START,
    folder: str | None = None,
) -> DataFrame:
    """Recommend ten unpurchased products to each customer who ordered before the cutoff."""
    spark = create_tuned_session(spark, data_dir, (ORDERS, PRODUCTS))
    return publish_table(
        recommendations.recommend_products(read_sales(spark, data_dir), cutoff),
        "recommendations",
        folder,
    )
