"""Payment analytics: receivables ageing and failed payment recovery. Each order is counted once."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import DECLINED, PAID, REFUNDED
from tillhouse.functions.money import money_sum
from tillhouse.operators import facts
from tillhouse.operators.joins import splittable_join


def unpaid_order_ageing(
    orders: DataFrame, products: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Aggregate orders that were neither paid nor refunded by customer and age band in days."""
    orders_with_status = facts.with_payment_summary(
        orders, payments, is_settled=_has_any_status(PAID, REFUNDED)
    )
    age_days = F.date_diff(F.lit(today), "order_date")
    age_band = (
        F.when(age_days.isNull(), "undated")
        .when(age_days < 0, "future")
        .when(age_days <= 30, "0-30")
        .when(age_days <= 90, "31-90")
        .when(age_days <= 365, "91-365")
        .otherwise("over_365")
    )
    return (
        facts.with_product(
            orders_with_status.filter(~F.col("is_settled").eqNullSafe(True)), products
        )
        .groupBy("customer_id", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("open_orders"),
            F.count_if(F.col("payment_count") > 0).alias("attempted_orders"),
            money_sum("total_amount").alias("open_amount"),
        )
    )


def payment_recovery(
    orders: DataFrame, products: DataFrame, payments: DataFrame
) -> DataFrame:
    """Summarize orders with a failed payment per mode: paid in the same mode, paid in another, or still unpaid."""
    failures = (
        payments.groupBy("order_id", "payment_mode")
        .agg(
            _has_any_status(DECLINED).alias("failed"),
            _has_any_status(PAID).alias("paid_in_mode"),
        )
        .filter("failed")
    )
    orders_with_status = facts.with_payment_summary(
        orders,
        payments,
        has_failure=_has_any_status(DECLINED),
        paid=_has_any_status(PAID),
    )
    orders_with_failures = facts.with_product(
        orders_with_status.filter("has_failure"), products
    )
    paid = F.col("paid")
    paid_in_mode = F.col("paid_in_mode")
    return (
        splittable_join(failures, orders_with_failures, "order_id", "inner")
        .groupBy("payment_mode")
        .agg(
            F.count("*").alias("failed_orders"),
            F.count_if(paid_in_mode).alias("paid_in_same_mode"),
            F.count_if(paid & ~paid_in_mode).alias("paid_in_other_mode"),
            F.count_if(~paid).alias("unpaid_orders"),
            money_sum(F.when(~paid, F.col("total_amount"))).alias("unpaid_amount"),
        )
    )


def _has_any_status(*statuses: str) -> Column:
    return F.bool_or(F.col("payment_status").isin(*statuses))
