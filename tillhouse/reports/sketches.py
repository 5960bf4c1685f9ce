"""Approximate aggregations using bounded-size sketches, where exact results would require shuffling every order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.facts import PERIOD_COLUMNS, with_period

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of buyers for each category and month."""
    return (
        with_period(sales.filter(F.isnotnull("order_date")))
        .groupBy("category", *PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("total_orders"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
        )
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per category by month, year and all time."""
    period_level = (
        F.when(F.isnull("year"), "all")
        .when(F.isnull("month"), "year")
        .otherwise("month")
    )
    return (
        sketches.groupingSets(
            [["category", *PERIOD_COLUMNS], ["category", "year"], ["category"]],
            "category",
            *PERIOD_COLUMNS
        )
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select(
            "category",
            period_level.alias("period_level"),
            *PERIOD_COLUMNS,
            "total_orders",
            "approx_buyers"
        )
    )


def order_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate order amount percentiles for each category."""
    quantiles = F.percentile_approx(
        "total_amount", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return (
        sales.groupBy("category")
        .agg(
            F.count("*").alias("total_orders"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("values"),
        )
        .select(
            "category",
            "total_orders",
            F.explode("values").alias("percent", "order_value"),
        )
        .select("category", "percent", "total_orders", "order_value")
    )
