"""Stock reports. ``positions`` holds one stock count per product and warehouse, from ``facts.get_stock_positions``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_sequence
from tillhouse.functions.money import money_sum
from tillhouse.operators.facts import POSITION_KEYS, stock_count_sort_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import first_per_key


def days_of_cover(
    products: DataFrame,
    positions: DataFrame,
    orders: DataFrame,
    as_of: date,
    lookback_days: int = 90,
) -> DataFrame:
    """Estimate each product's days of stock cover from its sales rate in the ``lookback_days`` before ``as_of``."""
    recent_orders = orders.filter(
        (F.col("order_date") >= as_of - timedelta(lookback_days))
        & (F.col("order_date") < as_of)
    )
    stock = positions.groupBy("product_id").agg(
        F.sum("stock_quantity").alias("stock_units")
    )
    units_sold = recent_orders.groupBy("product_id").agg(
        F.sum("quantity").alias("sold_units")
    )
    return (
        products.join(stock, "product_id", "left")
        .join(units_sold, "product_id", "left")
        .fillna(0, ["stock_units", "sold_units"])
        .select(
            "product_id",
            "stock_units",
            "sold_units",
            F.try_divide(lookback_days * F.col("stock_units"), "sold_units").alias(
                "days_of_cover"
            ),
            (F.col("stock_units") * F.col("price")).alias("stock_value"),
        )
    )


def month_end_stock(
    stock_counts: DataFrame, products: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute each warehouse's month-end stock and its value at current prices for every month in the range.

    ``stock_counts`` holds valid inventory rows, each effective through the month before the next count. Counts
    with the same validity interval are pre-aggregated, so only their totals are exploded into monthly rows.
    """
    start_month, end_month = (
        F.lit(month.replace(day=1)) for month in (first_month, last_month)
    )
    count_month = F.trunc("last_updated", "month")
    dated_counts = stock_counts.filter(count_month <= end_month).withColumn(
        "since", F.greatest(count_month, start_month)
    )
    closing_counts = first_per_key(
        dated_counts, [*POSITION_KEYS, "since"], [stock_count_sort_key()]
    )
    next_count_month = F.lead("since").over(
        Window.partitionBy(*POSITION_KEYS).orderBy("since")
    )
    effective_counts = closing_counts.withColumn(
        "until", F.coalesce(F.add_months(next_count_month, -1), end_month)
    )
    interval_totals = (
        lookup(effective_counts, products.select("product_id", "price"), "product_id")
        .groupBy("warehouse_id", "since", "until")
        .agg(
            F.count("*").alias("positions"),
            F.count_if(F.col("stock_quantity") < F.col("reorder_level")).alias(
                "low_positions"
            ),
            F.sum("stock_quantity").alias("stock_units"),
            money_sum(F.col("stock_quantity") * F.col("price")).alias("stock_value"),
        )
    )
    return (
        interval_totals.withColumn("month", F.explode(month_sequence("since", "until")))
        .groupBy(F.last_day("month").alias("month_end"), "warehouse_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("positions", "low_positions", "stock_units")
            ],
            money_sum("stock_value").alias("stock_value"),
        )
    )


def transfer_plan(positions: DataFrame) -> DataFrame:
    """Plan warehouse transfers that fill each product's largest shortfalls from its largest surpluses first.

    The running totals of a product's shortfalls and surpluses define two sets of intervals. Each segment
    between adjacent endpoints that falls within both a shortfall and a surplus is one transfer. This sweep-line
    approach needs one row per product and warehouse, and avoids joining sources to destinations.
    """
    # In descending endpoint order, the last surplus and shortfall seen give the segment's source and destination.
    sweep_window = Window.partitionBy("product_id").orderBy(F.desc("end"))
    source, destination = (
        F.when(condition, F.col("warehouse_id"))
        for condition in (F.col("gives"), ~F.col("gives"))
    )
    segments = _cumulative_shortfalls_and_surpluses(positions).select(
        "product_id",
        F.last(source, ignorenulls=True).over(sweep_window).alias("from_warehouse"),
        F.last(destination, ignorenulls=True).over(sweep_window).alias("to_warehouse"),
        (F.col("end") - F.lead("end", default=0).over(sweep_window)).alias("units"),
    )
    return segments.dropna().filter(F.col("units") > 0)


def replenishment_plan(positions: DataFrame) -> DataFrame:
    """Split each low-stock position's shortfall into units covered by ``transfer_plan`` and units to purchase."""
    shortfall = F.col("size")
    prior_shortfall = F.col("end") - F.col("size")
    total_surplus = F.sum(F.when(F.col("gives"), F.col("size")).otherwise(0)).over(
        Window.partitionBy("product_id")
    )
    transfer_units = F.least(
        shortfall, F.greatest(F.col("all_spares") - prior_shortfall, F.lit(0))
    )
    return (
        _cumulative_shortfalls_and_surpluses(positions)
        .withColumn("all_spares", total_surplus)
        .filter(~F.col("gives"))
        .select(
            *POSITION_KEYS,
            shortfall.alias("shortfall"),
            transfer_units.alias("transfer_units"),
            (shortfall - transfer_units).alias("purchase_units"),
        )
    )


def _cumulative_shortfalls_and_surpluses(positions: DataFrame) -> DataFrame:
    """Compute separate running totals (``end``) of each product's shortfalls and surpluses, by descending ``size``.

    ``gives`` flags a surplus. A product has one position per warehouse, regardless of how many counts were ingested.
    """
    balance = F.col("stock_quantity") - F.col("reorder_level")
    imbalances = positions.filter(balance != 0).withColumns(
        {"gives": balance > 0, "size": F.abs(balance)}
    )
    priority_window = Window.partitionBy("product_id", "gives").orderBy(
        F.desc("size"), "warehouse_id"
    )
    return imbalances.repartition("product_id").withColumn(
        "end", F.sum("size").over(priority_window)
    )
