"""Sales reports. Each order is counted once, regardless of how many payments it has.

``sales`` holds cleaned orders for known products with their amounts, from ``facts.with_product(how="inner")``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_sequence
from tillhouse.functions.money import money_sum, rounded_sum
from tillhouse.operators import facts
from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.joins import lookup, splittable_join
from tillhouse.operators.rows import top_per_key
from tillhouse.operators.windows import with_running_totals
from tillhouse.session import materialize


def revenue_rollup(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate orders, distinct customers, units and revenue, with all subtotals by period, category and state.

    ``period_level``, ``all_categories`` and ``all_states`` distinguish subtotal nulls from nulls in the data.
    Each customer has one state, so distinct counts are additive across states: only the six grouping sets of period
    and category need a per-customer aggregation, and the subtotals over states are derived from their results.
    Orders are pre-aggregated by customer, month and category, which limits skew from the guest account to one row
    per month and category. Grouping sets are expanded within a customer's partition, so those rows are never shuffled.
    """
    subtotal_cols = ["period_level", "all_categories"]
    group_cols = [*facts.PERIOD_COLUMNS, "category"]
    count_cols = ["total_orders", "total_customers", "units"]
    agg_exprs = [
        *(F.sum(name).alias(name) for name in count_cols),
        money_sum("revenue").alias("revenue"),
    ]
    pre_aggregated = (
        facts.with_period(facts.with_product(orders, products))
        .groupBy("customer_id", *group_cols)
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            money_sum("total_amount").alias("revenue"),
        )
        .repartition("customer_id")
        .join(customers.select("customer_id", "state"), "customer_id", "left")
    )
    grouping_sets = [
        F.struct(
            F.lit(level).alias("period_level"),
            F.lit(not category_cols).alias("all_categories"),
            *[
                F.when(
                    F.lit(name in (*period_cols, *category_cols)), F.col(name)
                ).alias(name)
                for name in group_cols
            ],
        )
        for level, period_cols in {
            "month": facts.PERIOD_COLUMNS,
            "year": ["year"],
            "all": [],
        }.items()
        for category_cols in (["category"], [])
    ]
    per_customer = (
        pre_aggregated.select(
            "customer_id",
            "state",
            "orders",
            "units",
            "revenue",
            F.inline(F.array(*grouping_sets)),
        )
        .groupBy("customer_id", "state", *subtotal_cols, *group_cols)
        .agg(
            F.sum("orders").alias("total_orders"),
            F.lit(1).alias("total_customers"),
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
        )
    )
    per_state = per_customer.groupBy(*subtotal_cols, *group_cols, "state").agg(
        *agg_exprs
    )
    return (
        per_state.groupingSets(
            [[*subtotal_cols, *group_cols, "state"], [*subtotal_cols, *group_cols]],
            *subtotal_cols,
            *group_cols,
            "state",
        )
        .agg((F.grouping("state") == 1).alias("all_states"), *agg_exprs)
        .select(
            *subtotal_cols, "all_states", *group_cols, "state", *count_cols, "revenue"
        )
    )


def category_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with month-over-month and year-over-year ratios.

    Missing months between a category's first and last order are filled with zero revenue.
    """
    category_window = Window.partitionBy("category").orderBy("month_start")
    monthly = (
        sales.filter(F.isnotnull("order_date"))
        .groupBy("category", F.trunc("order_date", "month").alias("month_start"))
        .agg(money_sum("total_amount").alias("revenue"))
        .withColumn(
            "until",
            F.coalesce(
                F.add_months(F.lead("month_start").over(category_window), -1),
                "month_start",
            ),
        )
    )
    gap_filled = monthly.select(
        "category",
        F.posexplode(month_sequence("month_start", "until")).alias(
            "gap", "month_start"
        ),
        "revenue",
    ).withColumn("revenue", F.when(F.col("gap") == 0, F.col("revenue")).otherwise(0.0))
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        "month_start"
    )
    return gap_filled.drop("gap").withColumns(
        {
            "year_to_date": money_sum("revenue", over=ytd_window),
            "month_ratio": F.try_divide(
                "revenue", F.lag("revenue", 1).over(category_window)
            ),
            "year_ratio": F.try_divide(
                "revenue", F.lag("revenue", 12).over(category_window)
            ),
        }
    )


def top_products_by_state(
    sales: DataFrame, customers: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each state and year."""
    customer_states = customers.select("customer_id", "state").dropna()
    product_sales = (
        splittable_join(
            sales.filter(F.isnotnull("order_date")),
            customer_states,
            "customer_id",
            "inner",
        )
        .groupBy(
            "state", F.year("order_date").alias("year"), "product_id", "product_name"
        )
        .agg(
            F.sum("quantity").alias("units"),
            rounded_sum("total_amount").alias("revenue"),
        )
    )
    top_products = top_per_key(
        product_sales,
        ["state", "year"],
        [F.desc("revenue"), "product_id"],
        top_n,
        "sales_rank",
    )
    return top_products.select(
        "state", "year", "sales_rank", "product_id", "product_name", "units", "revenue"
    )


def abc_classes(
    orders: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by the cumulative share of higher-ranked products.

    Shares are compared in whole cents, so a product exactly on a threshold is classified deterministically.
    """
    units_sold = orders.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    product_revenue = (
        products.join(units_sold, "product_id", "left")
        .groupBy("product_id")
        .agg(rounded_sum(F.col("units") * F.col("price")).alias("revenue"))
        .fillna({"revenue": 0.0})
    )
    cents = F.rint(F.col("revenue") * 100)
    ranked, totals = with_running_totals(
        product_revenue,
        [F.desc("revenue"), "product_id"],
        {"sales_rank": F.lit(1), "cents_so_far": cents},
    )
    total = float(totals["cents_so_far"])
    scaled_prior = 100 * (F.col("cents_so_far") - cents)
    return ranked.select(
        "product_id",
        "revenue",
        "sales_rank",
        F.try_divide("cents_so_far", F.lit(total)).alias("cumulative_share"),
        F.when(scaled_prior < a_percent * total, "A")
        .when(scaled_prior < b_percent * total, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def product_affinity(orders: DataFrame, min_customers: int = 5) -> DataFrame:
    """Return product pairs bought by at least ``min_customers`` customers, with their lift.

    A lift above 1 means the two products share more customers than expected by chance.
    """
    purchases = materialize(
        orders.select("customer_id", "product_id").distinct().toDF("basket", "item")
    )
    pairs = find_frequent_pairs(purchases, min_customers).toDF(
        "product_a", "product_b", "shared_customers"
    )
    customer_counts = purchases.groupBy("item").count()
    for side in "ab":
        pairs = lookup(
            pairs,
            customer_counts.toDF(f"product_{side}", f"customers_{side}"),
            f"product_{side}",
        )
    total_customers = purchases.agg(F.count_distinct("basket").cast("double")).scalar()
    lift = (
        F.col("shared_customers")
        * total_customers
        / (F.col("customers_a").cast("double") * F.col("customers_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        "shared_customers",
        "customers_a",
        "customers_b",
        lift.alias("lift"),
    )
