"""Customer analytics. Each order is counted once, including those of customers missing from the customer feed."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import rounded_sum
from tillhouse.operators import scd2
from tillhouse.operators.windows import with_running_totals
from tillhouse.session import materialize

RFM_MEASURES = ("recency_days", "frequency", "monetary")
RFM_GRADES = 5


def rfm_measures(sales: DataFrame, today: date) -> DataFrame:
    """Compute each customer's days since last order, order count and total spend from sales before ``today``."""
    return (
        sales.filter(F.col("order_date") < today)
        .groupBy("customer_id")
        .agg(
            F.date_diff(F.lit(today), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            rounded_sum("total_amount").alias("monetary"),
        )
    )


def rfm_scores(measures: DataFrame) -> DataFrame:
    """Score each measure from 1 to 5 by the fraction of customers ranked strictly lower; ties get the same score.

    To avoid a global sort of customers, exact quintile thresholds are derived from cumulative counts over the
    distinct values. These thresholds (at most 15) are collected and applied without shuffling the customer rows.
    """
    ranking_exprs = {
        "recency_score": -F.col("recency_days").cast("double"),
        "frequency_score": F.col("frequency").cast("double"),
        "monetary_score": F.col("monetary"),
    }
    measures = materialize(measures)
    unpivoted = measures.select(
        F.posexplode(F.array(*ranking_exprs.values())).alias("measure", "merit")
    )
    cumulative_counts, totals = with_running_totals(
        unpivoted.groupBy("measure", "merit").count(),
        ["measure", "merit"],
        {"so_far": F.col("count")},
    )
    customer_count = F.lit(totals["so_far"] // len(ranking_exprs)).cast("long")
    lower_ranked_count = (
        F.col("so_far") - F.col("count") - F.col("measure") * customer_count
    )
    score = 1 + F.floor(F.try_divide(RFM_GRADES * lower_ranked_count, customer_count))
    thresholds = (
        cumulative_counts.groupBy("measure", score.alias("grade"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    scores = {}
    for index, (name, expr) in enumerate(ranking_exprs.items()):
        candidate_scores = [
            F.when(expr >= row.merit, row.grade)
            for row in thresholds
            if row.measure == index
        ]
        scores[name] = F.array_max(F.array(F.lit(1), *candidate_scores))
    return measures.withColumns(scores)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month.

    Each customer's orders are partially aggregated into a set of months before the shuffle. The set's size is
    bounded by the number of calendar months.
    """
    active_months = (
        orders.filter(F.isnotnull("order_date"))
        .groupBy("customer_id")
        .agg(F.collect_set(F.trunc("order_date", "month")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "months_since", month_index("month") - month_index("cohort_month")
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_customers"))
        .withColumns(
            {
                "cohort_size": cohort_size,
                "retention": F.col("active_customers") / cohort_size,
            }
        )
    )


def state_moves(valid_customers: DataFrame) -> DataFrame:
    """Count customer moves between states per year, using the full history of the customer feed.

    Only the last state of each day is used, so an error corrected on the same day is not counted as a move.
    """
    state_history = scd2.replay(
        valid_customers, scd2.CUSTOMER_STATE_DIMENSION, daily=True
    )
    previous_state = F.lag("state").over(
        Window.partitionBy("customer_id").orderBy(scd2.START_COLUMN)
    )
    moves = state_history.select(
        F.year(scd2.START_COLUMN), previous_state, "state"
    ).toDF("year", "from_state", "to_state")
    interstate_moves = moves.filter(F.col("from_state") != F.col("to_state"))
    return interstate_moves.groupBy(*moves.columns).agg(F.count("*").alias("moves"))
