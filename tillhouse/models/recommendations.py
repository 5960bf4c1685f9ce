"""Recommend products that a customer has not purchased yet.

A product's score is the customer's category affinity times the product's recent popularity within that category.
Affinity is the number of products purchased in the category, smoothed by a prior of a few pseudo-purchases that
follow the global distribution, so a new customer gets the overall best sellers.

Customers are never scored against the full catalog. Products are ranked by popularity within segments (the
``shelf`` column): one per category and one overall. If a customer purchased ``n`` products in a segment, its top
``count`` unpurchased products are among the first ``n + count``, so these candidates contain the exact top results.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import splittable_join
from tillhouse.operators.rows import repartition_by_keys, top_per_key, union_all
from tillhouse.operators.windows import with_running_totals
from tillhouse.session import materialize

_HALF_LIFE_DAYS = 120
_PRIOR_PURCHASES = 5
_RANKS_PER_ROW = 1000
_OVERALL_SEGMENT = "all"


def recommend_products(sales: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Return the top ``count`` unpurchased products, by ``list_rank``, per customer who ordered before ``cutoff``."""
    age_days = F.date_diff(F.lit(cutoff), F.max("order_date"))
    # Integer-valued weights sum exactly in any order, which keeps tie-breaking between products deterministic.
    weight = 1 + F.floor(1e6 * F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    purchases = materialize(
        sales.filter(F.col("order_date") < cutoff)
        .groupBy("customer_id", "product_id", "category")
        .agg(weight.cast("double").alias("weight"))
    )
    products = purchases.groupBy("product_id", "category").agg(
        F.sum("weight").alias("popularity")
    )
    rankings, _ = with_running_totals(
        _explode_segments(products),
        ["shelf", F.desc("popularity"), "product_id"],
        {"place": F.lit(1)},
    )
    candidates = splittable_join(
        _generate_candidates(purchases, rankings, count), rankings, "place", "inner"
    ).select(
        "customer_id",
        "product_id",
        (F.col("appeal") * F.col("popularity")).alias("score"),
    )
    unpurchased = (
        union_all([candidates, purchases.select("customer_id", "product_id")])
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_bought"),
        )
        .filter(~F.col("is_bought"))
    )
    top_products = top_per_key(
        unpurchased,
        ["customer_id"],
        [F.desc("score"), "product_id"],
        count,
        "list_rank",
    )
    return top_products.select("customer_id", "list_rank", "product_id")


def _explode_segments(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "shelf",
        F.explode(
            F.array(F.lit(_OVERALL_SEGMENT), F.concat(F.lit("category="), "category"))
        ),
    )


def _generate_candidates(
    purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return candidate ranks in each segment a customer purchased from, with the popularity multiplier ``appeal``."""
    segment_stats = rankings.groupBy("shelf").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.sum("popularity").alias("shelf_popularity"),
    )
    affinity = F.when(F.col("shelf") == _OVERALL_SEGMENT, 0).otherwise(
        F.col("owned") / F.col("shelf_popularity")
    )
    prior = _PRIOR_PURCHASES / purchases.agg(F.sum("weight")).scalar()
    purchase_counts = (
        _explode_segments(purchases)
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
    )
    rank_ranges = splittable_join(
        purchase_counts, segment_stats, "shelf", "inner"
    ).withColumns(
        {
            "appeal": affinity + prior,
            "last": F.least("last", F.col("first") + F.col("owned") + count - 1),
        }
    )
    # A shared account may have purchased most of a segment, so chunk its rank range to spread it across tasks.
    chunks = rank_ranges.withColumn(
        "first", F.explode(F.sequence("first", "last", F.lit(_RANKS_PER_ROW)))
    )
    chunk_ranks = F.sequence(
        "first", F.least("last", F.col("first") + _RANKS_PER_ROW - 1)
    )
    return repartition_by_keys(chunks, "customer_id", "first").select(
        "customer_id", "appeal", F.explode(chunk_ranks).alias("place")
    )
