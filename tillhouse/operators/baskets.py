"""Exact frequent pair mining that scales to baskets containing much of the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup, splittable_join
from tillhouse.operators.rows import repartition_by_keys, top_per_key
from tillhouse.session import materialize


def find_frequent_pairs(
    contents: DataFrame, min_support: int, block_size: int = 256
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` found in at least ``min_support`` baskets, with the count in ``shared``.

    ``contents`` must have distinct (``basket``, ``item``) rows and is read twice. Items in fewer than
    ``min_support`` baskets cannot be part of a frequent pair and are pruned before pairs are generated.

    Large baskets (more than ``block_size`` items) are not expanded into all of their pairs. Using prefix
    filtering from set similarity joins, each item can defer its ``min_support - 1`` largest baskets:
    neither item of a frequent pair defers the smallest basket they share, so the pair is still generated
    as a candidate. Deferred baskets are then checked for candidate pairs only.
    """
    frequent_items = (
        contents.groupBy("item").count().filter(F.col("count") >= min_support)
    )
    contents = materialize(splittable_join(contents, frequent_items, "item", "semi"))
    large_baskets = (
        contents.groupBy("basket")
        .agg(F.count("*").alias("width"))
        .filter(F.col("width") > block_size)
    )
    large_contents = materialize(
        splittable_join(contents, large_baskets, "basket", "inner")
    )
    small_contents = splittable_join(
        contents, large_contents.select("basket").distinct(), "basket", "anti"
    )
    deferred = top_per_key(
        large_contents, ["item"], [F.desc("width"), "basket"], min_support - 1, "place"
    )
    prefix_contents = large_contents.join(
        deferred, ["basket", "item"], "anti"
    ).unionByName(small_contents.withColumn("width", F.lit(block_size)))
    return _add_deferred_counts(
        _count_pairs(prefix_contents, block_size), deferred, large_contents, min_support
    )


def _count_pairs(contents: DataFrame, block_size: int) -> DataFrame:
    """Count item pairs by pairing hash blocks, which spreads each basket's pairs across rows and tasks."""
    block_count = F.ceil(F.col("width") / block_size)
    blocks = contents.groupBy(
        "basket",
        block_count.alias("blocks"),
        F.pmod(F.xxhash64("item"), block_count).alias("block"),
    ).agg(F.collect_list("item").alias("items"))
    block_pair_keys = ["basket", "lower_block", "upper_block"]
    replicated_blocks = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).withColumns(
        {
            "lower_block": F.least("block", "other"),
            "upper_block": F.greatest("block", "other"),
        }
    )
    block_pairs = (
        repartition_by_keys(replicated_blocks, *block_pair_keys)
        .groupBy(*block_pair_keys)
        .agg(
            F.min_by("items", "block").alias("lower"),
            F.max_by("items", "block").alias("upper"),
            (F.count("*") == 2).alias("two_blocks"),
        )
        # A block that no item hashed to has no row, so drop block pairs with a missing side.
        .filter(F.col("two_blocks") | (F.col("lower_block") == F.col("upper_block")))
    )
    return (
        block_pairs.select("two_blocks", "upper", F.explode("lower").alias("one"))
        .select("two_blocks", "one", F.explode("upper").alias("another"))
        .filter(F.col("two_blocks") | (F.col("one") < F.col("another")))
        .groupBy(
            F.least("one", "another").alias("item_a"),
            F.greatest("one", "another").alias("item_b"),
        )
        .agg(F.count("*").alias("shared"))
    )


def _add_deferred_counts(
    pairs: DataFrame, deferred: DataFrame, large_contents: DataFrame, min_support: int
) -> DataFrame:
    """Add deferred baskets containing both items to each pair's count, then filter by ``min_support``."""
    deferred_by_item = deferred.groupBy("item").agg(F.collect_list("basket"))
    for side in "ab":
        pairs = lookup(
            pairs,
            deferred_by_item.toDF(f"item_{side}", f"aside_{side}"),
            f"item_{side}",
        )
    uncounted_baskets = F.array_union(
        *[F.coalesce(f"aside_{side}", F.array()) for side in "ab"]
    )
    candidates = pairs.filter(
        F.col("shared") + F.size(uncounted_baskets) >= min_support
    ).select(
        "item_a", "item_b", "shared", F.explode_outer(uncounted_baskets).alias("basket")
    )
    for side in "ab":
        membership = large_contents.select(
            "basket",
            F.col("item").alias(f"item_{side}"),
            F.lit(True).alias(f"holds_{side}"),
        )
        candidates = lookup(candidates, membership, ["basket", f"item_{side}"])
    return (
        candidates.groupBy("item_a", "item_b")
        .agg(
            (F.max("shared") + F.count_if(F.col("holds_a") & F.col("holds_b"))).alias(
                "shared"
            )
        )
        .filter(F.col("shared") >= min_support)
    )
