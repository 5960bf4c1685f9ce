"""Profile the raw feeds and the effects of cleaning. ``raw_dfs`` maps feed names to their raw DataFrames."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.dates import utc_date
from tillhouse.functions.parsing import PARSERS
from tillhouse.operators.cleaning import (
    any_null,
    is_valid,
    parse_columns,
    get_valid_rows,
)
from tillhouse.operators.joins import hash_table_bytes, size_aware_join
from tillhouse.operators.rows import union_all
from tillhouse.session import materialize

# Merge the scan tasks' sketches in two stages so that no single task receives all of them.
_SKETCH_MERGE_BUCKETS = 512


def profile_feeds(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, blank, padded and distinct counts and the maximum length for each feed and column.

    Values are pre-aggregated so each distinct value is evaluated once. Columns of empty feeds are still listed.
    """

    def unpivot_feed(feed: Feed) -> DataFrame:
        df = raw_dfs[feed.name]
        values = df.unpivot([], list(feed.columns), "column_name", "value").withColumn(
            "copies", F.lit(1)
        )
        column_names = df.sparkSession.tvf.explode(F.lit(list(feed.columns))).toDF(
            "column_name"
        )
        return union_all(
            [values, column_names.withColumn("copies", F.lit(0))]
        ).withColumn("feed", F.lit(feed.name))

    value, trimmed = F.col("value"), F.trim("value")
    conditions = {
        "row_count": F.lit(True),
        "null_count": value.isNull(),
        "blank_count": trimmed == "",
        "padded_count": (trimmed != "") & (trimmed != value),
    }
    return (
        union_all(map(unpivot_feed, _feeds_in(raw_dfs)))
        .groupBy("feed", "column_name", "value")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("feed", "column_name")
        .agg(
            *[
                F.sum(F.when(cond, F.col("copies")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ],
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def profile_conversions(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct raw value in the numeric and date columns, with its parsed value and row count."""
    feeds = [feed for feed in _feeds_in(raw_dfs) if feed.types]
    value_counts = (
        union_all(
            raw_dfs[feed.name].unpivot([], list(feed.types), "column_name", "raw_value")
            for feed in feeds
        )
        .dropna()
        .groupBy("column_name", "raw_value")
        .count()
    )
    parse_exprs = [
        (
            dtype,
            F.when(F.col("column_name") == name, PARSERS[dtype](F.col("raw_value"))),
        )
        for feed in feeds
        for name, dtype in feed.types.items()
    ]
    numeric_exprs = [expr for dtype, expr in parse_exprs if dtype != "date"]
    date_exprs = [expr for dtype, expr in parse_exprs if dtype == "date"]
    return value_counts.select(
        "column_name",
        "raw_value",
        F.coalesce(*numeric_exprs, F.lit(None)).cast("double").alias("number_value"),
        F.coalesce(*date_exprs, F.lit(None)).cast("date").alias("date_value"),
        F.col("count").alias("row_count"),
    )


def find_duplicate_keys(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Find business keys with multiple raw rows and count their distinct value combinations (variants).

    ``latest_variants`` > 1 means arrival time alone can't determine which row deduplication should keep.
    Most keys are unique, so keys are counted first without the other columns and only duplicates are analyzed.
    """

    def select_variants(feed: Feed) -> DataFrame:
        return raw_dfs[feed.name].select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.key).alias("business_key"),
            F.array(*feed.columns[1:]).alias("variant"),
            "arrived_at",
        )

    df = union_all(map(select_variants, _feeds_in(raw_dfs))).filter(
        F.isnotnull("business_key")
    )
    keys = ["feed", "business_key"]
    duplicate_keys = materialize(
        df.groupBy(keys).count().filter("count > 1").select(keys)
    )
    return (
        size_aware_join(
            df,
            duplicate_keys,
            keys,
            "semi",
            duplicate_keys.agg(hash_table_bytes(*keys)).first()[0],
        )
        .groupBy("feed", "business_key", "variant")
        .agg(F.count("*").alias("rows"), F.max("arrived_at").alias("arrived_at"))
        .groupBy("feed", "business_key", "arrived_at")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("variants"))
        .groupBy("feed", "business_key")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("variants").alias("variant_count"),
            F.max_by("variants", "arrived_at").alias("latest_variants"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter(F.col("row_count") > 1)
    )


def summarize_row_disposition(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by feed, arrival date and disposition: either loaded or the reason they were dropped.

    Deduplication keeps each key's latest valid arrival, so no ranking is needed: all valid rows are first
    counted as superseded, then one per key is reclassified as loaded.
    """

    def classify_rows(feed: Feed) -> DataFrame:
        df = raw_dfs[feed.name]
        disposition = (
            F.when(F.col("lacks_field"), "missing_field")
            .when(any_null(feed.essential), "unparsable")
            .when(~is_valid(feed), "out_of_range")
            .otherwise("superseded")
        )
        classified_df = parse_columns(
            df.withColumn("lacks_field", any_null(feed.essential)), feed
        ).select("arrived_at", disposition.alias("disposition"), F.lit(1).alias("rows"))
        count_deltas = F.create_map(
            F.lit("superseded"), F.lit(-1), F.lit("loaded"), F.lit(1)
        )
        adjustments_df = (
            get_valid_rows(df, feed)
            .groupBy(feed.key)
            .agg(F.max("arrived_at").alias("arrived_at"))
            .select("arrived_at", F.explode(count_deltas).alias("disposition", "rows"))
        )
        return classified_df.unionByName(adjustments_df).withColumn(
            "feed", F.lit(feed.name)
        )

    return (
        union_all(map(classify_rows, _feeds_in(raw_dfs)))
        .groupBy("feed", utc_date("arrived_at").alias("arrival_date"), "disposition")
        .agg(F.sum("rows").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )


def find_frequent_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find values making up roughly ``min_share`` or more of a string column's non-null rows, with estimated counts.

    All rows are counted in a single pass into frequent-items sketches, and only the sketches are shuffled.
    A sketch tracking ``n`` values has an error of at most ``2.7 / n`` of the row count. That error is kept below
    10% of ``min_share`` and the threshold is 90% of ``min_share``, so there are no false negatives.
    """
    threshold = 0.9 * min_share
    sketch_size = math.ceil(30 / min_share)
    return (
        df.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy("column_name", "merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {sketch_size})").alias("sketch"),
            F.count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .select(
            "column_name",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {sketch_size})")),
            "total_rows",
        )
        .toDF("column_name", "key_value", "approx_rows", "total_rows")
        .filter(F.col("approx_rows") >= threshold * F.col("total_rows"))
    )


def _feeds_in(raw_dfs: Mapping[str, DataFrame]) -> list[Feed]:
    return [feed for feed in FEEDS if feed.name in raw_dfs]
