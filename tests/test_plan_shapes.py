"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import final_plan
from tillhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.operators import queries as operators
from tillhouse.operators.joins import lookup, salted_left_join
from tillhouse.operators.rows import first_per_key
from tillhouse.plans.queries import fact_orders
from tillhouse.quality import queries as quality
from tillhouse.reports import kpis, sales
from tillhouse.reports import queries as reports
from tillhouse.session import settings
from tillhouse.sources.inputs import read_clean

# Simulate large inputs: disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which one hot key accounts for a third of the rows."""
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 90_000, 1, 12).withColumn(
            "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        )


def test_lookup_uses_skew_join_between_deduplication_and_aggregation_on_join_key(
    skewed,
):
    dim_df = first_per_key(skewed, ["key"], ["id"]).withColumnRenamed("id", "first_id")

    def get_plan(join_fn) -> str:
        return final_plan(
            join_fn(skewed, dim_df, "key")
            .groupBy("key")
            .agg(F.sum("id"), F.sum("first_id"))
        )

    assert "skew=true" in get_plan(lookup)
    assert "skew=true" not in get_plan(
        lambda left, right, on: left.join(right, on, "left")
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    parent_df = skewed.select("key").distinct()
    joined_df = salted_left_join(
        parent_df, skewed, "key", "id", hot_keys=parent_df.filter("key = 0")
    )
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 90_000 / 20
    )


def test_clean_orders_partially_deduplicates_before_single_shuffle(spark, medium_data):
    post_shuffle, pre_shuffle = final_plan(
        operators.clean_orders(spark, medium_data)
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit.*Final", post_shuffle)
    assert re.search(r"WindowGroupLimit.*Partial", pre_shuffle)
    assert "IsNotNull(order_id)" in pre_shuffle
    assert "source_file" not in pre_shuffle


def test_orders_join_payments_without_extra_shuffle(spark, medium_data):
    with settings(spark, LARGE_SCALE_CONF):
        plan = final_plan(reports.total_orders(spark, medium_data))
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)#", plan)) == [
        "order_id",
        "order_id",
        "payment_id",
    ]


def test_only_duplicate_keys_are_shuffled_with_their_values(spark, medium_data):
    with settings(spark, LARGE_SCALE_CONF):
        plan = final_plan(quality.duplicate_keys(spark, medium_data))
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_revenue_rollup_does_not_shuffle_exploded_rows_by_customer(spark, medium_data):
    input_dfs = [
        read_clean(spark, medium_data, feed) for feed in (ORDERS, PRODUCTS, CUSTOMERS)
    ]
    with settings(spark, LARGE_SCALE_CONF):
        post_explode, _ = final_plan(sales.revenue_rollup(*input_dfs)).split(
            "Generate inline"
        )
    assert "hashpartitioning(customer_id" not in post_explode


def test_report_prunes_fact_partitions_and_columns(spark, medium_data):
    plan = final_plan(
        kpis.total_revenue(fact_orders(spark, medium_data).filter("year = 2024"))
    )
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ = 2024", plan)
    assert "ReadSchema: struct<total_amount:double>" in plan


@pytest.mark.parametrize(
    "query",
    [
        operators.scd2_as_of,
        operators.scd2_merge_actions,
        quality.csv_file_check,
        quality.load_volume_anomalies,
        quality.revenue_restatement,
        reports.month_end_stock,
        reports.revenue_by_city,
        reports.stock_transfer_plan,
        reports.top_products_by_state,
    ],
)
def test_plan_has_no_cross_join_single_partition_broadcast_or_python_udf(
    spark, awkward_data, query
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = final_plan(query(spark, awkward_data))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Broadcast|Python", plan)


@pytest.mark.parametrize("query", [quality.orphan_keys, quality.misspelled_keys])
def test_orders_are_deduplicated_once_for_both_foreign_keys(spark, medium_data, query):
    plan = final_plan(query(spark, medium_data))
    assert len(re.findall(r"windowspecdefinition\(order_id#", plan)) == 1
