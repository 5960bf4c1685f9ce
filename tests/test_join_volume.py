"""Tests for the shuffle overhead of lookup joins that support skew splitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.session import settings


def shuffled_bytes(df: DataFrame) -> int:
    def sum_shuffle_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_bytes(execution.executedPlan())


def test_lookup_shuffle_overhead_is_under_ten_percent(spark):
    fact_df = spark.range(0, 50_000, 1, 2).withColumn(
        "key", F.format_string("C%09d", F.col("id") * 7919 % 5000)
    )
    dim_df = spark.range(0, 5000, 1, 2).select(
        F.format_string("C%09d", "id").alias("key"), F.col("id").alias("age")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        baseline_bytes = shuffled_bytes(fact_df.join(dim_df, "key", "left"))
        assert 0 < shuffled_bytes(lookup(fact_df, dim_df, "key")) < 1.1 * baseline_bytes
