"""Tests for the file layout of ingested raw data."""

from pyspark.sql import functions as F

from tillhouse.session import settings
from tillhouse.sources.logs import Log


def test_single_task_output_is_read_as_multiple_partitions(spark, tmp_path):
    log = Log(spark, str(tmp_path / "raw"), "order_id string", "parquet")
    log.append(
        "1",
        spark.range(0, 500_000, 1, 1).select(
            F.sha2(F.col("id").cast("string"), 256).alias("order_id")
        ),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        partition_sizes = [
            size
            for _, size in log.read().groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 500_000 and max(partition_sizes) < 300_000
