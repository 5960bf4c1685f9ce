"""Window calculations over partitions that are too large for a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.session import materialize


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    period: Column,
    order_by: Sequence[str],
    value_column: str,
    lookback: int,
) -> DataFrame:
    """Add ``preceding``: an array of the non-null ``value_column`` values in the key's previous ``lookback`` rows.

    Each key's rows are partitioned by ``period``, which must be non-decreasing in ``order_by`` order. Most
    rows only look back within their own period. Only the first and last ``lookback`` rows of each period
    enter a second, per-key window, which completes the arrays at the start of each period.
    """

    def collect_preceding(window: WindowSpec) -> Column:
        return F.collect_list(value_column).over(window.rowsBetween(-lookback, -1))

    period_window = Window.partitionBy(*keys, period).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    flagged = df.withColumns(
        {
            "preceding": collect_preceding(period_window),
            "_near_start": F.row_number().over(period_window) <= lookback,
            "_near_end": F.lead(value_column, lookback).over(period_window).isNull(),
        }
    )
    near_start = F.col("_near_start")
    boundary_rows = flagged.filter(near_start | F.col("_near_end")).withColumn(
        "preceding", collect_preceding(key_window)
    )
    return (
        flagged.filter(~near_start)
        .unionByName(boundary_rows.filter(near_start))
        .drop("_near_start", "_near_end")
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, float]]:
    """Add global running totals of non-null measures, and return the result along with the grand totals.

    The data is range-partitioned by ``order_by``. Running totals are computed per partition, then offset by
    the totals of all earlier partitions. Only one row per shuffle partition is collected and broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sum_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
    partition_totals = sorted(partitioned.groupBy("_range").agg(*sum_exprs).collect())
    prefix_sums = {
        name: list(accumulate((row[name] for row in partition_totals), initial=0))
        for name in measures
    }
    offsets = pa.table(
        {"_range": pa.array([row["_range"] for row in partition_totals], pa.int32())}
        | {name: pa.array(totals)[:-1] for name, totals in prefix_sums.items()}
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = partitioned.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    ).withColumns(
        {
            name: F.col(name) + F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )
    return result.drop("_range"), {
        name: totals[-1] for name, totals in prefix_sums.items()
    }
