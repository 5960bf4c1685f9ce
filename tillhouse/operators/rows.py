"""Helpers for ranking, deduplicating, repartitioning and unioning rows."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key in the given sort order, numbered from 1 in ``rank_column``.

    Spark plans a limit on ``row_number`` as a ``WindowGroupLimit`` on both sides of the shuffle, so a hot
    key sends at most ``limit`` rows from each map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given sort order."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across all shuffle partitions, so Spark doesn't coalesce a small input before it is exploded."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_time_range(
    df: DataFrame, column: str
) -> tuple[datetime | None, datetime | None]:
    """Return a column's earliest and latest timestamps in UTC, or ``(None, None)`` if the DataFrame is empty."""
    bounds = df.agg(F.min(F.unix_micros(column)), F.max(F.unix_micros(column))).first()
    earliest, latest = (
        None if micros is None else EPOCH + timedelta(microseconds=micros)
        for micros in bounds
    )
    return earliest, latest
