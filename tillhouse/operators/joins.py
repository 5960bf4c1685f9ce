"""Skew-resistant joins that spread hot keys, such as the guest account or a best seller, across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize

MAX_BROADCAST_BYTES = 128 * 2**20

_HOT_KEY_ROWS = 200_000
_SAMPLED_ROWS_PER_HOT_KEY = 200
_REFERENCE_SAMPLE_FRACTION = 0.05
_SALT_BUCKETS = 1024
_BYTES_PER_HASHED_ROW = 64


def splittable_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed join only if both inputs come directly from a shuffle and nothing downstream relies on
    the join's partitioning. A dimension that was just deduplicated or aggregated on the join key breaks
    the first condition, and a subsequent aggregate on that key breaks the second. Adding a derived join key
    gives the join its own partitioning. The derived key is nearly constant, so it compresses to almost
    nothing in the shuffle. No broadcast is forced, but Spark can still choose one if a side is small.

    Hot keys may be on the left for ``left``, ``semi`` and ``anti``, and on either side for ``inner``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*join_keys) == 0)
        for side in (left, right)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def lookup(rows: DataFrame, dimension: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left join ``rows`` to a dimension. Unmatched rows get nulls in the dimension columns."""
    return splittable_join(rows, dimension, on, "left")


def hash_table_bytes(*string_columns: str) -> Column:
    """Return an aggregate expression that estimates the size in bytes of a broadcast hash table."""
    row_bytes = (
        sum(F.zeroifnull(F.octet_length(name)) for name in string_columns)
        + _BYTES_PER_HASHED_ROW
    )
    return F.zeroifnull(F.sum(row_bytes))


def estimate_table_bytes(rows: DataFrame) -> int:
    """Estimate a table's broadcast size by evaluating ``hash_table_bytes`` over all its string columns."""
    return rows.agg(hash_table_bytes(*_string_columns(rows))).first()[0]


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a table's estimated size is within the broadcast threshold."""
    return estimate_table_bytes(rows) <= MAX_BROADCAST_BYTES


def size_aware_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str, right_bytes: int
) -> DataFrame:
    """Broadcast ``right`` if its ``hash_table_bytes`` estimate is within the threshold; otherwise use a shuffle join.

    Without the hint, Spark starts shuffling ``left`` before it knows how small a filtered ``right`` is.
    """
    if right_bytes <= MAX_BROADCAST_BYTES:
        return left.join(F.broadcast(right), on, how)
    return splittable_join(left, right.distinct() if how == "semi" else right, on, how)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df``, a single-column DataFrame that should be cheap to read twice.

    The min/max key range is pushed down to the scan, enabling data skipping in sorted files.
    """
    (key,) = keys_df.columns
    size_bytes, min_key, max_key = keys_df.agg(
        hash_table_bytes(key), F.min(key), F.max(key)
    ).first()
    if size_bytes > MAX_BROADCAST_BYTES:
        # A single hot key may account for the size, so deduplicate and measure again.
        keys_df = materialize(keys_df.distinct())
        (size_bytes,) = keys_df.agg(hash_table_bytes(key)).first()
    in_range = rows.filter((F.col(key) >= min_key) & (F.col(key) <= max_key))
    return size_aware_join(in_range, keys_df, key, "semi", size_bytes).select(
        *rows.columns
    )


def find_hot_keys(
    rows: DataFrame, key: str, min_rows: int = _HOT_KEY_ROWS
) -> DataFrame | None:
    """Return the values of ``key`` with roughly ``min_rows`` rows or more, or ``None`` if there are none.

    Counts are estimated from a sample of the key column. The result affects only how ``salted_left_join``
    distributes its work, not its output.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts = rows.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    hot_keys = counts.filter(F.col("count") >= min_rows * fraction).select(key)
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def find_hot_dimension_rows(
    dimension: DataFrame, fact_df: DataFrame, key: str
) -> DataFrame | None:
    """Return the dimension rows for the most frequent keys in ``fact_df``, or ``None`` if no row qualifies.

    The rows and a list of their keys together fit within the broadcast threshold. Each key's rows are all included or
    all excluded. Frequencies are estimated from a sample, and the cutoff is chosen from a log-scale histogram.
    """
    sampled_keys = (
        fact_df.select(key).dropna().sample(_REFERENCE_SAMPLE_FRACTION, seed=0)
    )
    # Many keys share the same low count, so add hash-based jitter to spread them across histogram buckets.
    frequency_bucket = F.floor(
        8 * F.log2(F.count("*") + F.pmod(F.xxhash64(key), 8) / 8)
    ).alias("_level")
    bucketed = materialize(
        dimension.join(sampled_keys.groupBy(key).agg(frequency_bucket), key)
    )
    bucket_sizes = bucketed.groupBy("_level").agg(
        hash_table_bytes(*_string_columns(dimension)) + hash_table_bytes(key)
    )
    remaining_bytes = MAX_BROADCAST_BYTES
    min_bucket = None
    for bucket, size_bytes in sorted(bucket_sizes.collect(), reverse=True):
        if size_bytes > remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size_bytes
        min_bucket = bucket
    return (
        None
        if min_bucket is None
        else bucketed.filter(F.col("_level") >= min_bucket).drop("_level")
    )


def salted_left_join(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    child_id: str,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join parents to children in a one-to-many relationship that may be heavily skewed.

    AQE can't split the right side of a left join, so the children of ``hot_keys`` are salted. Each parent
    is replicated only to salt buckets that contain one of its children, which avoids spurious unmatched rows.
    There are at least as many children as parents, so they are never broadcast, however well their files compress.
    """
    if hot_keys is None:
        return parents.join(children.hint("merge"), on, "left")
    (size_bytes,) = hot_keys.agg(hash_table_bytes(on)).first()
    flagged = size_aware_join(
        children,
        hot_keys.withColumn("_salt", F.lit(_SALT_BUCKETS)),
        on,
        "left",
        size_bytes,
    )
    salted = flagged.withColumn("_salt", F.pmod(F.xxhash64(child_id), "_salt"))
    salts_in_use = salted.select(on, "_salt").dropna().distinct()
    replicated = size_aware_join(
        parents, salts_in_use, on, "left", size_bytes * _SALT_BUCKETS
    ).fillna({"_salt": 0})
    return replicated.join(
        salted.fillna({"_salt": 0}).hint("merge"), [on, "_salt"], "left"
    ).drop("_salt")


def as_of_join(
    dates_df: DataFrame, versions: DataFrame, key: str, day: str, since: str
) -> DataFrame:
    """Join each row of ``dates_df`` to the version of its key with the latest ``since`` on or before ``day``.

    Both inputs must have at most one row per key and date, so the date range bounds each window partition.
    The inputs are unioned and versions are forward-filled, which avoids a range join.
    """
    version = F.struct(*[name for name in versions.columns if name != key])
    timeline = dates_df.unionByName(
        versions.select(key, F.col(since).alias(day), version.alias("_version")),
        allowMissingColumns=True,
    )
    is_date_row = F.col("_version").isNull()
    fill_window = (
        Window.partitionBy(key)
        .orderBy(day, is_date_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        "_in_force", F.last("_version", ignorenulls=True).over(fill_window)
    )
    return forward_filled.filter(is_date_row).select(*dates_df.columns, "_in_force.*")


def _string_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "string"]
