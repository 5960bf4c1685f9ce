"""SCD Type 2 dimensions: one row per version of a key, valid from its start date to its end date (exclusive).

A stored history may be inconsistent: a key can have multiple current versions or none. Only ``repair`` fixes
such rows. No operator requires all versions of a key to be in a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, PRODUCTS, Feed, quoted
from tillhouse.functions.dates import utc_date
from tillhouse.operators.cleaning import dedup_order
from tillhouse.operators.joins import (
    as_of_join,
    lookup,
    size_aware_join,
    estimate_table_bytes,
)
from tillhouse.operators.rows import first_per_key, union_all
from tillhouse.run import Run

START_COLUMN = "effective_start_date"
END_COLUMN = "effective_end_date"
VERSION_COLUMNS = (
    "record_hash",
    START_COLUMN,
    END_COLUMN,
    "current_flag",
    "processed_timestamp",
)

# Materializes a DataFrame so that it can be reused without recomputation.
Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Dimension:
    """A source feed and the tracked columns whose changes trigger a new version."""

    feed: Feed
    tracked: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.feed.key


CUSTOMER_DIMENSION = Dimension(
    CUSTOMERS, tracked=("customer_name", "email", "city", "state")
)
CUSTOMER_STATE_DIMENSION = Dimension(CUSTOMERS, tracked=("state",))
PRICE_DIMENSION = Dimension(PRODUCTS, tracked=("price",))


def with_record_hash(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Add ``record_hash``: the SHA-256 hash of the tracked columns, concatenated with ``||`` and skipping nulls."""
    return df.withColumn("record_hash", _record_hash(dimension))


def is_current() -> Column:
    """Return a predicate for current versions, based only on ``current_flag`` and not on the effective dates."""
    return F.col("current_flag").eqNullSafe("Y")


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the versions flagged as current."""
    return history.filter(is_current())


def adopt(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert an external history without record hashes to this module's schema."""
    return _reorder_columns(with_record_hash(history, dimension))


def initial_load(snapshot: DataFrame, dimension: Dimension, run: Run) -> DataFrame:
    """Create one current version per snapshot row, effective from the run date."""
    return with_record_hash(snapshot, dimension).withColumns(
        {
            START_COLUMN: F.lit(run.date),
            END_COLUMN: F.lit(None).cast("date"),
            "current_flag": F.lit("Y"),
            "processed_timestamp": F.lit(run.time),
        }
    )


def compute_change_set(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Preview a merge: return each key's ``change_type`` and its counts of closed, opened and untouched versions."""
    history_stats = history.groupBy(dimension.key).agg(
        *_current_hash_range(),
        F.count("*").alias("versions"),
        F.count_if(is_current()).alias("current")
    )
    incoming = with_record_hash(snapshot, dimension).select(
        dimension.key, "record_hash"
    )
    joined = (
        history_stats.join(incoming, dimension.key, "full")
        .fillna(0)
        .withColumn("change_type", _change_type())
    )
    closed_count = F.when(
        F.col("change_type") == "changed", F.col("current")
    ).otherwise(0)
    return joined.select(
        dimension.key,
        "change_type",
        closed_count.alias("versions_closed"),
        F.col("change_type")
        .isin("new", "changed")
        .cast("long")
        .alias("versions_opened"),
        (F.col("versions") - closed_count).alias("versions_untouched"),
    )


def merge_with_actions(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    run: Run,
    store: Store | None = None,
) -> DataFrame:
    """Return the result of ``merge`` with each row labeled by its ``merge_action``.

    ``kept`` rows are unchanged, ``closed`` rows are expired by this merge, ``changed`` rows replace them,
    and ``new`` rows belong to keys that had no current version. Previously closed versions, which make up
    most of a long-lived dimension, are not shuffled. If ``store`` is given to materialize the new versions,
    current versions also avoid a shuffle, provided the changed keys' estimated size allows a broadcast.
    """
    key = dimension.key
    current_hashes = (
        get_current_versions(history)
        .groupBy(key)
        .agg(*_current_hash_range(), F.lit(True).alias("_replaces"))
    )
    new_versions = (
        initial_load(snapshot, dimension, run)
        .join(current_hashes, key, "left")
        .withColumn("merge_action", _change_type())
        .filter(F.col("merge_action") != "unchanged")
        .drop("least_hash", "greatest_hash")
    )
    # The hash compresses poorly and is half of a row's size, so shuffle it only if it can't be recomputed from the row.
    computed_hash = _record_hash(dimension)
    stored_hash = F.col("record_hash")
    current = get_current_versions(history).withColumn(
        "record_hash",
        F.when(~stored_hash.eqNullSafe(computed_hash), F.array(stored_hash)),
    )
    if store:
        new_versions = with_record_hash(
            store(new_versions.drop("record_hash")), dimension
        )
        changed_keys = new_versions.filter("_replaces").select(key, "merge_action")
        joined = size_aware_join(
            current, changed_keys, key, "left", estimate_table_bytes(changed_keys)
        )
    else:
        joined = lookup(current, new_versions.select(key, "merge_action"), key)
    is_superseded = F.col("merge_action").isNotNull()
    kept_or_closed = joined.withColumns(
        {
            "record_hash": F.when(stored_hash.isNull(), computed_hash).otherwise(
                stored_hash[0]
            ),
            END_COLUMN: F.when(is_superseded, F.lit(run.date)).otherwise(
                F.col(END_COLUMN)
            ),
            "current_flag": F.when(is_superseded, "N").otherwise("Y"),
            "merge_action": F.when(is_superseded, "closed").otherwise("kept"),
        }
    )
    already_closed = history.filter(~is_current()).withColumn(
        "merge_action", F.lit("kept")
    )
    return _reorder_columns(
        union_all([already_closed, kept_or_closed, new_versions.drop("_replaces")]),
        "merge_action",
    )


def merge(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    run: Run,
    store: Store | None = None,
) -> DataFrame:
    """Merge a snapshot into the history. Changed keys get a new version, and absent keys stay current.

    Columns added by the snapshot are null in older versions. The merge is idempotent.
    """
    return merge_with_actions(history, snapshot, dimension, run, store).drop(
        "merge_action"
    )


def replay(valid_df: DataFrame, dimension: Dimension, daily: bool = False) -> DataFrame:
    """Rebuild the history from valid feed rows, as if a load had run at every arrival time.

    With ``daily``, simulate one load at the end of each day, so changes reverted within the day are not captured.
    """
    with_start_date = valid_df.withColumn(START_COLUMN, utc_date("arrived_at"))
    load_column = START_COLUMN if daily else "arrived_at"
    deduplicated = first_per_key(
        with_start_date,
        [dimension.key, load_column],
        dedup_order(valid_df, dimension.feed),
    )
    return _build_history(
        deduplicated.withColumnRenamed("arrived_at", "processed_timestamp"), dimension
    )


def repair(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Recompute end dates and current flags from each version's start date and ``processed_timestamp``.

    Each version ends where the next one starts, and the last is current, since no load closes a version
    without opening another. Redundant versions (no tracked change) are dropped. Ties on start date and timestamp
    keep the row with the smallest values. A consistent history without redundant versions is returned unchanged.
    """
    versions = history.drop(END_COLUMN, "current_flag")
    dedup_keys = [dimension.key, START_COLUMN, "processed_timestamp"]
    return _build_history(
        first_per_key(
            versions, dedup_keys, list(map(F.asc_nulls_last, versions.columns))
        ),
        dimension,
    )


def join_version_as_of(
    df: DataFrame, history: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Left join each row to the version of its key that was valid on ``date_column`` (a point-in-time join).

    Versions in the history must not overlap. Each distinct key and date pair is resolved once.
    """
    effective_versions = history.filter(
        F.col(END_COLUMN).isNull() | (F.col(END_COLUMN) > F.col(START_COLUMN))
    )
    resolved = as_of_join(
        df.select(key, date_column).distinct(),
        effective_versions,
        key,
        date_column,
        since=START_COLUMN,
    )
    return lookup(
        df,
        resolved.filter(
            F.col(END_COLUMN).isNull() | (F.col(END_COLUMN) > F.col(date_column))
        ),
        [key, date_column],
    )


def _build_history(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a change history from rows that are unique by key, start date and ``processed_timestamp``.

    A key's rows are first compared within each day. Changes between a day's first and last become versions
    that end on the same day, so at most two rows per key and day reach the cross-day window.
    """
    key = dimension.key
    record_hash = F.col("record_hash")
    day_window = Window.partitionBy(key, START_COLUMN).orderBy("processed_timestamp")
    changes = (
        with_record_hash(df, dimension)
        .withColumn("previous", F.lag(record_hash).over(day_window))
        .filter(~record_hash.eqNullSafe(F.col("previous")))
        .withColumn(
            "mid_day",
            F.col("previous").isNotNull()
            & F.lead(record_hash).over(day_window).isNotNull(),
        )
    )
    key_window = Window.partitionBy(key).orderBy(START_COLUMN, "processed_timestamp")
    boundary_changes = (
        changes.filter(~F.col("mid_day"))
        .withColumn(
            "previous", F.coalesce("previous", F.lag(record_hash).over(key_window))
        )
        .filter(~record_hash.eqNullSafe(F.col("previous")))
        .withColumn(END_COLUMN, F.lead(START_COLUMN).over(key_window))
    )
    versions = boundary_changes.unionByName(
        changes.filter("mid_day").withColumn(END_COLUMN, F.col(START_COLUMN))
    )
    current_flag = F.when(F.col(END_COLUMN).isNull(), "Y").otherwise("N")
    return _reorder_columns(
        versions.drop("previous", "mid_day").withColumn("current_flag", current_flag)
    )


def _record_hash(dimension: Dimension) -> Column:
    return F.sha2(F.concat_ws("||", *dimension.tracked), 256)


def _current_hash_range() -> list[Column]:
    """Return min and max hash aggregates, used to check whether all current versions of a key match a given hash."""
    current_hash = F.when(is_current(), F.col("record_hash"))
    return [
        F.min(current_hash).alias("least_hash"),
        F.max(current_hash).alias("greatest_hash"),
    ]


def _change_type() -> Column:
    incoming_hash = F.col("record_hash")
    min_hash = F.col("least_hash")
    max_hash = F.col("greatest_hash")
    return (
        F.when(incoming_hash.isNull(), "absent")
        .when(min_hash.isNull(), "new")
        .when((min_hash == incoming_hash) & (max_hash == incoming_hash), "unchanged")
        .otherwise("changed")
    )


def _reorder_columns(versions: DataFrame, *extra_columns: str) -> DataFrame:
    trailing_columns = (*VERSION_COLUMNS, *extra_columns)
    return versions.select(
        *[quoted(name) for name in versions.columns if name not in trailing_columns],
        *trailing_columns
    )
