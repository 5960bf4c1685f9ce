"""Incrementally update the order fact table from rows that arrived since a bookmark.

The job also stores the clean rows of its four feeds, because new rows must be joined to earlier ones: a
payment may arrive before its order, and a price change restates every order for that product. Only orders with a
new order row or payment are rebuilt. Customer and product changes are applied directly to the other fact rows, and
only month partitions with changes are rewritten. The tables and the bookmark are published atomically.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, FEEDS_BY_NAME, ORDERS, PAYMENTS, PRODUCTS, Feed
from tillhouse.operators import facts
from tillhouse.operators.cleaning import (
    get_latest_rows,
    get_valid_rows,
    get_rows_to_upsert,
)
from tillhouse.operators.joins import (
    MAX_BROADCAST_BYTES,
    find_hot_keys,
    size_aware_join,
    filter_by_keys,
    estimate_table_bytes,
)
from tillhouse.operators.rows import EPOCH, get_time_range, union_all
from tillhouse.plans.curate import write_order_fact
from tillhouse.plans.warehouse import FACT_ORDERS
from tillhouse.run import Run
from tillhouse.session import concurrent_map
from tillhouse.sources.folders import Folder
from tillhouse.sources.intake import Intake
from tillhouse.sources.tables import Transaction, Snapshot
from tillhouse.sources.upserts import UpsertTable

ORDER_FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS)
CHANGES_TABLE = "fact_orders_changes"

# Payments are keyed by order first, so looking up a few orders' payments doesn't require deduplicating all the others.
_CLEAN_TABLES = {
    "customers": UpsertTable("clean_customers", ("customer_id",)),
    "products": UpsertTable("clean_products", ("product_id",)),
    "orders": UpsertTable("clean_orders", ("order_id",)),
    "payments": UpsertTable("clean_payments", ("order_id", "payment_id")),
}
_DETAIL_COLUMNS = {
    "customers": facts.CUSTOMER_DETAILS,
    "products": facts.PRODUCT_DETAILS,
}


def apply_ingested_batches(root: str, intake: Intake, run: Run) -> Snapshot:
    """Apply the batches ingested by a warehouse since the last call, regardless of their file timestamps."""
    txn = Transaction.begin(intake.spark, root)
    last_batch = intake.last_batch()
    if txn.notes.get("batch") == last_batch:
        return Snapshot.at(txn.spark, root, txn.version)
    _apply_increment(
        txn, intake.tables(after=txn.notes.get("batch", 0), up_to=last_batch), run
    )
    return txn.publish(batch=last_batch)


def update_order_fact(
    root: str,
    raw_tables: Mapping[str, DataFrame],
    run: Run,
    until: datetime | None = None,
) -> Snapshot:
    """Apply the raw rows that arrived between the stored bookmark (inclusive) and ``until`` (exclusive).

    ``until`` becomes the new bookmark and defaults to just after the latest arrival. Late rows timestamped
    before the bookmark are missed; if they can occur, as with uploaded files, use ``apply_ingested_batches``.
    The first call builds the fact table; a call with no new rows is a no-op.
    """
    spark = raw_tables[ORDERS.name].sparkSession
    txn = Transaction.begin(spark, root)
    base_snapshot = Snapshot.at(spark, root, txn.version)
    bookmark = get_bookmark(base_snapshot)
    if bookmark:
        raw_tables = {
            name: df.filter(F.col("arrived_at") >= bookmark)
            for name, df in raw_tables.items()
        }
    if until is None:
        _, latest_arrival = get_time_range(
            union_all(raw_tables[name].select("arrived_at") for name in _CLEAN_TABLES),
            "arrived_at",
        )
        until = (
            latest_arrival + timedelta(microseconds=1)
            if latest_arrival
            else bookmark or EPOCH
        )
    if bookmark and until <= bookmark:
        return base_snapshot
    _apply_increment(
        txn,
        {
            name: df.filter(F.col("arrived_at") < until)
            for name, df in raw_tables.items()
        },
        run,
    )
    return txn.publish(bookmark=until.isoformat())


def get_bookmark(snapshot: Snapshot) -> datetime | None:
    """Return the high-water mark, if any: all rows that arrived before this time have been applied."""
    bookmark = snapshot.notes.get("bookmark")
    return datetime.fromisoformat(bookmark) if bookmark else None


def read_last_changes(snapshot: Snapshot) -> DataFrame:
    """Return the inserts, updates and deletes from the last increment, with each row's old and new amount."""
    if snapshot.has(CHANGES_TABLE):
        changes = snapshot.read(CHANGES_TABLE)
    else:
        empty_df = snapshot.read(FACT_ORDERS).limit(0)
        changes = _diff_fact_rows(empty_df, empty_df)
    amounts = [
        F.col(f"{side}.total_amount").alias(f"{side}_amount") for side in ("old", "new")
    ]
    return changes.select("key.*", "change_type", *amounts)


def _apply_increment(
    txn: Transaction, raw_tables: Mapping[str, DataFrame], run: Run
) -> None:
    upserted = concurrent_map(
        txn.spark,
        lambda name: _upsert_clean(txn, raw_tables[name], FEEDS_BY_NAME[name]),
        _CLEAN_TABLES,
    )
    if not txn.has(FACT_ORDERS):
        write_order_fact(txn, _build_fact_rows(upserted, run))
        return
    fact = txn.read(FACT_ORDERS)
    enriched = _with_new_details(fact, upserted)
    with Folder.temporary(txn.spark, "changes") as temp_dir:
        affected = temp_dir.store(_find_affected_rows(enriched, upserted))
        old_rows = affected.filter("is_rebuilt").select(*fact.columns)
        order_ids = old_rows.select("order_id").union(
            upserted["orders"].select("order_id")
        )
        txn.replace(
            CHANGES_TABLE,
            _diff_fact_rows(
                old_rows,
                _build_fact_rows(
                    _read_clean_rows_for_orders(txn, order_ids, temp_dir), run
                ),
            ),
        )
        rebuild_changes = txn.read(CHANGES_TABLE)
        restated = _apply_new_details(
            affected.filter(F.isnull("is_rebuilt")).withColumn("old", _values(fact)),
            run,
        )
        updates = restated.withColumns(
            {"key": _row_key(), "new": _values(fact), "change_type": F.lit("update")}
        )
        # Union with an empty DataFrame to match the table's schema, in which both ``old`` and ``new`` are nullable.
        txn.append(
            CHANGES_TABLE,
            rebuild_changes.limit(0).unionByName(
                updates.select(*rebuild_changes.columns)
            ),
        )
    _rewrite_months(
        txn,
        _apply_new_details(enriched, run).select(*fact.columns),
        rebuild_changes,
        run,
    )


def _upsert_clean(txn: Transaction, raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Upsert rows that are new or supersede the stored row. A reassigned payment is deleted from its old order."""
    table = _CLEAN_TABLES[feed.name]
    raw_df = raw_df.select(*feed.raw_schema.names)
    if not txn.has(table.name):
        return table.upsert(txn, get_latest_rows(get_valid_rows(raw_df, feed), feed))
    updates = get_rows_to_upsert(
        raw_df, table.read(txn, matching=raw_df.select(feed.key)), feed
    )
    if feed is not PAYMENTS:
        return table.upsert(txn, updates)
    tombstones = updates.filter("replaced.order_id != order_id").select(
        "replaced.order_id", "payment_id"
    )
    return table.upsert(
        txn, union_all([updates, tombstones]), delete_if=F.isnull("payment_status")
    )


def _build_fact_rows(clean_tables: Mapping[str, DataFrame], run: Run) -> DataFrame:
    return facts.fact_orders(
        **clean_tables,
        run=run,
        hot_orders=find_hot_keys(clean_tables["payments"], "order_id"),
    )


def _read_clean_rows_for_orders(
    txn: Transaction, order_ids: DataFrame, temp_dir: Folder
) -> dict[str, DataFrame]:
    """Return only the clean rows needed to build the given orders, keyed by feed name."""

    def read_matching(name: str, keys: DataFrame) -> DataFrame:
        return (
            _CLEAN_TABLES[name]
            .read(txn, matching=keys)
            .select(*FEEDS_BY_NAME[name].columns)
        )

    def read_dimension(name: str) -> DataFrame:
        return temp_dir.store(
            read_matching(name, order_tables["orders"].select(FEEDS_BY_NAME[name].key))
        )

    order_tables = concurrent_map(
        txn.spark,
        lambda name: temp_dir.store(read_matching(name, order_ids)),
        ["orders", "payments"],
    )
    return order_tables | concurrent_map(
        txn.spark, read_dimension, ["customers", "products"]
    )


def _rewrite_months(
    txn: Transaction, fact: DataFrame, rebuild_changes: DataFrame, run: Run
) -> None:
    """Overwrite the changed month partitions with their ``fact`` rows after applying ``rebuild_changes``.

    Retained rows are copied without a shuffle if the keys of the removed rows are small enough to broadcast.
    """

    def split_old_and_new(changes: DataFrame) -> list[DataFrame]:
        return [
            changes.filter(F.isnotnull(side)).select(f"{side}.*")
            for side in ("old", "new")
        ]

    old_rows, new_rows = split_old_and_new(rebuild_changes)
    months = (
        union_all(split_old_and_new(txn.read(CHANGES_TABLE)))
        .select(*facts.PERIOD_COLUMNS)
        .distinct()
        .collect()
    )
    if not months:
        return
    month_filter = F.concat_ws("-", *facts.PERIOD_COLUMNS).isin(
        [f"{year}-{month}" if year else "" for year, month in months]
    )
    existing = fact.filter(month_filter)
    stale_keys = old_rows.select(_row_key().alias("key"))
    incoming = new_rows.withColumn("processed_timestamp", F.lit(run.time))
    join_condition = _row_key() == F.col("key")
    if (
        estimate_table_bytes(old_rows.select("order_id", "payment_id"))
        <= MAX_BROADCAST_BYTES
    ):
        retained = existing.join(F.broadcast(stale_keys), join_condition, "anti")
        merged = retained.unionByName(incoming.hint("rebalance", *facts.PERIOD_COLUMNS))
    else:
        merged = (
            existing.join(stale_keys, join_condition, "anti")
            .unionByName(incoming)
            .hint("rebalance", *facts.PERIOD_COLUMNS)
        )
    txn.replace_partitions(FACT_ORDERS, merged, facts.PERIOD_COLUMNS, months)


def _with_new_details(fact: DataFrame, upserted: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``customers`` and ``products`` struct columns holding each row's new details, or null if unchanged."""
    for name, columns in _DETAIL_COLUMNS.items():
        key = FEEDS_BY_NAME[name].key
        new_details = F.struct(*columns)
        changed = upserted[name].filter(
            ~new_details.eqNullSafe(
                F.struct(*[f"replaced.{column}" for column in columns])
            )
        )
        size_bytes = estimate_table_bytes(changed.select(key, *columns))
        fact = size_aware_join(
            fact, changed.select(key, new_details.alias(name)), key, "left", size_bytes
        )
    return fact


def _has_new_details() -> Column:
    return F.isnotnull("customers") | F.isnotnull("products")


def _apply_new_details(enriched: DataFrame, run: Run) -> DataFrame:
    """Overwrite the detail columns with the values added by ``_with_new_details`` and recompute the amount."""
    updated_columns = {
        column: F.when(F.isnotnull(name), F.col(name)[column]).otherwise(F.col(column))
        for name, columns in _DETAIL_COLUMNS.items()
        for column in columns
    }
    processed_timestamp = F.when(_has_new_details(), F.lit(run.time)).otherwise(
        F.col("processed_timestamp")
    )
    return facts.with_amount(
        enriched.withColumns(
            updated_columns | {"processed_timestamp": processed_timestamp}
        )
    )


def _find_affected_rows(
    enriched: DataFrame, upserted: Mapping[str, DataFrame]
) -> DataFrame:
    """Return rows with new details, plus rows flagged ``is_rebuilt`` because their order or its payments changed.

    This scans the fact table once and shuffles it only if the keys are estimated to be too large to broadcast. New
    orders account for most of the keys and are excluded because they have no fact rows yet.
    """
    new_order_ids = upserted["orders"].filter(F.isnull("replaced")).select("order_id")
    affected_order_ids = union_all(
        upserted[name].select("order_id") for name in ("orders", "payments")
    ).distinct()
    rebuild_keys = affected_order_ids.join(
        new_order_ids.hint("merge"), "order_id", "anti"
    ).withColumn("is_rebuilt", F.lit(True))
    joined = size_aware_join(
        enriched, rebuild_keys, "order_id", "left", estimate_table_bytes(rebuild_keys)
    )
    return joined.filter(F.col("is_rebuilt") | _has_new_details())


def _values(fact: DataFrame) -> Column:
    """Return a struct of the columns used for change detection."""
    return F.struct(*[name for name in fact.columns if name != "processed_timestamp"])


def _row_key() -> Column:
    """Return the composite row key as a struct, so joins are null-safe for an unpaid order's null ``payment_id``."""
    return F.struct("order_id", "payment_id")


def _diff_fact_rows(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Compare two sets of fact rows and return ``key``, ``old``, ``new`` and ``change_type`` for each difference."""
    key = _row_key().alias("key")
    values = _values(old_rows)
    joined = old_rows.select(key, values.alias("old")).join(
        new_rows.select(key, values.alias("new")), "key", "full"
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).withColumn(
        "change_type", change_type
    )
