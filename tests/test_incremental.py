"""Tests that incremental updates to the order fact table match a full rebuild."""

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    final_plan,
    create_raw_df,
    collect_rows,
)
from tillhouse.feeds import ORDERS, PRODUCTS
from tillhouse.operators import facts
from tillhouse.operators.sql import ORDER_FACT
from tillhouse.plans.incremental import (
    ORDER_FEEDS,
    apply_ingested_batches,
    get_bookmark,
    read_last_changes,
    update_order_fact,
)
from tillhouse.plans.warehouse import FACT_ORDERS
from tillhouse.run import YEAR_END_RUN as RUN
from tillhouse.run import Run
from tillhouse.session import settings
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import read_all_raw
from tillhouse.sources.intake import Intake
from tillhouse.sources.tables import Transaction, Snapshot


@pytest.fixture
def small_feeds(spark):
    rows_by_feed = {
        "products": [
            ("P1", "Lamp", "Home", "10", None),
            ("P1", "Lamp", "Home", "10.0", "Acme", "2025-06-01"),
        ],
        "orders": [
            (f"O{month}", "C1", "P1", "1", f"2024-{month}") for month in (1, 2, 3)
        ],
        "payments": [
            ("Y1", "O1", "SUCCESS", "CARD"),
            ("Y1", "O2", "SUCCESS", "CARD", "2025-06-01"),
        ],
    }
    return {
        feed.name: create_raw_df(spark, feed, rows_by_feed.get(feed.name, []))
        for feed in ORDER_FEEDS
    }


@pytest.mark.parametrize("changes_fit_a_broadcast", [True, False])
def test_incremental_updates_match_full_rebuild(
    spark, awkward_data, tmp_path, monkeypatch, changes_fit_a_broadcast
):
    for module in (
        () if changes_fit_a_broadcast else ("operators.joins", "plans.incremental")
    ):
        monkeypatch.setattr(f"tillhouse.{module}.MAX_BROADCAST_BYTES", 0)
    raw_dfs = read_all_raw(spark, awkward_data, ORDER_FEEDS)
    for until in (at("2020-01-01"), at("2025-01-01"), at("2025-12-01T01:30"), None):
        snapshot = update_order_fact(str(tmp_path), raw_dfs, RUN, until)
    assert_matches_sql(snapshot.read(FACT_ORDERS), awkward_data, ORDER_FACT)
    assert update_order_fact(str(tmp_path), raw_dfs, RUN) == snapshot


def test_reassigned_payment_rewrites_only_affected_partitions(small_feeds, tmp_path):
    before = update_order_fact(str(tmp_path), small_feeds, RUN, at("2025-06-01"))
    after = update_order_fact(str(tmp_path), small_feeds, RUN)
    assert collect_rows(read_last_changes(after)) == [
        ("O1", "Y1", "delete", 10.0, None),
        ("O1", None, "insert", None, 10.0),
        ("O2", "Y1", "insert", None, 10.0),
        ("O2", None, "delete", 10.0, None),
    ]
    (unchanged_file,) = set(before.read(FACT_ORDERS).inputFiles()) & set(
        after.read(FACT_ORDERS).inputFiles()
    )
    assert "month=3" in unchanged_file


def test_bookmark_advances_only_after_successful_write(
    spark, small_feeds, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("disk full")

    update_order_fact(str(tmp_path), small_feeds, RUN, at("2025-06-01"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Transaction, "replace_partitions", fail_write)
        update_order_fact(str(tmp_path), small_feeds, RUN)
    assert get_bookmark(Snapshot.latest(spark, str(tmp_path))) == at("2025-06-01")
    assert (
        read_last_changes(update_order_fact(str(tmp_path), small_feeds, RUN)).count()
        == 4
    )


def test_late_arriving_batch_is_applied_without_overwriting_newer_rows(
    spark, small_feeds, tmp_path
):
    intake = Intake(spark, str(tmp_path / "warehouse"))
    root = str(tmp_path / "fact")
    intake.adopt(small_feeds)
    apply_ingested_batches(root, intake, RUN)
    late_rows = [
        (order_id, "C1", "P1", "5", "2024-01", "2024-02-01")
        for order_id in ("O1", "O9")
    ]
    intake.adopt({"orders": create_raw_df(spark, ORDERS, late_rows)})
    snapshot = apply_ingested_batches(root, intake, RUN)
    assert collect_rows(read_last_changes(snapshot)) == [
        ("O9", None, "insert", None, 50.0)
    ]
    assert apply_ingested_batches(root, intake, RUN) == snapshot


def test_small_update_finds_affected_rows_in_one_scan_without_shuffle(
    spark, small_feeds, tmp_path, monkeypatch
):
    update_order_fact(str(tmp_path), small_feeds, RUN, at("2025-06-01"))
    plans, original_store = [], Folder.store
    monkeypatch.setattr(
        Folder,
        "store",
        lambda folder, df: plans.append(final_plan(df)) or original_store(folder, df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        update_order_fact(str(tmp_path), small_feeds, RUN)
    (scan,) = (
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and "total_amount" in line
    )
    assert "Exchange" not in plans[0].partition(scan)[0]


def test_price_change_restates_stored_rows_without_rebuilding_orders(
    spark, small_feeds, tmp_path, monkeypatch
):
    extra_dfs = {
        "products": create_raw_df(
            spark, PRODUCTS, [("P1", "Lamp", "Home", "12", None, "2025-08-01")]
        ),
        "orders": create_raw_df(spark, ORDERS, [("O4", "C1", "P2", "1", "2024-1")]),
    }
    raw_dfs = small_feeds | {
        name: small_feeds[name].union(df) for name, df in extra_dfs.items()
    }
    update_order_fact(
        str(tmp_path), raw_dfs, Run.at(at("2025-07-01")), at("2025-07-01")
    )
    rebuilt_counts, build_fact = [], facts.fact_orders
    monkeypatch.setattr(
        facts,
        "fact_orders",
        lambda **kwargs: rebuilt_counts.append(kwargs["orders"].count())
        or build_fact(**kwargs),
    )
    after = update_order_fact(str(tmp_path), raw_dfs, RUN)
    assert sum(rebuilt_counts) == 0
    assert collect_rows(read_last_changes(after)) == [
        (order_id, payment_id, "update", 10.0, 12.0)
        for order_id, payment_id in [("O1", None), ("O2", "Y1"), ("O3", None)]
    ]
    assert collect_rows(
        after.read(FACT_ORDERS).select(
            "order_id", "total_amount", "processed_timestamp"
        )
    ) == [
        *[(order_id, 12.0, RUN.time) for order_id in ("O1", "O2", "O3")],
        ("O4", None, at("2025-07-01")),
    ]
