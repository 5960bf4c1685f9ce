"""Tests for customer data erasure, using synthetic customer records."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from tests.support import at, collect_rows, create_df
from tillhouse.plans.erasure import erase_customers, find_lapsed_customers
from tillhouse.plans.warehouse import Warehouse
from tillhouse.run import Run
from tillhouse.sources.csv_files import get_feed_folders
from tillhouse.sources.tables import PublishConflictError


def find_files_containing(folder, text):
    parquet_matches = [
        file
        for file in folder.rglob("part-*.parquet")
        if text in str(pq.ParquetFile(file).read().to_pylist())
    ]
    return parquet_matches + [
        file for file in folder.rglob("*.json") if text in file.read_text()
    ]


def test_customer_without_recent_or_undated_orders_is_lapsed(spark):
    customers_df = create_df(
        spark,
        "customer_id string",
        [(key,) for key in ("old", "old", "edge", "undated", "none", None)],
    )
    order_rows = [
        ("old", date(2023, 12, 31)),
        ("edge", date(2024, 1, 1)),
        ("undated", None),
        ("OLD", None),
        (None, None),
    ]
    orders_df = create_df(spark, "customer_id string, order_date date", order_rows)
    assert collect_rows(
        find_lapsed_customers(customers_df, orders_df, date(2024, 1, 1))
    ) == [("none",), ("old",)]


def test_erasure_aborts_on_existing_target_or_concurrent_load(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "old"))
    customer_ids_df = create_df(spark, "customer_id string", [])
    with pytest.raises(FileExistsError):
        erase_customers(warehouse, customer_ids_df, str(tmp_path), at("2026-06-02"))
    monkeypatch.setattr(
        Warehouse, "copy_runs_to", lambda source, _: source.note_start(Run.now())
    )
    with pytest.raises(PublishConflictError):
        erase_customers(
            warehouse, customer_ids_df, str(tmp_path / "new"), at("2026-06-02")
        )
    assert not (tmp_path / "new").exists()
