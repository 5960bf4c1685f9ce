"""Tests for the shuffle cost of merging customers into an existing SCD2 history, using synthetic data."""

import pytest

from tests.support import at, final_plan, collect_rows, create_df
from tillhouse.feeds import CUSTOMERS
from tillhouse.plans.curate import merge_customers
from tillhouse.plans.warehouse import DIM_CUSTOMER
from tillhouse.run import Run
from tillhouse.session import settings
from tillhouse.sources.tables import Transaction

MONDAY, TUESDAY = (Run(day, at(f"2026-06-0{day}T12:00")) for day in (1, 2))


def feed(spark, **city_by_id):
    rows = [
        (key, "Ada", "ada@example.com", city, "TX", "F", "a.csv", MONDAY.time)
        for key, city in city_by_id.items()
    ]
    return create_df(spark, CUSTOMERS.raw_schema, rows)


@pytest.mark.parametrize(("limit", "shuffled"), [(100, False), (0, True)])
def test_history_is_shuffled_only_when_changes_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, limit, shuffled
):
    txn = Transaction.begin(spark, str(tmp_path))
    plans = []
    original_write = Transaction._write
    merge_customers(txn, feed(spark, C1="Reno", C2="Reno", C3="Reno"), MONDAY)

    def capture_plan_and_write(txn, name, df, partition_by):
        plans.append(final_plan(df))
        return original_write(txn, name, df, partition_by)

    monkeypatch.setattr(Transaction, "_write", capture_plan_and_write)
    monkeypatch.setattr("tillhouse.operators.joins.MAX_BROADCAST_BYTES", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        merge_customers(txn, feed(spark, C1="Waco", C2="Reno", C4="Waco"), TUESDAY)
    assert ["Exchange hashpartitioning" in plan for plan in plans] == [shuffled]
    assert collect_rows(
        txn.read(DIM_CUSTOMER).select("customer_id", "city", "current_flag")
    ) == [
        ("C1", "Reno", "N"),
        ("C1", "Waco", "Y"),
        ("C2", "Reno", "Y"),
        ("C3", "Reno", "Y"),
        ("C4", "Waco", "Y"),
    ]
