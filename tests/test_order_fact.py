"""Tests for the shuffle cost of building and writing the order fact table."""

import re

import pytest

from tests.support import assert_matches_sql, final_plan
from tillhouse.operators.sql import ORDER_FACT
from tillhouse.plans.queries import fact_orders
from tillhouse.session import settings
from tillhouse.sources.tables import Transaction


@pytest.fixture
def written_plans(monkeypatch):
    plans, original_write = [], Transaction._write

    def capture_plan_and_write(txn, table, df, partition_by):
        plans.append(final_plan(df))
        return original_write(txn, table, df, partition_by)

    monkeypatch.setattr(Transaction, "_write", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(("limit", "broadcasts"), [(0, 0), (100_000, 1), (2**27, 2)])
def test_fact_rows_are_not_shuffled_after_customer_join(
    spark, medium_data, written_plans, monkeypatch, limit, broadcasts
):
    monkeypatch.setattr("tillhouse.operators.joins.MAX_BROADCAST_BYTES", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(fact_orders(spark, medium_data), medium_data, ORDER_FACT)
    (plan,) = written_plans
    assert "Exchange" not in plan[: re.search(r"Join.*customer_id", plan).start()]
    assert plan.count("BroadcastHashJoin") == broadcasts


def test_year_and_month_are_derived_after_join_shuffles(
    spark, medium_data, written_plans, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.joins.MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        fact_orders(spark, medium_data)
    (plan,) = written_plans
    assert not re.search(r"(year|month)#", plan[plan.index("Exchange") :])
