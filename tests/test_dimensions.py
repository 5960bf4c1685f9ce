"""Tests for data cleaning and slowly changing dimension (SCD2) rules, using synthetic names and addresses."""

from datetime import date
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_raw_df, collect_rows, create_df
from tillhouse.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.operators import scd2
from tillhouse.operators.cleaning import clean, rejects, get_valid_rows
from tillhouse.operators.scd2 import CUSTOMER_DIMENSION, END_COLUMN, START_COLUMN
from tillhouse.quality.integrity import validate_scd2_history
from tillhouse.run import Run
from tillhouse.session import materialize
from tillhouse.sources.inputs import read_clean, read_input, read_valid

FIRST = Run.at(at("2025-01-01"))
SECOND = Run.at(at("2025-02-01"))


def customer(key, city="Reno", state="NV", gender="F", arrived="2025-01-01"):
    return key, "Ada", "ada@example.com", city, state, gender, arrived


def snapshot(spark, *rows):
    return clean(create_raw_df(spark, CUSTOMERS, rows), CUSTOMERS)


def test_deduplication_keeps_latest_valid_row_and_breaks_ties_numerically(spark):
    rows = [
        ("O1", "C1", "P1", "1", "2025-01-01", "2025-01-01"),
        ("O1", "C1", "P1", "10", "2025-01-01", "2025-01-02"),
        ("O1", "C1", "P1", "9", None, "2025-01-02"),
        ("O1", "C1", "P1", "9", "2025-01-05", "2025-01-02"),
        ("O1", "C1", "P1", "0", "2025-01-01", "2025-01-03"),
    ]
    assert collect_rows(clean(create_raw_df(spark, ORDERS, rows), ORDERS)) == [
        ("O1", "C1", "P1", 9, date(2025, 1, 5))
    ]


def test_undated_order_is_both_rejected_and_loaded_while_invalid_quantity_is_dropped(
    spark,
):
    raw_df = create_raw_df(
        spark,
        ORDERS,
        [
            ("undated", "C1", "P1", "1", None),
            ("wordy", "C1", "P1", "two", "2025-01-01"),
        ],
    )
    assert collect_rows(rejects(raw_df, ORDERS, FIRST).select("order_id")) == [
        ("undated",)
    ]
    assert collect_rows(clean(raw_df, ORDERS).select("order_id")) == [("undated",)]


def test_record_hash_skips_nulls(spark):
    incoming_df = snapshot(
        spark, customer("a", None, "Zoë"), customer("b", "Zoë", None)
    )
    expected_hash = sha256("Ada||ada@example.com||Zoë".encode()).hexdigest()
    assert (
        collect_rows(
            scd2.initial_load(incoming_df, CUSTOMER_DIMENSION, FIRST).select(
                "record_hash"
            )
        )
        == [(expected_hash,)] * 2
    )


def test_merge_applies_expected_action_per_key(spark):
    initial_df = snapshot(
        spark, *map(customer, ["absent", "moved", "regendered", "returning"])
    )
    is_expired = F.col("customer_id") == "returning"
    history_df = scd2.initial_load(initial_df, CUSTOMER_DIMENSION, FIRST).withColumns(
        {
            END_COLUMN: F.when(is_expired, F.lit(FIRST.date)),
            "current_flag": F.when(is_expired, "N").otherwise("Y"),
        }
    )
    incoming_rows = [customer("moved", "Elko"), customer("regendered", gender="X")]
    incoming_rows += [customer("returning"), customer("unseen")]
    merged_df = scd2.merge_with_actions(
        history_df, snapshot(spark, *incoming_rows), CUSTOMER_DIMENSION, SECOND
    )
    columns = [
        "customer_id",
        "merge_action",
        "city",
        "gender",
        START_COLUMN,
        END_COLUMN,
        "current_flag",
        "processed_timestamp",
    ]
    assert collect_rows(merged_df.select(*columns)) == [
        ("absent", "kept", "Reno", "F", FIRST.date, None, "Y", FIRST.time),
        ("moved", "changed", "Elko", "F", SECOND.date, None, "Y", SECOND.time),
        ("moved", "closed", "Reno", "F", FIRST.date, SECOND.date, "N", FIRST.time),
        ("regendered", "kept", "Reno", "F", FIRST.date, None, "Y", FIRST.time),
        ("returning", "kept", "Reno", "F", FIRST.date, FIRST.date, "N", FIRST.time),
        ("returning", "new", "Reno", "F", SECOND.date, None, "Y", SECOND.time),
        ("unseen", "new", "Reno", "F", SECOND.date, None, "Y", SECOND.time),
    ]


def test_merge_is_idempotent_even_with_invalid_history(spark, awkward_data):
    incoming_df = read_clean(spark, awkward_data, CUSTOMERS)
    history_df = scd2.adopt(
        read_input(spark, awkward_data, "customer_history"), CUSTOMER_DIMENSION
    )
    merged_df = materialize(
        scd2.merge(history_df, incoming_df, CUSTOMER_DIMENSION, FIRST)
    )
    assert collect_rows(
        scd2.merge(merged_df, incoming_df, CUSTOMER_DIMENSION, SECOND)
    ) == collect_rows(merged_df)


def test_schema_evolution_preserves_history(spark):
    history_df = scd2.initial_load(
        snapshot(spark, customer("a")), CUSTOMER_DIMENSION, FIRST
    )
    evolved_df = snapshot(spark, customer("a", "Elko")).withColumn(
        "tier", F.lit("gold")
    )
    merged_df = scd2.merge(history_df, evolved_df, CUSTOMER_DIMENSION, SECOND)
    assert collect_rows(merged_df.select("city", "tier", "current_flag")) == [
        ("Elko", "gold", "Y"),
        ("Reno", None, "N"),
    ]


@pytest.fixture
def replayed(spark):
    city_updates = {
        "01T08": "Reno",
        "02T08": "Reno",
        "02T09": "Elko",
        "02T10": "Elko",
        "02T11": "Ely",
        "02T12": "Reno",
    }
    rows = [
        customer("a", city, arrived=f"2025-01-{day_hour}:00")
        for day_hour, city in (city_updates | {"05T08": "Ely"}).items()
    ]
    return scd2.replay(
        get_valid_rows(create_raw_df(spark, CUSTOMERS, rows), CUSTOMERS),
        CUSTOMER_DIMENSION,
    )


def test_replay_creates_version_for_each_intraday_change(replayed):
    assert collect_rows(
        replayed.select(F.day(START_COLUMN), F.day(END_COLUMN), "city")
    ) == [
        (1, 2, "Reno"),
        (2, 2, "Elko"),
        (2, 2, "Ely"),
        (2, 5, "Reno"),
        (5, None, "Ely"),
    ]


def test_as_of_join_uses_last_version_on_change_date(spark, replayed):
    rows = [("a", day) for day in (date(2024, 12, 31), date(2025, 1, 2), None)]
    dates_df = create_df(spark, "customer_id string, day date", rows)
    assert collect_rows(
        scd2.join_version_as_of(dates_df, replayed, "customer_id", "day").select(
            "day", "city", START_COLUMN
        )
    ) == [
        (date(2024, 12, 31), None, None),
        (date(2025, 1, 2), "Reno", date(2025, 1, 2)),
        (None, None, None),
    ]


def test_replayed_history_passes_validation(spark, awkward_data):
    history_df = scd2.replay(
        read_valid(spark, awkward_data, CUSTOMERS), CUSTOMER_DIMENSION
    )
    assert collect_rows(validate_scd2_history(history_df, "customer_id")) == []


def test_daily_replay_ignores_price_change_reverted_same_day(spark):
    prices = {"01T08": "5", "02T08": "50", "02T09": "5.0", "03T08": "60", "03T09": "6"}
    rows = [
        ("P1", "Lamp", "Home", price, None, f"2025-01-{day_hour}:00")
        for day_hour, price in prices.items()
    ]
    history_df = scd2.replay(
        get_valid_rows(create_raw_df(spark, PRODUCTS, rows), PRODUCTS),
        scd2.PRICE_DIMENSION,
        daily=True,
    )
    assert collect_rows(
        history_df.select(F.day(START_COLUMN), F.day(END_COLUMN), "price")
    ) == [(1, 3, 5.0), (3, None, 6.0)]


def test_repaired_history_passes_validation_and_retains_all_customers(
    spark, awkward_data
):
    invalid_df = scd2.adopt(
        read_input(spark, awkward_data, "customer_history"), CUSTOMER_DIMENSION
    )
    repaired_df = materialize(scd2.repair(invalid_df, CUSTOMER_DIMENSION))
    assert (
        validate_scd2_history(invalid_df, "customer_id")
        .select("problem")
        .distinct()
        .count()
        == 6
    )
    assert collect_rows(validate_scd2_history(repaired_df, "customer_id")) == []
    assert collect_rows(
        scd2.get_current_versions(repaired_df).select("customer_id")
    ) == collect_rows(invalid_df.select("customer_id").distinct())


def test_repair_leaves_valid_history_unchanged(replayed):
    assert collect_rows(scd2.repair(replayed, CUSTOMER_DIMENSION)) == collect_rows(
        replayed
    )
