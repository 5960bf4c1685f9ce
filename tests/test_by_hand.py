"""Boundary tests for reports and data quality checks, using synthetic data and hand-computed expected results."""

from datetime import date

import pytest

from tests.support import at, create_raw_df, collect_rows, create_df
from tillhouse.feeds import CUSTOMERS, FEEDS, INVENTORY, ORDERS, PAYMENTS, PRODUCTS
from tillhouse.operators.cleaning import clean, get_valid_rows
from tillhouse.quality import integrity, monitoring, profiling, repairs
from tillhouse.reports import customers, payments, sales, stock
from tillhouse.sources.logs import RECONCILIATION_SCHEMA

LAMP_PRODUCT = ("P1", "Lamp", "Home", "10", None)


@pytest.fixture
def valid(spark):
    return lambda feed, rows: get_valid_rows(create_raw_df(spark, feed, rows), feed)


@pytest.fixture
def raw(spark):
    return lambda **feed_rows: {
        feed.name: create_raw_df(spark, feed, feed_rows.get(feed.name, []))
        for feed in FEEDS
    }


def test_product_starting_at_abc_threshold_gets_lower_class(spark, valid):
    prices_df = create_df(
        spark,
        "product_id string, price double",
        zip("abcde", [80.0, 15.0, 2.5, 2.5, 9.0]),
    )
    orders_df = valid(
        ORDERS, [(product_id, "C1", product_id, "1", None) for product_id in "abcd"]
    )
    assert collect_rows(sales.abc_classes(orders_df, prices_df)) == [
        ("a", 80, 1, 0.8, "A"),
        ("b", 15, 2, 0.95, "B"),
        ("c", 2.5, 3, 0.975, "C"),
        ("d", 2.5, 4, 1, "C"),
        ("e", 0, 5, 1, "C"),
    ]


def test_tied_customers_get_same_rfm_score(spark):
    rows = zip("abcde", [1, 2, 3, 4, 5], [1, 1, 1, 2, 2], [7.0] * 5)
    metrics_df = create_df(
        spark,
        "customer_id string, recency_days int, frequency long, monetary double",
        rows,
    )
    scores = [row[4:] for row in collect_rows(customers.rfm_scores(metrics_df))]
    assert scores == [(5, 1, 1), (4, 1, 1), (3, 1, 1), (2, 4, 1), (1, 4, 1)]


def test_category_growth_zero_fills_missing_months_and_resets_ytd(spark):
    rows = [
        ("Home", date(2024, 11, 30), 10.0),
        ("Home", date(2025, 1, 1), 5.0),
        ("Home", date(2025, 11, 1), 30.0),
    ]
    growth = collect_rows(
        sales.category_growth(
            create_df(
                spark, "category string, order_date date, total_amount double", rows
            )
        )
    )
    assert [row[2:] for row in growth[:3]] == [
        (10, 10, None, None),
        (0, 10, 0, None),
        (5, 5, None, None),
    ]
    assert (len(growth), growth[-1][2:]) == (13, (30, 35, None, 3))


def test_revenue_rollup_counts_distinct_customers_per_subtotal(valid):
    orders = [
        ("O1", "C1", "P1", "1", "2025-01-31"),
        ("O2", "C1", "P1", "2", "2025-02"),
        ("O3", "C9", "P9", "4", None),
    ]
    customers_df = valid(CUSTOMERS, [("C1", "Ada", "a@example.com", "Waco", "TX", "F")])
    rollup = collect_rows(
        sales.revenue_rollup(
            valid(ORDERS, orders), valid(PRODUCTS, [LAMP_PRODUCT]), customers_df
        )
    )
    assert len(rollup) == 12 + 8 + 7
    assert ("all", True, True, None, None, None, None, 3, 2, 7, 30) in rollup
    assert ("year", False, False, 2025, None, "Home", "TX", 2, 1, 3, 30) in rollup
    assert ("month", False, False, None, None, None, None, 1, 1, 4, None) in rollup


def test_month_end_stock_forward_fills_latest_count(valid):
    counts = [
        ("I1", "P1", "W1", "5", "5", "2024-06-01"),
        ("I1", "P1", "W1", "4", "5", "2025-02-28"),
    ]
    month_range = date(2025, 1, 1), date(2025, 3, 1)
    assert collect_rows(
        stock.month_end_stock(
            valid(INVENTORY, counts), valid(PRODUCTS, [LAMP_PRODUCT]), *month_range
        )
    ) == [
        (date(2025, 1, 31), "W1", 1, 0, 5, 50),
        (date(2025, 2, 28), "W1", 1, 1, 4, 40),
        (date(2025, 3, 31), "W1", 1, 1, 4, 40),
    ]


def test_replenishment_transfers_surplus_to_largest_shortfall_and_purchases_remainder(
    valid,
):
    stock_levels = {"W1": "17", "W2": "4", "W3": "7", "W4": "7", "W5": "10"}
    inventory_df = valid(
        INVENTORY,
        [(name, "P1", name, units, "10", None) for name, units in stock_levels.items()],
    )
    plan = [row[1:] for row in collect_rows(stock.replenishment_plan(inventory_df))]
    assert plan == [("W2", 6, 6, 0), ("W3", 3, 1, 2), ("W4", 3, 0, 3)]


def test_price_change_is_effective_from_arrival_date(valid):
    prices_df = valid(
        PRODUCTS, [LAMP_PRODUCT, ("P1", "Lamp", "Home", "12", None, "2025-01-10T23:59")]
    )
    orders_df = valid(
        ORDERS,
        [
            (day, "C1", "P1", "1", day)
            for day in ("2024-12-31", "2025-01-09", "2025-01-10")
        ],
    )
    assert collect_rows(
        integrity.compute_revenue_restatement(orders_df, prices_df)
    ) == [(2025, 1, 2, 1, 22, 24)]


def test_order_arriving_after_month_end_is_late(valid):
    arrival_times = ["2025-01-31T23:59:59", "2025-02-01", "2025-02-07", "2025-02-08"]
    orders_df = valid(
        ORDERS,
        [
            (arrived_at, "C1", "P1", "1", "2025-01-15", arrived_at)
            for arrived_at in arrival_times
        ],
    )
    assert collect_rows(
        integrity.summarize_late_orders(orders_df, valid(PRODUCTS, [LAMP_PRODUCT]))
    ) == [(2025, 1, 4, 3, 1, 30, 8)]


def test_state_moves_ignores_same_day_corrections(valid):
    state_updates = [
        ("TX", "2024-01-01"),
        ("NV", "2024-05-01T09:00"),
        ("TX", "2024-05-01T10:00"),
        ("CA", "2025-01-01"),
    ]
    customers_df = valid(
        CUSTOMERS,
        [
            ("C1", "Ada", "a@example.com", None, state, None, arrived_at)
            for state, arrived_at in state_updates
        ],
    )
    assert collect_rows(customers.state_moves(customers_df)) == [(2025, "TX", "CA", 1)]


def test_payment_recovery_distinguishes_same_and_different_payment_modes(spark, valid):
    orders_df = clean(
        create_raw_df(
            spark, ORDERS, [(order_id, "C1", "P1", "2", None) for order_id in "abc"]
        ),
        ORDERS,
    )
    attempts = [(order_id, "FAILED", "CARD") for order_id in "abcc"] + [
        ("a", "SUCCESS", "CARD"),
        ("b", "SUCCESS", "CASH"),
    ]
    payments_df = valid(
        PAYMENTS, [(str(i), *attempt) for i, attempt in enumerate(attempts)]
    )
    assert collect_rows(
        payments.payment_recovery(
            orders_df, valid(PRODUCTS, [LAMP_PRODUCT]), payments_df
        )
    ) == [("CARD", 3, 1, 1, 1, 20)]


def test_volume_at_exactly_50_or_150_percent_of_median_is_not_anomalous(spark):
    rows = [
        (
            day,
            f"job {latest_count}",
            "orders",
            count,
            0,
            0,
            0,
            "PASS",
            at(f"2025-01-0{day}"),
        )
        for latest_count in (49, 50, 150, 151)
        for day, count in enumerate([100, 0, 900, 90, 110, latest_count], 1)
    ]
    assert collect_rows(
        monitoring.detect_volume_anomalies(
            create_df(spark, RECONCILIATION_SCHEMA, rows)
        )
    ) == [
        ("job 151", "orders", 6, 151, 100, "jump"),
        ("job 49", "orders", 6, 49, 100, "drop"),
    ]


def test_quality_reports_account_for_every_row_and_key(raw):
    prices = [
        ("P1", "1"),
        ("P1", "1"),
        ("P1", "1.0"),
        ("P2", None),
        ("P3", "abc"),
        ("P4", "0"),
    ]
    raw_tables = raw(
        products=[
            (product_id, "Lamp", "Home", price, None) for product_id, price in prices
        ]
    )
    assert collect_rows(profiling.find_duplicate_keys(raw_tables)) == [
        ("products", "P1", 3, 2, 2, at("2025-01-01"))
    ]
    dispositions = dict(
        row[2:] for row in collect_rows(profiling.summarize_row_disposition(raw_tables))
    )
    assert dispositions == dict(
        loaded=1, superseded=2, missing_field=1, unparsable=1, out_of_range=1
    )
    unloaded_df = repairs.find_unloaded_keys(raw_tables).select(
        "business_key", "faulty_columns"
    )
    assert collect_rows(unloaded_df) == [
        ("P2", "price"),
        ("P3", "price"),
        ("P4", "price"),
    ]


def test_suggests_key_correction_only_for_unique_parent_match(raw):
    products = [(product_id, *LAMP_PRODUCT[1:]) for product_id in ("P1", "P2", "p2")]
    orders = [
        (f"O{i}", "C1", product_id, "1", None)
        for i, product_id in enumerate(["p1 ", "p1 ", "P2 ", "P3"])
    ]
    assert [
        row[1:]
        for row in collect_rows(
            repairs.find_misspelled_keys(raw(products=products, orders=orders))
        )
    ] == [("p1 ", "P1", 2)]
