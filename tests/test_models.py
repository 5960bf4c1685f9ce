"""Model tests on small synthetic datasets, covering known patterns, data leakage and insufficient data."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests.support import at, create_raw_df, collect_rows, create_df
from tillhouse.feeds import ORDERS, PRODUCTS
from tillhouse.models import queries
from tillhouse.models.categories import suggest_categories
from tillhouse.models.customers import predict_repeat_purchases, assign_segments
from tillhouse.models.demand import forecast_demand, forecast_total_units
from tillhouse.models.payments import predict_payment_failures
from tillhouse.models.recommendations import recommend_products
from tillhouse.sources.inputs import read_clean

CUTOFF = date(2025, 7, 1)
OUTPUT_COLUMNS = {
    queries.customer_segments: "segment",
    queries.repeat_purchase_model: "repeat_probability",
    queries.payment_failure_model: "failure_probability",
    queries.product_category_model: "predicted_category",
    queries.demand_forecast: "forecast_units",
    queries.product_recommendations: "product_id",
}


@pytest.mark.parametrize("query", OUTPUT_COLUMNS)
def test_models_handle_edge_cases_and_empty_input(
    spark, awkward_data, empty_data, query
):
    predictions_df = query(spark, awkward_data)
    empty_df = query(spark, empty_data)
    values = [
        row[0] for row in collect_rows(predictions_df.select(OUTPUT_COLUMNS[query]))
    ]
    assert values and all(value is not None and value == value for value in values)
    assert (empty_df.dtypes, empty_df.count()) == (predictions_df.dtypes, 0)


def test_identical_customers_share_a_segment_despite_constant_features(spark, tmp_path):
    rows = [(f"C{n}", 3, 1, [5.0, 500.0][n % 2]) for n in range(10)]
    rfm_df = create_df(
        spark,
        "customer_id string, recency_days int, frequency bigint, monetary double",
        rows,
    )
    segments = collect_rows(
        assign_segments(rfm_df, str(tmp_path / "model"))
        .select("segment", "monetary")
        .distinct()
    )
    assert [segment for segment, _ in segments] == [0, 1]


def test_post_cutoff_orders_do_not_affect_repeat_probability(
    spark, awkward_data, tmp_path
):
    orders_df = read_clean(spark, awkward_data, ORDERS)

    def predict(df, model_name: str) -> dict:
        predictions_df = predict_repeat_purchases(
            df, CUTOFF, str(tmp_path / model_name)
        )
        return dict(
            collect_rows(predictions_df.select("customer_id", "repeat_probability"))
        )

    assert predict(orders_df, "all") == pytest.approx(
        predict(orders_df.filter(F.col("order_date") < CUTOFF), "past")
    )


@pytest.mark.parametrize("failures", [0, 15, 20])
def test_payment_status_does_not_leak_into_prediction(spark, tmp_path, failures):
    train_rows = [
        ("FAILED" if n < failures else "SUCCESS", "CARD", date(2025, 1, 1))
        for n in range(20)
    ]
    holdout_rows = [
        (status, "NEVER SEEN", CUTOFF) for status in ("FAILED", "SUCCESS", "PENDING")
    ]
    fact_df = create_df(
        spark,
        "payment_status string, payment_mode string, order_date date",
        train_rows + holdout_rows,
    ).withColumns(
        dict.fromkeys(["payment_id", "order_id", "category"], F.lit("x"))
        | {"quantity": F.lit(1), "total_amount": F.lit(9.0)}
    )
    predictions = collect_rows(
        predict_payment_failures(fact_df, CUTOFF, str(tmp_path / "model")).select(
            "failed", "failure_probability"
        )
    )
    assert dict(predictions) == pytest.approx(
        {False: failures / 20, True: failures / 20}, abs=0.01
    )
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numFeatures == 4096


def test_missing_category_is_predicted_from_latest_product_name(spark, tmp_path):
    rows = [
        ("P1", "Red Lamp", "Home", "1", "Acme"),
        ("P2", "Blue Lamp", "Home", "1", "Acme"),
        ("P3", "Red Kite", "Toys", "1", "Acme"),
        ("renamed", "Lamp", None, "1", None, "2025-01-01"),
        ("renamed", "x " * 5000 + "KITE", None, "1", None, "2025-01-02"),
        ("renamed", None, None, "1", None, "2025-01-03"),
        ("unheard of", "Zither", "Music", "1", "Bolt", "2025-08-01"),
    ]
    predictions_df = suggest_categories(
        create_raw_df(spark, PRODUCTS, rows), at("2025-07-01"), str(tmp_path / "model")
    )
    assert collect_rows(predictions_df) == [
        ("renamed", None, "Toys"),
        ("unheard of", "Music", "Home"),
    ]


def test_rare_tokens_are_retained_in_large_vocabulary(spark, tmp_path):
    filler = " ".join(f"w{n}" for n in range(270_000))
    rows = [
        (f"P{n}", filler, category, "1", None)
        for n, category in enumerate(["Home", "Toys"])
    ]
    rows += [
        ("P2", "lamp", "Home", "1", None),
        ("P3", "kite", "Toys", "1", None),
        ("new", "Kite", None, "1", None),
    ]
    predictions_df = suggest_categories(
        create_raw_df(spark, PRODUCTS, rows), at("2025-07-01"), str(tmp_path / "model")
    )
    assert collect_rows(predictions_df) == [("new", None, "Toys")]


def test_forecast_extrapolates_exponential_growth_from_multi_year_history():
    totals = {month: 1000 * 3 ** (5 + month // 12) for month in range(-60, 0)}
    assert forecast_total_units(totals, 0) == pytest.approx(1000 * 3**5, rel=0.001)
    assert forecast_total_units(totals | {-60: 50_000}, 0) != pytest.approx(
        forecast_total_units(totals, 0), rel=0.01
    )
    assert forecast_total_units(totals | {-24_000: 1}, 0) == pytest.approx(
        forecast_total_units(totals, 0)
    )
    assert forecast_total_units({-13: 1, -12: 3, -1: 3}, 0) < 3.1


def test_forecast_captures_trend_and_category_seasonality_without_leakage(spark):
    seasonal_units = [500, 570, 750, 1000, 1250, 1430, 1500, 1430, 1250, 1000, 750, 570]
    rows = [
        (
            category,
            date(2022 + year, month + 1, 5),
            round(seasonal_units[(month + shift) % 12] * 1.2**year),
        )
        for category, shift in [("Garden", 0), ("Skis", 6)]
        for year in range(4)
        for month in range(12)
    ]
    sales_df = create_df(
        spark,
        "category string, order_date date, quantity int",
        rows + [("Garden", None, 10**6)],
    )
    forecast_df = forecast_demand(sales_df, CUTOFF)
    assert all(
        row.forecast_units == pytest.approx(row.actual_units, rel=0.1)
        for row in forecast_df.collect()
    )
    train_only_forecast_df = forecast_demand(
        sales_df.filter(F.col("order_date") < CUTOFF), CUTOFF
    )
    assert [row[-1] for row in collect_rows(train_only_forecast_df)] == pytest.approx(
        [row[-1] for row in collect_rows(forecast_df)]
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(0)
    categories = {f"P{n:04}": rng.choice(["all", "Home", "Toys"]) for n in range(1200)}
    products = list(categories)
    purchases = {
        f"C{n}": set(rng.sample(products[:80], rng.randint(1, 25))) for n in range(30)
    }
    purchases |= {"owns all": set(products), "owns most": set(products[:-3])}
    order_date = CUTOFF - timedelta(30)
    sales = [
        (customer, product, categories[product], order_date)
        for customer in purchases
        for product in purchases[customer]
    ]
    buyer_counts = Counter(row[1] for row in sales)
    category_totals = Counter(row[2] for row in sales)

    expected = []
    for customer, purchased in purchases.items():
        category_counts = Counter(categories[product] for product in purchased)
        affinity = {
            name: category_counts[name] / total + 5 / len(sales)
            for name, total in category_totals.items()
        }
        ranking = sorted(
            set(products) - purchased,
            key=lambda item: (-affinity[categories[item]] * buyer_counts[item], item),
        )
        expected += [
            (customer, rank, product) for rank, product in enumerate(ranking[:10], 1)
        ]

    excluded_sales = [
        ("C0", "P1199", "Toys", CUTOFF),
        ("newcomer", "P0000", "Toys", CUTOFF),
        ("C1", "P1198", "Toys", None),
    ]
    schema = "customer_id string, product_id string, category string, order_date date"
    assert collect_rows(
        recommend_products(
            create_df(spark, schema, sales + sales[:50] + excluded_sales), CUTOFF
        )
    ) == sorted(expected)
