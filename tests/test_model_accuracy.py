"""Tests that compare approximations with exact results and evaluate models on post-cutoff holdout data."""

import numpy as np
import pandas as pd
import pytest

from tests.support import data_folder, run_sql
from tillhouse.models import queries as models
from tillhouse.operators.sql import (
    CLEAN_ORDERS,
    LATEST_PRODUCTS,
    ORDER_FACT,
    PRICED_ORDERS,
)
from tillhouse.quality.queries import approx_frequent_keys
from tillhouse.reports import queries as reports
from tillhouse.reports.sql import RFM_SCORES


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data(request):
    return data_folder(request.param)


@pytest.fixture(scope="module")
def sales(data):
    return run_sql(
        data, f"SELECT * FROM ({PRICED_ORDERS}) WHERE price IS NOT NULL"
    ).to_pandas(date_as_object=False)


def frame(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_sorted_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(pdf.itertuples(index=False, name=None))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_approx_distinct_buyers_are_within_five_percent(spark, data):
    exact = run_sql(
        data,
        f"""SELECT category, year, month, count(*) AS total_orders, count(DISTINCT customer_id) AS buyers
            FROM ({PRICED_ORDERS}) WHERE price IS NOT NULL AND year IS NOT NULL
            GROUP BY category, ROLLUP (year, month)""",
    ).to_pandas()
    estimates = frame(reports.approx_distinct_buyers(spark, data))
    merged = estimates.merge(exact, validate="one_to_one")
    assert len(merged) == len(exact) == len(estimates)
    assert (
        (merged.approx_buyers - merged.buyers).abs()
        <= np.maximum(0.05 * merged.buyers, 2)
    ).all()
    assert (
        merged.period_level
        == np.select(
            [merged.year.isna(), merged.month.isna()], ["all", "year"], "month"
        )
    ).all()


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data, sales):
    quantiles = frame(reports.approx_order_value_quantiles(spark, data))
    assert len(quantiles) == 5 * sales.category.nunique()
    amounts_by_category = sales.groupby("category").total_amount
    for category, percentile, total_orders, value in quantiles.itertuples(index=False):
        amounts = amounts_by_category.get_group(category)
        assert total_orders == len(amounts)
        assert (amounts == value).any()
        assert (amounts < value).mean() <= percentile / 100 + 0.005
        assert (amounts <= value).mean() >= percentile / 100 - 0.005


def test_approx_frequent_keys_include_heavy_hitters_and_exclude_rare_keys(spark, data):
    frequent_keys = frame(approx_frequent_keys(spark, data))
    orders = run_sql(data, "SELECT customer_id, product_id FROM raw_orders").to_pandas()
    for column in orders:
        counts = orders[column].value_counts()
        estimates = frequent_keys[frequent_keys.column_name == column].set_index(
            "key_value"
        )
        shares = counts / counts.sum()
        assert (
            set(shares.index[shares >= 0.005])
            <= set(estimates.index)
            <= set(shares.index[shares >= 0.004])
        )
        assert (estimates.total_rows == counts.sum()).all()
        assert (
            (estimates.approx_rows - counts[estimates.index]).abs()
            <= 0.001 * counts.sum()
        ).all()


def test_customer_segments_form_compact_clusters(spark, data):
    customers = frame(models.customer_segments(spark, data))
    assert to_sorted_tuples(customers.iloc[:, :4]) == to_sorted_tuples(
        run_sql(data, RFM_SCORES).to_pandas().iloc[:, :4]
    )
    log_features = np.log1p(customers[["recency_days", "frequency", "monetary"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.35 * scaled_features.size
    )


def test_forecast_outperforms_trailing_year_mean(spark, data, sales):
    forecast = frame(models.demand_forecast(spark, data))
    eligible_sales = sales[
        sales.category.isin(sales.category[sales.order_date < "2025-10-01"])
    ]
    assert len(forecast) == 3 * eligible_sales.category.nunique()
    assert (
        forecast.actual_units.sum()
        == eligible_sales.quantity[
            eligible_sales.order_date.between("2025-10-01", "2025-12-31")
        ].sum()
    )
    trailing_year_units = eligible_sales.quantity[
        eligible_sales.order_date.between("2024-10-01", "2025-09-30")
    ].sum()
    assert forecast.baseline_units.sum() == pytest.approx(trailing_year_units / 4)
    assert (forecast.forecast_units >= 0).all()
    error, baseline_error = (
        (forecast[name] - forecast.actual_units).abs().sum()
        for name in forecast.columns[:2:-1]
    )
    assert (
        error
        <= (0.7 if forecast.actual_units.sum() >= 20_000 else 1.0) * baseline_error
    )


def test_payment_failure_model_meets_auc_and_calibration_thresholds(spark, data):
    predictions = frame(models.payment_failure_model(spark, data))
    expected = run_sql(
        data,
        f"""SELECT payment_id, order_id, payment_status = 'FAILED' FROM ({ORDER_FACT})
            WHERE order_date >= '2025-07-01' AND price IS NOT NULL AND payment_status IN ('SUCCESS', 'FAILED')""",
    )
    assert to_sorted_tuples(predictions.iloc[:, :3]) == to_sorted_tuples(
        expected.to_pandas()
    )
    assert area_under_roc(predictions.failed, predictions.failure_probability) >= 0.62
    assert predictions.failure_probability.mean() == pytest.approx(
        predictions.failed.mean(), abs=0.03
    )


def test_repeat_purchase_model_meets_auc_threshold(spark, data):
    predictions = frame(models.repeat_purchase_model(spark, data))
    expected = run_sql(
        data,
        f"""SELECT customer_id, count(*) FILTER (order_date < '2025-10-01') AS past,
                   bool_or(order_date BETWEEN '2025-10-01' AND '2025-12-31')
            FROM ({CLEAN_ORDERS}) GROUP BY customer_id HAVING past > 0""",
    )
    assert to_sorted_tuples(predictions.iloc[:, :3]) == to_sorted_tuples(
        expected.to_pandas()
    )
    assert (
        area_under_roc(predictions.ordered_again, predictions.repeat_probability) >= 0.8
    )


def test_recommendations_outperform_best_seller_baseline(spark, data, sales):
    recommendations = frame(models.product_recommendations(spark, data))
    key_columns = ["customer_id", "product_id"]
    past_purchases = sales.loc[
        sales.order_date < "2025-07-01", key_columns
    ].drop_duplicates()
    holdout_pairs = set(
        to_sorted_tuples(sales.loc[sales.order_date >= "2025-07-01", key_columns])
    )
    recommended_pairs = set(to_sorted_tuples(recommendations[key_columns]))
    assert (
        len(recommended_pairs)
        == len(recommendations)
        == 10 * past_purchases.customer_id.nunique()
    )
    assert not recommended_pairs & set(to_sorted_tuples(past_purchases))

    best_sellers = list(
        past_purchases.product_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_pairs = set()
    for customer, purchased in (
        past_purchases.groupby("customer_id").product_id.agg(set).items()
    ):
        candidates = [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ]
        baseline_pairs |= {(customer, product) for product in candidates[:10]}
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


def test_product_category_model_meets_accuracy_threshold(spark, data):
    predictions = frame(models.product_category_model(spark, data))
    expected = run_sql(
        data,
        f"""SELECT product_id, category FROM (SELECT DISTINCT product_id FROM raw_products WHERE product_name NOTNULL)
            LEFT JOIN ({LATEST_PRODUCTS}) USING (product_id)
            WHERE product_id IS NOT NULL AND (arrived_at IS NULL OR arrived_at >= '2025-07-01')""",
    )
    assert to_sorted_tuples(predictions.iloc[:, :2]) == to_sorted_tuples(
        expected.to_pandas()
    )
    assert predictions.predicted_category.notna().all()
    labeled = predictions.dropna()
    assert (labeled.actual_category == labeled.predicted_category).mean() >= 0.75
