"""Customer segmentation and repeat purchase prediction."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.training import fit_and_save, with_probability
from tillhouse.reports.customers import RFM_MEASURES
from tillhouse.session import materialize

_LOOKBACK_DAYS = (30, 90, 180, 365)


def assign_segments(
    rfm: DataFrame, model_folder: str, num_segments: int = 5
) -> DataFrame:
    """Add a ``segment`` column by clustering customers on recency, frequency and monetary value (RFM) with k-means.

    The measures are long-tailed and on different scales, so they are log-transformed and standardised first.
    """
    rfm = materialize(rfm)
    if rfm.isEmpty():
        return rfm.withColumn("segment", F.lit(0))
    log_rfm = rfm.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, RFM_MEASURES)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    k_means = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=0
    )
    model = fit_and_save(Pipeline(stages=[scaler, k_means]), log_rfm, model_folder)
    return model.transform(log_rfm).select(*rfm.columns, "segment")


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date, model_folder: str, months: int = 3
) -> DataFrame:
    """For each customer with orders before ``cutoff``, predict the probability of reordering in the next ``months``.

    The model is trained on the preceding period, whose labels are fully known at the cutoff. ``ordered_again`` is the
    actual outcome and is not used for prediction. A single aggregation over the orders computes the features and
    labels for both periods.
    """
    train_cutoff, score_cutoff, horizon_end = (
        F.add_months(F.lit(cutoff), step * months) for step in (-1, 0, 1)
    )
    order_date = F.col("order_date")
    customers = materialize(
        orders.groupBy("customer_id")
        .agg(
            F.count_if(order_date < train_cutoff).alias("earlier_orders"),
            _purchase_features_before(train_cutoff).alias("earlier_habits"),
            (
                F.count_if((order_date >= train_cutoff) & (order_date < score_cutoff))
                > 0
            ).alias("label"),
            F.count_if(order_date < score_cutoff).alias("past_orders"),
            _purchase_features_before(score_cutoff).alias("habits"),
            (
                F.count_if((order_date >= score_cutoff) & (order_date < horizon_end))
                > 0
            ).alias("ordered_again"),
        )
        .filter(F.col("past_orders") > 0)
    )
    training = customers.filter(F.col("earlier_orders") > 0).withColumn(
        "features", array_to_vector("earlier_habits")
    )
    scoring = customers.withColumn("features", array_to_vector("habits"))
    scored = with_probability(training, scoring, "repeat_probability", model_folder)
    return scored.select(
        "customer_id", "past_orders", "ordered_again", "repeat_probability"
    )


def _purchase_features_before(cutoff: Column) -> Column:
    """Aggregate log-scaled features as of ``cutoff``: recency, tenure, and total and recent order counts."""
    age_days = F.when(F.col("order_date") < cutoff, F.date_diff(cutoff, "order_date"))
    features = [
        F.min(age_days),
        F.max(age_days),
        F.count(age_days),
        *(F.count_if(age_days <= days) for days in _LOOKBACK_DAYS),
    ]
    return F.array(*map(F.log1p, features))
