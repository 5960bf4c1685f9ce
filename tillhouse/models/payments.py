"""Predict the probability that a payment attempt fails."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import DECLINED, PAID
from tillhouse.models.training import with_probability
from tillhouse.session import materialize


def with_features(attempts: DataFrame) -> DataFrame:
    """Add the ``features`` column, using only data available at the time of the payment attempt.

    Feature hashing keeps the model size fixed and handles payment modes and categories unseen in training.
    """
    numeric_cols = {
        "log_amount": F.log1p("total_amount"),
        "log_quantity": F.log("quantity"),
    }
    hasher = FeatureHasher(
        inputCols=["payment_mode", "category", *numeric_cols],
        outputCol="features",
        numFeatures=4096,
    )
    return hasher.transform(attempts.withColumns(numeric_cols))


def predict_payment_failures(
    fact: DataFrame, cutoff: date, model_folder: str
) -> DataFrame:
    """Train on paid or declined payments for orders before ``cutoff``, and score those for orders on or after it."""
    resolved_payments = fact.filter(
        F.col("payment_status").isin(PAID, DECLINED) & F.isnotnull("total_amount")
    )
    failed = (F.col("payment_status") == DECLINED).alias("failed")
    input_cols = [
        "payment_id",
        "order_id",
        "order_date",
        "payment_mode",
        "category",
        "quantity",
        "total_amount",
    ]
    attempts = with_features(materialize(resolved_payments.select(*input_cols, failed)))
    training = attempts.filter(F.col("order_date") < cutoff).withColumnRenamed(
        "failed", "label"
    )
    scoring = attempts.filter(F.col("order_date") >= cutoff)
    scored = with_probability(training, scoring, "failure_probability", model_folder)
    return scored.select("payment_id", "order_id", "failed", "failure_probability")
