"""Shared MLlib training helpers. Models are saved after fitting and reloaded for scoring."""

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_and_save(estimator: Estimator, training_df: DataFrame, model_dir: str) -> Model:
    """Fit a model, save it to ``model_dir`` and return the reloaded model. The directory must not already exist."""
    model = estimator.fit(training_df)
    model.save(model_dir)
    return type(model).load(model_dir)


def with_probability(
    training_df: DataFrame, scoring_df: DataFrame, output_column: str, model_dir: str
) -> DataFrame:
    """Fit a logistic regression on ``features`` and add the probability of a true ``label`` to ``scoring_df``.

    If the training set is empty, every probability is 0.5.
    """
    if training_df.isEmpty():
        return scoring_df.withColumn(output_column, F.lit(0.5))
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    model = fit_and_save(
        estimator,
        training_df.withColumn("label", F.col("label").cast("double")),
        model_dir,
    )
    return model.transform(scoring_df).select(
        *scoring_df.columns, vector_to_array("probability")[1].alias(output_column)
    )
