"""Predict a product's category from its name and brand, to impute missing categories."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, Binarizer, HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import PRODUCTS
from tillhouse.models.training import fit_and_save
from tillhouse.operators.cleaning import get_latest_rows, get_valid_rows
from tillhouse.session import materialize

# Total pseudocount per category, spread evenly over all features so a large feature space doesn't swamp real counts.
_SMOOTHING = 4096


def with_words(products: DataFrame) -> DataFrame:
    """Add the ``words`` input column: all lowercased tokens of the product name, plus one token for the brand."""
    name_words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return products.withColumn(
        "words", F.array_append(name_words, F.concat_ws("", F.lit("brand="), "brand"))
    )


def suggest_categories(
    raw_products: DataFrame,
    cutoff: datetime,
    model_folder: str,
    num_features: int = 2**17,
) -> DataFrame:
    """Train on valid products last updated before ``cutoff``, and predict a category for all other named products.

    ``actual_category`` is null for products that never had a valid row; these are the ones that need imputation. The
    model is complement naive Bayes, which is robust to class imbalance. Every word is hashed into one of
    ``num_features`` features, and the model stores that many weights per category.
    """
    valid_products = materialize(
        get_latest_rows(get_valid_rows(raw_products, PRODUCTS), PRODUCTS)
    )
    training = valid_products.filter(F.col("arrived_at") < cutoff)
    named_products = raw_products.dropna(subset=["product_id", "product_name"]).drop(
        "category", "price"
    )
    actuals = valid_products.select("product_id", "category", "arrived_at").toDF(
        "product_id", "actual_category", "kept_at"
    )
    scoring = (
        get_latest_rows(named_products, PRODUCTS)
        .join(actuals, "product_id", "left")
        .filter(F.isnull("kept_at") | (F.col("kept_at") >= cutoff))
    )
    if training.isEmpty():
        predictions = scoring.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    else:
        stages = [
            StringIndexer(inputCol="category", outputCol="label"),
            HashingTF(
                inputCol="words",
                outputCol="hashed",
                numFeatures=num_features,
                binary=True,
            ),
            # Zero out words unseen in training, which would bias predictions towards the smallest category.
            IDF(inputCol="hashed", outputCol="seen", minDocFreq=1),
            Binarizer(inputCol="seen", outputCol="features"),
            NaiveBayes(modelType="complement", smoothing=_SMOOTHING / num_features),
        ]
        model = fit_and_save(
            Pipeline(stages=stages), with_words(training), model_folder
        )
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=model.stages[0].labels,
        )
        predictions = label_decoder.transform(
            PipelineModel(model.stages[1:]).transform(with_words(scoring))
        )
    return predictions.select("product_id", "actual_category", "predicted_category")
