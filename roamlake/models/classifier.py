"""Logistic regression persisted as a table of weights and scored with a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, exp, expr, lit

from roamlake.sources.publishing import write_mart
from roamlake.sources.scratch import materialize_and_measure

# Maps each feature name to its SQL expression.
Features = Mapping[str, str]

MIN_EXAMPLES_PER_OUTCOME = 5
REGULARIZATION = 0.01

_INTERCEPT = "intercept"
_MODEL_SCHEMA = "feature STRING, weight DOUBLE"

# Round weights so that floating-point summation order across tasks does not affect scores.
WEIGHT_DIGITS = 6


def feature_vector(features: Features) -> Column:
    """Assemble the feature expressions into an MLlib vector column."""
    feature_cols = (expr(expression).cast("double") for expression in features.values())
    return array_to_vector(array(*feature_cols)).alias("features")


def train_classifier(
    examples: DataFrame, features: Features, model_path: str, always_fit: bool = False
) -> None:
    """Train a classifier on the boolean ``outcome`` column and write it to ``model_path``.

    If either class has too few examples, fall back to an intercept-only model of the smoothed
    base rate. ``always_fit`` instead adds one all-zero example per class, so that a model can be
    fitted on a training set of any size.
    """
    training_df = examples.select(
        feature_vector(features), expr("double(outcome) AS label")
    )
    if always_fit:
        zero_vector = feature_vector(dict.fromkeys(features, "0"))
        training_df = training_df.union(
            training_df.sparkSession.range(0, 2, 1, 1).select(
                zero_vector, expr("double(id)")
            )
        )
    labelled_df, class_counts = materialize_and_measure(
        training_df,
        "struct(count_if(label = 1) AS positive, count_if(label = 0) AS negative)",
    )
    weights = {
        _INTERCEPT: math.log((class_counts.positive + 1) / (class_counts.negative + 1))
    }
    if always_fit or min(class_counts) >= MIN_EXAMPLES_PER_OUTCOME:
        model = LogisticRegression(regParam=REGULARIZATION).fit(labelled_df)
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(features, model.coefficients.toArray())),
        }
    rounded_weights = [round(weight, WEIGHT_DIGITS) for weight in weights.values()]
    weights_table = pa.table({"feature": list(weights), "weight": rounded_weights})
    write_mart(examples.sparkSession.createDataFrame(weights_table), model_path)


def predict_probability(
    spark: SparkSession, features: Features, model_path: str
) -> Column:
    """Load a saved model and return a column expression for the positive-class probability."""
    weights = dict(spark.read.schema(_MODEL_SCHEMA).parquet(model_path).collect())
    log_odds = lit(weights.pop(_INTERCEPT))
    for name, weight in sorted(weights.items()):
        log_odds += weight * expr(features[name]).cast("double")
    return 1 / (1 + exp(-log_odds))
