"""Churn prediction for message senders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from roamlake.models.classifier import predict_probability, train_classifier
from roamlake.sources.scratch import materialize

# Use rates rather than totals because the training history is shorter than the scoring history.
FEATURES = {
    "silence": "ln(days_silent)",
    "overall_rate": "ln(active_days / (days_known + 7))",
    "recent_days": "ln(1 + recent_days)",
    "missed_days": "ln(1 + days_silent * active_days / (days_known - days_silent + 7))",
}
_RECENT_DAYS = 14


def predict_user_churn(
    events: DataFrame, cutoff: dt.date, model_path: str, horizon_days: int = 27
) -> DataFrame:
    """Predict each sender's probability of sending nothing for ``horizon_days`` from ``cutoff``.

    The model is trained on features from one horizon earlier, for which the labels are known.
    """
    daily_activity = materialize(
        events.filter(col("date") < cutoff)
        .filter("event.message_from IS NOT NULL")
        .selectExpr("event.message_from AS user_id", "date")
        .distinct()
    )
    train_classifier(
        _build_activity_features(daily_activity, cutoff - dt.timedelta(horizon_days)),
        FEATURES,
        model_path,
    )
    churn_probability = predict_probability(
        events.sparkSession, FEATURES, model_path
    ).alias("churn_probability")
    return _build_activity_features(daily_activity, cutoff).select(
        "user_id", "days_silent", churn_probability
    )


def _build_activity_features(daily_activity: DataFrame, as_of: dt.date) -> DataFrame:
    """Aggregate each sender's activity before ``as_of``; ``outcome`` is true if inactive since."""
    return (
        daily_activity.withColumn("age", datediff(lit(as_of), "date"))
        .groupBy("user_id")
        .agg(
            expr("min(age) FILTER (WHERE age > 0) AS days_silent"),
            expr("max(age) AS days_known"),
            expr("count_if(age > 0) AS active_days"),
            expr(f"count_if(age BETWEEN 1 AND {_RECENT_DAYS}) AS recent_days"),
            expr("min(age) > 0 AS outcome"),
        )
        .filter("active_days > 0")
    )
