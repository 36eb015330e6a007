"""Seven-day forecast of daily event counts per zone."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from roamlake.models.classifier import WEIGHT_DIGITS, feature_vector
from roamlake.operators.zoning import ZoneIndex
from roamlake.places.activity import count_daily_events, zone_calendar
from roamlake.sources.scratch import materialize

HISTORY_WEEKS = 5
# Strength of the uniform-weight prior: one zero-residual day with this many events per feature.
PRIOR_EVENTS = 100

# The model blends two baseline forecasts: the zone's median for the weekday, and its level scaled
# by the weekday seasonality across all zones. Medians are robust to outliers such as festivals.
FEATURES = {"same_weekday": "same_weekday", "level": "level * weekday_factor"}
_UNIFORM_WEIGHT = 1 / len(FEATURES)


def forecast_zone_activity(
    events: DataFrame, zones: ZoneIndex, cutoff: dt.date
) -> DataFrame:
    """Forecast the seven days from ``cutoff``, alongside actual and previous-week counts."""
    daily_counts = materialize(count_daily_events(events, zones))
    history = daily_counts.filter(col("date") < cutoff)
    time_series = (
        zone_calendar(history, until=cutoff + dt.timedelta(days=6))
        .join(daily_counts, ["zone_id", "date"], "left")
        .selectExpr(
            "zone_id",
            "date",
            "weekday(date) AS weekday",
            "coalesce(events, 0) AS actual",
        )
    )
    features_df = materialize(_with_lag_features(time_series, cutoff))
    weights = _fit_blend_weights(
        features_df.filter(col("date") < cutoff).filter("weeks > 0")
    )
    blended = sum(
        weight * expr(expression)
        for weight, expression in zip(weights, FEATURES.values())
    )
    forecast = greatest(blended, lit(0.0)).alias("forecast")
    forecast_days = features_df.filter(col("date") >= cutoff)
    return forecast_days.select("zone_id", "date", forecast, "actual", "week_before")


def _with_lag_features(time_series: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add features lagged by at least a week, and weekday factors from before ``cutoff``."""
    weekday_factors = (
        time_series.filter(col("date") < cutoff)
        .withColumn("mean", expr("avg(actual) OVER (PARTITION BY zone_id)"))
        .groupBy("weekday")
        .agg(expr("round(sum(actual) / sum(mean), 6) AS weekday_factor"))
    )
    weekday_window = "PARTITION BY zone_id, weekday ORDER BY date"
    over_recent_weeks = f"OVER ({weekday_window} ROWS BETWEEN {HISTORY_WEEKS} PRECEDING AND 1 PRECEDING)"
    level_expr = (
        "percentile(try_divide(actual, weekday_factor), 0.5)"
        " OVER (PARTITION BY zone_id ORDER BY date ROWS BETWEEN 27 PRECEDING AND 7 PRECEDING)"
    )
    return (
        time_series.join(weekday_factors, "weekday", "left")
        .fillna({"weekday_factor": 1.0})
        .selectExpr(
            "*",
            f"lag(actual, 1, 0) OVER ({weekday_window}) AS week_before",
            f"coalesce(percentile(actual, 0.5) {over_recent_weeks}, 0) AS same_weekday",
            f"coalesce({level_expr}, 0) AS level",
            f"count(*) {over_recent_weeks} AS weeks",
        )
    )


def _fit_blend_weights(examples: DataFrame) -> list[float]:
    """Fit the blend weights with a Huber regression on the residuals of the uniform blend.

    Rows are scaled by Poisson noise so that no single zone dominates, and are down-weighted when
    they have fewer weeks of history. Zero-residual pseudo-observations shrink the corrections
    towards zero, so the model can be fitted on a history of any length.
    """
    noise_scale = f"(sqrt(1 + level) * pow({HISTORY_WEEKS} / weeks, 2))"
    residual = f"actual - {_UNIFORM_WEIGHT}D * ({' + '.join(FEATURES.values())})"
    scaled_df = examples.select(
        feature_vector(
            {
                name: f"{expression} / {noise_scale}"
                for name, expression in FEATURES.items()
            }
        ),
        expr(f"({residual}) / {noise_scale} AS label"),
    )
    prior_features = {
        name: f"if(id = {i}, sqrt({PRIOR_EVENTS}), 0)"
        for i, name in enumerate(FEATURES)
    }
    feature_indices = examples.sparkSession.range(0, len(FEATURES), 1, 1)
    prior_df = feature_indices.select(feature_vector(prior_features), lit(0.0))
    model = LinearRegression(loss="huber", fitIntercept=False).fit(
        scaled_df.union(prior_df)
    )
    corrections = model.coefficients.toArray().tolist()
    return [
        round(_UNIFORM_WEIGHT + correction, WEIGHT_DIGITS) for correction in corrections
    ]
