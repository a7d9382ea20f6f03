"""Model scoring functions, which differ in how they handle missing features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from wearline.functions.values import clamp_rul, fallback_rul
from wearline.models.model import RulModel
from wearline.operators.features import build_latest_features
from wearline.operators.forecasts import with_risk_level
from wearline.sources.requests import (
    expand_vector_columns,
    with_defaults,
    with_first_missing_feature,
)


def score_latest_readings(model: RulModel, telemetry: DataFrame) -> DataFrame:
    """Score each engine's latest reading, imputing missing features with their training mean."""
    return with_risk_level(model.predict(build_latest_features(telemetry)))


def score_entries(model: RulModel, entries: DataFrame) -> DataFrame:
    """Score request entries, filling missing features with the default value before scaling."""
    return with_risk_level(model.predict(with_defaults(entries, model.features)))


def score_complete_entries(model: RulModel, entries: DataFrame) -> DataFrame:
    """Score complete request entries, clamping negative predictions to zero.

    Incomplete entries get a ``missing_feature`` and a null prediction.
    """
    prediction = when(col("missing_feature").isNull(), clamp_rul(col("predicted_rul")))
    return model.predict(
        with_first_missing_feature(entries, model.features)
    ).withColumn("predicted_rul", prediction)


def score_vectors(model: RulModel, validated_requests: DataFrame) -> DataFrame:
    """Return one response per feature vector request. Those with a ``problem`` are rejected with a null prediction."""
    return model.predict(expand_vector_columns(validated_requests)).selectExpr(
        "request_id",
        "unit_number",
        "problem IS NULL AS accepted",
        "if(problem IS NULL, predicted_rul, null) AS predicted_rul",
    )


def build_fallback_responses(requests: DataFrame) -> DataFrame:
    """Build responses in the :func:`score_vectors` format using the fallback rule, which ignores feature values."""
    accepted = expr("unit_number IS NOT NULL AND features IS NOT NULL")
    prediction = when(accepted, fallback_rul(col("unit_number")))
    return requests.select(
        "request_id",
        "unit_number",
        accepted.alias("accepted"),
        prediction.alias("predicted_rul"),
    )
