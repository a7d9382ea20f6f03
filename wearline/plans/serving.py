"""Batch scoring of JSON requests, positional vector requests and in-service telemetry with a saved model."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.models import scoring
from wearline.models.model import RulModel
from wearline.operators.features import build_latest_features, build_unlabelled_features
from wearline.operators.forecasts import count_by_risk_level, with_error_and_risk
from wearline.operators.labels import label_in_service, compute_service_lifetimes
from wearline.plans.telemetry import quarantine
from wearline.schema import MODEL_FEATURES, VECTOR_FEATURES
from wearline.sources import requests as request_source
from wearline.sources.files import write_json, write_lines, write_parquet
from wearline.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


def ingest_fleet_requests(
    requests: DataFrame, output_dir: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Deduplicate and parse requests, and quarantine the invalid ones."""
    parsed_df = materialize(
        request_source.parse_bodies(
            request_source.deduplicate_requests(requests), features
        ),
        "requests",
    )
    quarantine(
        request_source.get_rejected_requests(parsed_df), output_dir, "fleet_requests"
    )
    return parsed_df


def ingest_vector_requests(requests: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate and validate vector requests, and quarantine the malformed ones."""
    validated_df = request_source.validate_vectors(
        request_source.deduplicate_requests(requests)
    )
    quarantine(
        validated_df.filter("problem IS NOT NULL"), output_dir, "vector_requests"
    )
    return validated_df


def score_fleet_requests(
    requests: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Score every entry of the valid requests. Each response records the features that were used."""
    model = RulModel.load(requests.sparkSession, model_dir)
    with scratch_scope(requests.sparkSession):
        entries_df = request_source.explode_request_entries(
            ingest_fleet_requests(requests, output_dir, model.features)
        )
        return write_json(
            scoring.score_entries(model, entries_df), output_dir, "fleet_responses"
        )


def score_requests_strictly(
    requests: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Score only entries that provide every feature. The others are returned unscored and also quarantined."""
    model = RulModel.load(requests.sparkSession, model_dir)
    with scratch_scope(requests.sparkSession):
        entries_df = request_source.explode_request_entries(
            ingest_fleet_requests(requests, output_dir, model.features)
        )
        scored_df = scoring.score_complete_entries(model, entries_df)
        quarantine(
            scored_df.filter("missing_feature IS NOT NULL").drop("predicted_rul"),
            output_dir,
            "refused_entries",
        )
        responses_df = scored_df.select(
            *request_source.ENTRY_KEYS, "missing_feature", "predicted_rul"
        )
        return write_json(responses_df, output_dir, "strict_responses")


def score_vector_requests(
    requests: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Score vector requests with the saved model, or with the fallback rule if there is no model."""
    try:
        model = RulModel.load(requests.sparkSession, model_dir)
    except FileNotFoundError:
        log.warning("no model in %s: answering with the stand-by rule", model_dir)
        responses_df = scoring.build_fallback_responses(requests).distinct()
    else:
        if model.features != VECTOR_FEATURES:
            raise ValueError(
                f"the model in {model_dir} was not trained on the positional features"
            )
        responses_df = scoring.score_vectors(
            model, ingest_vector_requests(requests, output_dir)
        )
    return write_json(responses_df, output_dir, "vector_responses")


def write_scoring_requests(telemetry_df: DataFrame, output_dir: str) -> DataFrame:
    """Write a scoring request for each engine's latest reading, one JSON body per line."""
    requests = materialize(
        request_source.build_bodies(build_latest_features(telemetry_df)), "bodies"
    )
    write_lines(requests.select("body"), output_dir, "scoring_requests")
    return requests


def score_service_fleet(
    telemetry_df: DataFrame, labels_df: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite ``current_predictions`` with one prediction per engine, joined to its label if it has one."""
    scored_df = scoring.score_latest_readings(
        RulModel.load(telemetry_df.sparkSession, model_dir), telemetry_df
    )
    predictions_df = scored_df.join(labels_df, "engine_id", "left").select(
        "engine_id", "reading_id", "cycle", "final_rul", "predicted_rul", "risk_level"
    )
    return write_parquet(predictions_df, output_dir, "current_predictions")


def build_service_features(telemetry_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Build the model features for every in-service reading, with its true ``rul`` where the engine has a label."""
    features_df = build_unlabelled_features(telemetry_df)
    return label_in_service(
        features_df, compute_service_lifetimes(telemetry_df, labels_df)
    ).select(*features_df.columns, "rul")


def score_service_history(
    features_df: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Write a prediction for every row from :func:`build_service_features`, plus row counts by risk level."""
    model = RulModel.load(features_df.sparkSession, model_dir)
    scored_df = with_error_and_risk(model.predict(features_df)).drop(*model.features)
    predictions_df = write_parquet(scored_df, output_dir, "service_predictions")
    write_json(
        count_by_risk_level(predictions_df), output_dir, "service_risk_level_counts"
    )
    return predictions_df
