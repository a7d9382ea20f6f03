"""Jobs that merge a delivery of corrected and new readings, then refresh reports and features or retrain the model."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructType

from wearline.models.model import RulModel
from wearline.operators import fleet
from wearline.operators.features import training_features
from wearline.operators.labels import IS_USABLE
from wearline.operators.metrics import rmse
from wearline.plans import ingest, telemetry, training
from wearline.schema import FEATURE_FILE_SCHEMA, READING_KEYS, TELEMETRY_SCHEMA
from wearline.session import create_small_dataframe
from wearline.sources import filesystem
from wearline.sources.files import read_csv, write_json, write_parquet
from wearline.sources.stored import MultipartTable
from wearline.workspace import materialize, scratch_scope

_PROMOTION_DECISION_SCHEMA = (
    "test_rows bigint, current_rmse double, candidate_rmse double, promoted boolean"
)

log = logging.getLogger(__name__)


def refresh_after_delivery(delivery_df: DataFrame, output_dir: str) -> DataFrame:
    """Merge a delivery into the outputs of the data job, and rewrite its reports and feature file.

    Writes and returns ``delivery_effects``: per-engine statistics of the refreshed files, with the maintenance
    priority before and after. An interrupted refresh is safe to rerun and still compares against the report from
    before the first attempt.
    """
    spark = delivery_df.sparkSession
    commit_dir = f"{output_dir}/_refreshes"
    refresh_id = len(filesystem.list_commit_ids(spark, commit_dir)) + 1
    priority_snapshots = MultipartTable(
        spark,
        f"{output_dir}/earlier_priorities",
        "engine_id bigint, lean_priority string",
    )
    if refresh_id not in priority_snapshots.parts():
        priority_snapshots.write_part(_read_fleet_risk(spark, output_dir), refresh_id)

    merged_df = telemetry.merge_updates(delivery_df, output_dir)
    ingest.write_reports(telemetry.get_telemetry_table(spark, output_dir), output_dir)

    features_df = read_csv(
        spark,
        f"{output_dir}/{ingest.FEATURE_FILE_NAME}",
        StructType.fromDDL(FEATURE_FILE_SCHEMA),
    )
    trends_df = read_csv(
        spark,
        f"{output_dir}/degradation_trends",
        fleet.compute_degradation_trends(merged_df).schema,
        one_line=True,
    )
    per_engine_dfs = [
        features_df.groupBy("engine_id").agg(
            expr("count(*) AS feature_rows"),
            expr("avg(rul) AS mean_rul"),
            expr("avg(sensor_4_rolling_mean) AS avg_smoothed_pressure"),
        ),
        delivery_df.filter(IS_USABLE)
        .groupBy("engine_id")
        .agg(expr("count(DISTINCT cycle) AS cycles_delivered")),
        trends_df.groupBy("engine_id").agg(expr("count(*) AS trend_rows")),
        priority_snapshots.read_parts([refresh_id]).selectExpr(
            "engine_id", "lean_priority AS old_priority"
        ),
        _read_fleet_risk(spark, output_dir).selectExpr(
            "engine_id", "lean_priority AS new_priority"
        ),
    ]
    joined_df = reduce(
        lambda left, right: left.join(right, "engine_id", "left"), per_engine_dfs
    )
    effects_df = joined_df.fillna(0, ["cycles_delivered", "trend_rows"]).select(
        *(
            "engine_id",
            "cycles_delivered",
            "feature_rows",
            "mean_rul",
            "avg_smoothed_pressure",
            "trend_rows",
        ),
        *("old_priority", "new_priority"),
    )
    written_df = write_parquet(effects_df, output_dir, "delivery_effects")
    filesystem.commit(spark, commit_dir, refresh_id)
    return written_df


def retrain_and_promote(
    delivery_df: DataFrame, output_dir: str, model_dir: str
) -> DataFrame:
    """Merge a delivery, fit a candidate with the saved model's settings, and promote it only if its test RMSE is lower.

    The saved model must hold out whole engines (``split_by="engine_id"``). The candidate then holds out the same
    engines plus a fraction of the new ones, so neither model is evaluated on an engine it was trained on. Writes both
    RMSEs and the decision to ``promotion``, and returns every merged reading with both predictions.
    """
    spark = delivery_df.sparkSession
    current_model = RulModel.load(spark, model_dir)
    if current_model.settings.split_by != "engine_id":
        raise ValueError(
            f"the model in {model_dir} has seen every engine, so none is left to compare on"
        )
    telemetry.merge_updates(delivery_df, output_dir)
    with scratch_scope(spark):
        base_cols = ("origin", *READING_KEYS, "rul")
        merged_df = telemetry.get_telemetry_table(spark, output_dir).map_ranges(
            partial(training_features, carry=["origin"])
        )
        features_df = materialize(
            merged_df.select(*base_cols, *current_model.features), "features"
        )
        candidate_model = training.fit_model(
            features_df.drop("origin"), current_model.settings
        )
        scored_df = candidate_model.predict(
            current_model.predict(features_df).withColumnRenamed(
                "predicted_rul", "current_rul"
            )
        )
        comparison_df = scored_df.select(
            *base_cols,
            current_model.settings.split().alias("split"),
            "current_rul",
            expr("predicted_rul AS candidate_rul"),
        )
        comparison_df = write_parquet(comparison_df, output_dir, "compared_predictions")

    metrics = (
        comparison_df.filter("split = 'test'")
        .agg(count("*"), rmse("current_rul"), rmse("candidate_rul"))
        .first()
    )
    _, current_rmse, candidate_rmse = metrics
    promoted = candidate_rmse is not None and (
        current_rmse is None or candidate_rmse < current_rmse
    )
    write_json(
        create_small_dataframe(
            spark, [(*metrics, promoted)], _PROMOTION_DECISION_SCHEMA
        ),
        output_dir,
        "promotion",
    )
    log.info(
        "test RMSE %s against the saved model's %s; promoted: %s",
        candidate_rmse,
        current_rmse,
        promoted,
    )
    if promoted:
        candidate_model.save(spark, model_dir)
    return comparison_df.withColumn("promoted", lit(promoted))


def _read_fleet_risk(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = fleet.fleet_risk(
        fleet.build_wear_profiles(create_small_dataframe(spark, [], TELEMETRY_SCHEMA))
    ).schema
    return read_csv(spark, f"{output_dir}/fleet_risk", schema, one_line=True)
