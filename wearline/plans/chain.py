"""A resumable pipeline that runs the data job followed by the model job."""

import logging
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wearline.functions.bands import RISK_LEVEL
from wearline.models.model import RulModel
from wearline.models.settings import FULL_FOREST, ForestSettings
from wearline.operators.metrics import rmse
from wearline.plans import ingest, telemetry, training
from wearline.sources import filesystem
from wearline.sources.files import write_parquet
from wearline.workspace import scratch_scope

log = logging.getLogger(__name__)


def run_fleet_status_pipeline(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Load telemetry, build features, train and predict. Return the output of :func:`compute_fleet_status`.

    Stages exchange data only through files. A rerun skips stages already completed with the same input and settings.
    """
    feature_dir = f"{output_dir}/{ingest.FEATURE_FILE_NAME}"
    model_dir = f"{output_dir}/model"
    load_features = cache(lambda: training.parse_feature_file(spark, feature_dir))

    def predict() -> None:
        predictions_df = training.predict_fleet(
            load_features(), RulModel.load(spark, model_dir), output_dir
        )
        write_parquet(compute_fleet_status(predictions_df), output_dir, "fleet_status")

    stages = {
        f"load {_fingerprint_input(spark, input_dir)}": lambda: telemetry.load_telemetry(
            spark, input_dir, output_dir
        ),
        "features": lambda: ingest.write_feature_file(
            telemetry.get_telemetry_table(spark, output_dir), output_dir
        ),
        f"train {settings}": lambda: training.train_model(
            load_features(), model_dir, settings
        ),
        "predict": predict,
    }
    with scratch_scope(spark):
        _resume_stages(spark, f"{output_dir}/_finished_stages", stages)
    return spark.read.parquet(f"{output_dir}/fleet_status")


def compute_fleet_status(predictions_df: DataFrame) -> DataFrame:
    """Summarize each engine's lifetime, prediction error and prediction counts by risk level."""
    return predictions_df.groupBy("engine_id").agg(
        expr("count(*) AS n_rows"),
        expr("max(cycle) AS total_cycles"),
        expr("avg(rul) AS mean_rul"),
        rmse().alias("rmse"),
        *(
            expr(f"count_if(risk_level = '{level}') AS {level.lower()}_rows")
            for level in RISK_LEVEL.names
        ),
        expr("count_if(risk_level IS NULL) AS unbanded_rows"),
    )


def _resume_stages(
    spark: SparkSession,
    checkpoint_path: str,
    stages: Mapping[str, Callable[[], object]],
) -> None:
    """Resume from the first stage whose description does not match its line in the checkpoint file."""
    completed = (
        filesystem.read_text(spark, checkpoint_path).splitlines()
        if filesystem.exists(spark, checkpoint_path)
        else []
    )
    for index, (description, run_stage) in enumerate(stages.items()):
        if completed[index : index + 1] == [description]:
            log.info("already finished: %s", description)
            continue
        # Invalidate this stage and all later ones first: their outputs are stale as soon as it starts.
        del completed[index:]
        filesystem.write_text(spark, checkpoint_path, "\n".join(completed))
        run_stage()
        completed.append(description)
        filesystem.write_text(spark, checkpoint_path, "\n".join(completed))


def _fingerprint_input(spark: SparkSession, input_dir: str) -> str:
    """Return a fingerprint that changes when a file is added, removed or rewritten. Reads only file metadata."""
    files_df = spark.read.format("binaryFile").load(input_dir)
    n_files, digest = files_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{n_files} files {digest}"
