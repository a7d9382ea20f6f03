"""Streaming inference for JSON scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from wearline.models.model import RulModel
from wearline.models.scoring import score_entries
from wearline.schema import FLEET_REQUESTS_SCHEMA, double_columns_ddl
from wearline.session import run_concurrently
from wearline.sources.requests import (
    parse_bodies,
    get_rejected_requests,
    explode_request_entries,
)
from wearline.sources.stored import MultipartTable
from wearline.streaming.job import StreamJob, deduplicate_stream
from wearline.workspace import materialize


class RequestScoring(StreamJob):
    """Scores each request exactly once with the saved model and quarantines invalid bodies."""

    def __init__(self, spark: SparkSession, folder: str, model_dir: str) -> None:
        super().__init__(spark, folder)
        self.model = RulModel.load(spark, model_dir)
        schema = f"""request_id bigint, entry_no int, engine_id bigint, cycle bigint, {double_columns_ddl(self.model.features)},
                     n_defaulted int, predicted_rul double, risk_level string"""
        self.responses = MultipartTable(spark, f"{folder}/responses", schema)
        self.quarantine = MultipartTable(
            spark, f"{folder}/quarantine", FLEET_REQUESTS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_bodies(
            deduplicate_stream(stream, "request_id"), self.model.features
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch, "requests")
        run_concurrently(
            self.spark,
            lambda: self.responses.write_part(
                score_entries(self.model, explode_request_entries(parsed_df)), batch_id
            ),
            lambda: self.quarantine.write_part(
                get_rejected_requests(parsed_df), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.responses.read()
