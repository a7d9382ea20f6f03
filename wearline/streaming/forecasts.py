"""Streaming jobs over served forecasts: daily counts by risk level and per-engine risk escalations."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import coalesce, expr, lag, lit, when

from wearline.functions.bands import RISK_LEVEL
from wearline.functions.values import finite_or_null
from wearline.operators.labels import IS_USABLE
from wearline.sources.stored import TOMBSTONE_COL, KeyedTable
from wearline.streaming.job import StreamJob, deduplicate_stream
from wearline.streaming.revisions import IS_NEW_COLUMN, SeriesHistory

_FORECAST_KEYS_DDL = "forecast_id bigint, engine_id bigint, cycle bigint"
_OUTCOMES = (*RISK_LEVEL.names, "Unbanded", "Failed")


class DailyRiskCounts(StreamJob):
    """Counts deduplicated forecasts by the day they were served. There is no watermark, so late data is never dropped."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        counts_ddl = ", ".join(f"n_{outcome.lower()} bigint" for outcome in _OUTCOMES)
        self.days = KeyedTable(
            spark,
            f"{folder}/daily_risk_counts",
            f"served_day date, n_forecasts bigint, {counts_ddl}",
            "served_day",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        fallback_outcome = when(
            finite_or_null("predicted_rul").isNull(), "Failed"
        ).otherwise("Unbanded")
        served_df = stream.filter("served_at IS NOT NULL").select(
            "forecast_id",
            expr("date(served_at) AS served_day"),
            coalesce(RISK_LEVEL.name_of("predicted_rul"), fallback_outcome).alias(
                "outcome"
            ),
        )
        count_exprs = [
            expr(f"count_if(outcome = '{outcome}') AS n_{outcome.lower()}")
            for outcome in _OUTCOMES
        ]
        by_day = deduplicate_stream(served_df, "forecast_id").groupBy("served_day")
        return by_day.agg(expr("count(*) AS n_forecasts"), *count_exprs)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class RiskEscalations(StreamJob):
    """Tracks forecasts with a higher risk level than the same engine's previous forecast.

    A late forecast is inserted in cycle order, which can add an escalation or retract that of the next forecast.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._history = SeriesHistory(
            spark,
            folder,
            f"{_FORECAST_KEYS_DDL}, predicted_rul double",
            "forecast_id",
            reach=1,
        )
        self.escalations = KeyedTable(
            spark,
            f"{folder}/escalations",
            f"{_FORECAST_KEYS_DDL}, previous_level string, risk_level string",
            "forecast_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        banded_df = stream.filter(IS_USABLE).filter(
            RISK_LEVEL.rank_of("predicted_rul").isNotNull()
        )
        return banded_df.select("forecast_id", "engine_id", "cycle", "predicted_rul")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
            return {"previous_rul": lag("predicted_rul").over(window)}

        # An engine with no previous forecast defaults to the lowest risk level.
        previous_rank = coalesce(
            RISK_LEVEL.rank_of("previous_rul"), lit(len(RISK_LEVEL.names))
        )
        changes = self._history.revise(batch, batch_id, build_lag_columns).withColumns(
            {
                "previous_level": RISK_LEVEL.name_of("previous_rul"),
                "risk_level": RISK_LEVEL.name_of("predicted_rul"),
                TOMBSTONE_COL: RISK_LEVEL.rank_of("predicted_rul") >= previous_rank,
            }
        )
        self.escalations.upsert(
            changes.filter(f"NOT ({TOMBSTONE_COL} AND {IS_NEW_COLUMN})"), batch_id
        )

    def result(self) -> DataFrame:
        return self.escalations.read()
