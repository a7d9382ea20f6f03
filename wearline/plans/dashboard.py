"""Dashboard job: builds the data for every view from raw in-service telemetry text and its label file."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wearline.models.model import RulModel
from wearline.operators import dashboard
from wearline.operators.features import build_latest_features
from wearline.operators.labels import label_in_service, compute_service_lifetimes
from wearline.plans.telemetry import quarantine
from wearline.session import run_concurrently
from wearline.sources import filesystem
from wearline.sources.files import write_json, write_parquet
from wearline.sources.text import (
    read_label_text,
    read_telemetry_text,
    get_rejected_lines,
    get_valid_readings,
)
from wearline.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Selection:
    """The engine to plot (by default the first labelled one) and the filters to apply to the readings."""

    engine_id: int | None = None
    priorities: Sequence[str] = dashboard.DEFAULT_PRIORITIES
    cycle_range: tuple[int, int] = dashboard.DEFAULT_CYCLE_RANGE


def refresh_dashboard(
    spark: SparkSession,
    input_dir: str,
    label_path: str,
    output_dir: str,
    model_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Overwrite all dashboard outputs, including those of :func:`refresh_drilldown`, and return the engine summary."""
    with scratch_scope(spark):
        return publish_dashboard(
            *_read_text_inputs(spark, input_dir, label_path),
            output_dir,
            model_dir,
            selection,
        )


def refresh_drilldown(
    spark: SparkSession,
    input_dir: str,
    label_path: str,
    output_dir: str,
    model_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Overwrite and return ``engine_cards``; overwrite ``engine_curve`` and ``filtered_readings`` for the selection.

    Every labelled engine has a card, regardless of the selection. It shows the saved model's prediction for the
    latest reading, falling back to the mean remaining useful life (RUL) if there is no model.
    """
    with scratch_scope(spark):
        return publish_drilldown(
            *_read_text_inputs(spark, input_dir, label_path),
            output_dir,
            model_dir,
            selection,
        )


def publish_dashboard(
    parsed_df: DataFrame,
    labels_df: DataFrame,
    output_dir: str,
    model_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Write the outputs of :func:`refresh_dashboard` from already parsed lines and labels."""
    readings_df = get_valid_readings(parsed_df)
    lifetimes_df = materialize(compute_service_lifetimes(parsed_df, labels_df), "lives")
    summary_df = dashboard.summarize_fleet(lifetimes_df)

    def write_readings_and_histogram() -> None:
        labelled_df = write_parquet(
            labelled_readings(readings_df, lifetimes_df),
            output_dir,
            "labelled_readings",
        )
        run_concurrently(
            parsed_df.sparkSession,
            lambda: write_json(
                dashboard.rul_histogram(labelled_df), output_dir, "rul_histogram"
            ),
            lambda: write_parquet(
                dashboard.get_latest_readings(labelled_df),
                output_dir,
                "latest_readings",
            ),
        )

    written_df, *_ = run_concurrently(
        parsed_df.sparkSession,
        lambda: write_parquet(summary_df, output_dir, "engine_summary"),
        write_readings_and_histogram,
        lambda: write_json(
            dashboard.compute_service_roi(summary_df), output_dir, "headline"
        ),
        lambda: write_json(
            dashboard.risk_heatmap(summary_df), output_dir, "risk_heatmap"
        ),
        lambda: _write_drilldown(
            parsed_df, lifetimes_df, output_dir, model_dir, selection
        ),
    )
    return written_df


def publish_drilldown(
    parsed_df: DataFrame,
    labels_df: DataFrame,
    output_dir: str,
    model_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Write the outputs of :func:`refresh_drilldown` from already parsed lines and labels."""
    lifetimes_df = materialize(compute_service_lifetimes(parsed_df, labels_df), "lives")
    return _write_drilldown(parsed_df, lifetimes_df, output_dir, model_dir, selection)


def labelled_readings(readings_df: DataFrame, lifetimes_df: DataFrame) -> DataFrame:
    """Return the readings of labelled engines with ``max_cycle``, ``final_rul`` and ``rul`` added."""
    labelled_df = label_in_service(readings_df, lifetimes_df).filter("rul IS NOT NULL")
    return labelled_df.select(*readings_df.columns, "max_cycle", "final_rul", "rul")


def report_unlabelled(lifetimes_df: DataFrame, output_dir: str) -> int:
    """Quarantine unlabelled engines, then log and return their total reading count."""
    unlabelled_df = lifetimes_df.filter("final_rul IS NULL").select(
        "engine_id", "n_rows"
    )
    written_df = write_parquet(
        unlabelled_df, f"{output_dir}/quarantine", "unlabelled_engines"
    )
    n_engines, n_rows = written_df.selectExpr(
        "count(*)", "coalesce(sum(n_rows), 0)"
    ).first()
    log.info("%d readings of %d engines have no label", n_rows, n_engines)
    return n_rows


def _read_text_inputs(
    spark: SparkSession, input_dir: str, label_path: str
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: read_telemetry_text(spark, input_dir),
        lambda: read_label_text(spark, label_path),
    )


def _write_drilldown(
    parsed_df: DataFrame,
    lifetimes_df: DataFrame,
    output_dir: str,
    model_dir: str | None,
    selection: Selection,
) -> DataFrame:
    spark = parsed_df.sparkSession
    readings_df = get_valid_readings(parsed_df)
    summary_df = dashboard.summarize_fleet(lifetimes_df)

    def build_cards() -> DataFrame:
        latest_df = build_latest_features(readings_df)
        if model_dir and filesystem.list_commit_ids(spark, model_dir):
            return dashboard.build_live_cards(
                summary_df, RulModel.load(spark, model_dir).predict(latest_df)
            )
        log.log(
            logging.WARNING if model_dir else logging.INFO,
            "no saved model: cards show the mean remaining life",
        )
        return dashboard.build_live_cards(
            summary_df, latest_df.selectExpr("*", "double(null) AS predicted_rul")
        )

    def build_curve() -> DataFrame:
        return dashboard.engine_rul_trend(readings_df, summary_df, selection.engine_id)

    filtered_df = dashboard.filter_fleet(
        readings_df, lifetimes_df, selection.priorities, selection.cycle_range
    )
    written_df, *_ = run_concurrently(
        spark,
        lambda: write_parquet(build_cards(), output_dir, "engine_cards"),
        lambda: write_parquet(build_curve(), output_dir, "engine_curve"),
        lambda: write_parquet(filtered_df, output_dir, "filtered_readings"),
        lambda: quarantine(get_rejected_lines(parsed_df), output_dir, "service_lines"),
        lambda: report_unlabelled(lifetimes_df, output_dir),
    )
    return written_df
