"""Test every CLI command in sequence. Later commands depend on the outputs of earlier ones."""

import shlex

import pytest

from tests.samples import (
    make_edge_case_tables,
    line_of,
    make_small_fleet,
    write_tables,
    write_text,
)
from tests.support import read_csv_records, restore_settings
from wearline import cli
from wearline.models.model import RulModel
from wearline.models.settings import ForestSettings
from wearline.session import SESSION_DEFAULTS

TINY_FOREST_ARGS = "--trees 2 --max-depth 2"
FEATURES_ARGS = "--features {made}/ml_features"

# Maps each command line to an output path that it must write.
COMMANDS = {
    "ingest-and-report --input {raw} --output {out}": "fleet_risk",
    "load --input {raw} --output {out}": "engine_telemetry",
    "merge --input {data}/telemetry_updates.parquet --output {made}": "{made}/quarantine/updates",
    "report --output {made}": "{made}/degradation_trends",
    "sql --query 'SELECT count(*) AS n FROM engine_telemetry' --output {made} --name size": "{made}/reports/size",
    "refresh-after-delivery --input {data}/telemetry_updates.parquet --output {made}": "{made}/delivery_effects",
    "refresh-dashboard --input {raw} --labels {labels} --output {out}": "risk_heatmap",
    "refresh-drilldown --input {raw} --labels {labels} --output {out} --model {model} --engine 3": "engine_curve",
    f"train {FEATURES_ARGS} --model {{made}}/by_engine --output {{out}} --single-fit --split-by engine_id {TINY_FOREST_ARGS}": (
        "fleet_predictions"
    ),
    "retrain --input {data}/telemetry_updates.parquet --model {made}/by_engine --output {made}": "{made}/promotion",
    f"train {FEATURES_ARGS} --model {{out}}/model --output {{out}} {TINY_FOREST_ARGS}": "model/metrics",
    f"train-boosted {FEATURES_ARGS} --model {{out}}/model --output {{out}} {TINY_FOREST_ARGS}": "boosted_predictions",
    f"train-positional --input {{data}}/train_telemetry.parquet --model {{out}} {TINY_FOREST_ARGS}": "version=1",
    f"validate-by-engine {FEATURES_ARGS} --output {{out}} {TINY_FOREST_ARGS}": "fold_errors",
    f"tune {FEATURES_ARGS} --model {{out}} --trees 1": "tuning",
    f"eliminate-sensors {FEATURES_ARGS} --model {{out}} --trees 1 --max-depth 1": "elimination",
    "score-requests --input {data}/fleet_requests.parquet --model {model} --output {out} --strict": "strict_responses",
    "score-positional --input {data}/vector_requests.parquet --model {out}/none --output {out}": "vector_responses",
    "score-fleet --input {service} --labels {labels} --model {model} --output {out}": "current_predictions",
    "stream-lines --input {raw} --output {out}": "engine_telemetry",
    "stream-fleet-risk --input {data}/train_telemetry.parquet --output {out}": "fleet_risk",
    "stream-latest --input {service} --output {out}": "latest_readings",
    "stream-features --input {service} --output {out}": "rolling_features",
    "stream-predictions --input {service} --model {model} --output {out}": "current_predictions",
    "stream-requests --input {data}/fleet_requests.parquet --model {model} --output {out}": "responses",
    "stream-daily-counts --input {data}/forecast_log.parquet --output {out}": "daily_risk_counts",
    "stream-escalations --input {data}/forecast_log.parquet --output {out}": "escalations",
    "query maintenance_worklist --data {data} --output {out} --format json": "reports/maintenance_worklist",
    f"query feature_importance --data {{data}} --output {{out}} {TINY_FOREST_ARGS}": "queries/feature_importance/model",
    "query score_fleet_requests --data {data} --output {out} --model {model}": "queries/score_fleet_requests",
}


@pytest.fixture(scope="module")
def paths(spark, tmp_path_factory):
    """Yield input and ``run-all`` output paths, then restore the Spark settings that the commands change."""
    root = tmp_path_factory.mktemp("cli")
    write_text(root / "raw/a.txt", map(line_of, make_small_fleet()))
    write_text(root / "labels.txt", map(str, range(20)))
    original_conf = {key: spark.conf.get(key, None) for key in SESSION_DEFAULTS}
    cli.main(
        shlex.split(
            f"run-all --input {root}/raw --output {root}/made {TINY_FOREST_ARGS}"
        )
    )
    yield {
        "raw": root / "raw",
        "labels": root / "labels.txt",
        "data": write_tables(root, make_edge_case_tables()),
        "service": root / "test_telemetry.parquet",
        "made": root / "made",
        "model": root / "made/model",
    }
    restore_settings(spark, original_conf)


def test_model_options_override_only_specified_settings(spark, paths):
    assert RulModel.load(spark, str(paths["model"])).settings == ForestSettings(
        trees=2, max_depth=2
    )


@pytest.mark.parametrize(
    ("command", "written"),
    COMMANDS.items(),
    ids=[command.split()[0] for command in COMMANDS],
)
def test_command_writes_output_and_prints_preview(
    paths, tmp_path, capsys, command, written
):
    cli.main(shlex.split(command.format(out=tmp_path, **paths)))

    assert any((tmp_path / written.format(**paths)).rglob("part-*"))
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines()) > 1
    )


def test_queries_apply_engine_band_and_cycle_filters(paths, tmp_path):
    for query in (
        "engine_rul_trend --engine 4",
        "filter_fleet --bands 'High Risk' --cycles 3 5",
    ):
        cli.main(
            shlex.split(f"query {query} --data {paths['data']} --output {tmp_path}")
        )

    def read_report_keys(name: str) -> set[tuple[str, str]]:
        return {
            (record["engine_id"], record["cycle"])
            for record in read_csv_records(tmp_path / "reports" / name)
        }

    assert read_report_keys("engine_rul_trend") == {("4", "1"), ("4", "3")}
    assert read_report_keys("filter_fleet") == {("2", "3")}
