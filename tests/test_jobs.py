"""End-to-end tests for the batch jobs. The corrupted lines and request bodies are synthetic."""

import logging
from dataclasses import replace

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import col, collect_set, input_file_name, regexp_extract

from tests.samples import (
    SMALL_FOREST,
    make_edge_case_tables,
    make_df,
    line,
    line_of,
    readings,
    make_small_fleet,
    write_tables,
    write_text,
)
from tests.support import assert_same_rows, read_csv_records, read_json_records
from wearline.models.model import RulModel
from wearline.plans import dashboard, delivery, serving, telemetry, training
from wearline.queries import features
from wearline.schema import (
    FLEET_REQUESTS_SCHEMA,
    MODEL_FEATURES,
    VECTOR_REQUESTS_SCHEMA,
)
from wearline.sources import filesystem
from wearline.sources.files import read_feature_file, write_csv
from wearline.sources.text import read_label_text

TABLES = make_edge_case_tables()


def crash(*_):
    raise OSError("simulated crash")


def make_telemetry_lines(lifetimes: dict[int, int]) -> list[str]:
    """Build telemetry lines with consecutive cycles and every channel set to the cycle number."""
    return [
        line(engine, cycle, cycle)
        for engine, n_cycles in lifetimes.items()
        for cycle in range(1, n_cycles + 1)
    ]


def read_quarantined_rows(spark, folder, name: str, *columns: str) -> list[tuple]:
    return sorted(
        map(
            tuple,
            spark.read.parquet(str(folder / "quarantine" / name))
            .select(*columns)
            .collect(),
        )
    )


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    out = str(tmp_path)
    stored = telemetry.store_telemetry(
        make_df(spark, readings({1: [1, 2, 2], 2: [1, 1, 5]})), out
    ).collect()
    updates = make_df(spark, readings({1: [2, 2, 4], 3: [9], None: [7]}))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "commit", crash)
        telemetry.merge_updates(updates, out)
    assert_same_rows(telemetry.get_telemetry_table(spark, out).read().collect(), stored)

    merged = telemetry.merge_updates(updates, out).collect()
    assert sorted(
        (row.engine_id, row.cycle, row.origin, row.rul) for row in merged
    ) == [
        (1, 1, "stored", 3),
        (1, 2, "update", 2),
        (1, 4, "update", 0),
        (2, 1, "stored", 4),
        (2, 1, "stored", 4),
        (2, 5, "stored", 0),
        (3, 9, "update", 0),
    ]
    assert_same_rows(telemetry.merge_updates(updates, out).collect(), merged)
    assert read_quarantined_rows(spark, tmp_path, "updates", "engine_id", "cycle") == [
        (None, 7)
    ]


def test_single_engine_update_rewrites_only_affected_range(spark, tmp_path):
    stored = telemetry.store_telemetry(
        make_df(spark, make_small_fleet()), str(tmp_path)
    )
    ranges = stored.groupBy(regexp_extract(input_file_name(), "range=\\d+", 0)).agg(
        collect_set("engine_id")
    )
    [affected_range] = [name for name, engines in ranges.collect() if 12 in engines]

    merged = telemetry.merge_updates(
        make_df(spark, readings({12: [1, 500]})), str(tmp_path)
    )

    before = set(stored.inputFiles())
    after = set(merged.inputFiles())
    assert len(before & after) >= 7 and all(
        f"/{affected_range}/" in path for path in before ^ after
    )
    assert_same_rows(
        merged.where("engine_id <> 12").collect(),
        stored.where("engine_id <> 12").collect(),
    )
    assert merged.where("engine_id = 12 AND rul = 500 - cycle").count() == 100


def test_sql_report_round_trips_results_and_rejects_unsafe_input(spark, tmp_path):
    out = str(tmp_path)
    telemetry.store_telemetry(make_df(spark, readings({1: [1, 2, 4]})), out)
    query = """WITH lives AS (SELECT max(RUL) AS longest FROM engine_telemetry)
               SELECT longest, ' a "b",\\nc' AS note, '' AS blank, string(null) AS nothing FROM lives; """

    for file_format in ("csv", "json", "parquet"):
        assert telemetry.run_sql_report(
            spark, query, out, "life", file_format
        ).collect() == [(3, ' a "b",\nc', "", None)]
    with pytest.raises(ParseException):
        telemetry.run_sql_report(spark, "DROP VIEW engine_telemetry", out, "life")
    with pytest.raises(ValueError):
        telemetry.run_sql_report(spark, query, out, "../engine_telemetry")


def test_dashboard_refresh_overwrites_every_view(spark, tmp_path):
    raw = tmp_path / "raw"
    labels = tmp_path / "labels.txt"
    out = tmp_path / "out"
    write_text(
        raw / "a.txt",
        [
            *make_telemetry_lines({1: 3, 2: 2, 3: 5, 9: 1}),
            "junk",
            line(1, 3, 77),
            line(1, 2, 88),
        ],
    )
    for content in (["5", "5", "5"], ["10 ", "unknown", "106"]):
        write_text(labels, content)
        summary = dashboard.refresh_dashboard(spark, str(raw), str(labels), str(out))

    assert_same_rows(
        summary.collect(),
        [(1, 5, 3, 10, 10.8, "High Risk"), (3, 5, 5, 106, 108.0, "Low")],
    )
    [kpis] = read_json_records(out / "headline")
    assert list(kpis.values()) == [2, 1, 25_000, 100_000, 0.25]
    assert sorted(
        cell["engine_bin"] for cell in read_json_records(out / "risk_heatmap")
    ) == [0, 13]
    assert [
        record["n_rows"] for record in read_json_records(out / "rul_histogram")
    ] == [4, 1, *[0] * 46, 2, 3]
    latest = spark.read.parquet(str(out / "latest_readings")).select(
        "engine_id", "cycle", "sensor_1"
    )
    assert sorted(latest.collect()) == [(1, 3, 77.0), (3, 5, 5.0)]
    assert spark.read.parquet(str(out / "labelled_readings")).count() == 10
    assert read_quarantined_rows(
        spark, out, "unlabelled_engines", "engine_id", "n_rows"
    ) == [(2, 2), (9, 1)]
    assert read_quarantined_rows(spark, out, "service_lines", "line") == [("junk",)]


def test_training_job_writes_model_metrics_and_predictions(
    spark, small_features, tmp_path
):
    write_csv(small_features, str(tmp_path), "features")
    paths = [str(tmp_path / name) for name in ("features", "model", "out")]

    predictions = training.train_and_score_fleet(spark, *paths, SMALL_FOREST)

    n_rows = small_features.count()
    reloaded = RulModel.load(spark, paths[1]).predict(small_features)
    assert sorted(predictions.select(reloaded.columns).collect()) == sorted(
        reloaded.collect()
    )
    [metrics] = read_json_records(tmp_path / "model/metrics")
    assert metrics["n_rows"] == n_rows and metrics["test_r2"] > 0.9
    folds = read_csv_records(tmp_path / "model/cross_validation")
    assert (
        sum(int(fold["test_rows"]) for fold in folds) == n_rows - metrics["test_rows"]
    )
    importances = [
        float(record["importance"])
        for record in read_csv_records(tmp_path / "model/feature_importance")
    ]
    assert len(importances) == 21 and importances == sorted(importances, reverse=True)
    assert (
        sum(
            int(level["n_rows"])
            for level in read_csv_records(tmp_path / "out/risk_level_counts")
        )
        == n_rows
    )


def test_external_feature_file_does_not_require_reading_id(
    spark, small_features, tmp_path
):
    external_pdf = (
        small_features.drop("reading_id").withColumnRenamed("rul", "RUL").toPandas()
    )
    external_pdf.to_csv(tmp_path / "features.csv", index=False)

    loaded_df = read_feature_file(spark, str(tmp_path / "features.csv"))

    assert loaded_df.dtypes == small_features.dtypes
    assert loaded_df.select("reading_id").distinct().count() == len(external_pdf)
    assert_same_rows(
        loaded_df.drop("reading_id").collect(),
        small_features.drop("reading_id").collect(),
    )


def test_responses_include_features_and_rejected_requests_are_quarantined(
    spark, model_dir, tmp_path
):
    requests = make_df(spark, TABLES["fleet_requests"], FLEET_REQUESTS_SCHEMA)

    serving.score_fleet_requests(requests, model_dir, str(tmp_path))
    serving.score_requests_strictly(requests, model_dir, str(tmp_path))

    complete, partial, empty = sorted(
        read_json_records(tmp_path / "fleet_responses"),
        key=lambda record: record["entry_no"],
    )
    assert [record["n_defaulted"] for record in (complete, partial, empty)] == [
        0,
        20,
        21,
    ]
    assert {name: partial[name] for name in MODEL_FEATURES} == dict.fromkeys(
        MODEL_FEATURES, 0.0
    ) | {"sensor_4": 3.0}
    assert read_quarantined_rows(
        spark, tmp_path, "fleet_requests", "request_id", "deliveries"
    ) == [(n, 2) for n in (2, 3, 4, 5)]
    assert read_quarantined_rows(spark, tmp_path, "refused_entries", "entry_no") == [
        (2,),
        (3,),
    ]


def test_vector_requests_use_fallback_when_model_is_missing(
    spark, model_dir, tmp_path, caplog
):
    requests = make_df(spark, TABLES["vector_requests"], VECTOR_REQUESTS_SCHEMA)

    with caplog.at_level(logging.WARNING):
        responses = serving.score_vector_requests(
            requests, str(tmp_path / "no_model"), str(tmp_path)
        ).collect()

    assert "stand-by" in caplog.text
    assert len(responses) == len(TABLES["vector_requests"]) / 2
    predictions = {
        row.unit_number: row.predicted_rul for row in responses if row.accepted
    }
    assert predictions == {-3: 103, 40: 60, 100: 0, 250: 0}
    with pytest.raises(ValueError, match="positional"):
        serving.score_vector_requests(requests, model_dir, str(tmp_path))


def test_engine_cards_show_predictions_or_fall_back_to_mean_rul(
    spark, model_dir, tmp_path
):
    raw, labels, out = (str(tmp_path / name) for name in ("raw", "labels.txt", "out"))
    records = readings({1: [*range(1, 20), 19, 19], 2: range(5, 9), 3: [1], 4: [1, 2]})
    write_text(tmp_path / "raw/a.txt", map(line_of, records))
    write_text(tmp_path / "labels.txt", ["5", "200", "40"])

    def read_output(name: str, *columns: str) -> list:
        return sorted(spark.read.parquet(f"{out}/{name}").select(*columns).collect())

    dashboard.refresh_dashboard(
        spark, raw, labels, out, model_dir, dashboard.Selection(2, ["Low"], (6, 7))
    )

    fleet = serving.score_service_fleet(
        make_df(spark, records), read_label_text(spark, labels), model_dir, out
    )
    predicted = fleet.where("final_rul IS NOT NULL").selectExpr(
        "engine_id", "predicted_rul", "false"
    )
    assert read_output(
        "engine_cards", "engine_id", "shown_rul", "used_fallback"
    ) == sorted(predicted.collect())
    assert read_output("engine_curve", "point_no", "rul") == [
        (1, 203),
        (2, 202),
        (3, 201),
        (4, 200),
    ]
    assert read_output("filtered_readings", "engine_id", "cycle") == [(2, 6), (2, 7)]

    cards = dashboard.refresh_drilldown(
        spark, raw, labels, out, str(tmp_path / "no_model")
    ).collect()

    assert len(cards) == 3 and all(
        card.used_fallback and card.shown_rul == card.mean_rul for card in cards
    )
    assert set(read_output("engine_curve", "engine_id")) == {(1,)}
    assert set(read_output("filtered_readings", "engine_id")) == {(1,), (3,)}


def test_feature_file_supports_arbitrary_features_and_is_parsed_once(
    spark, small_features, tmp_path, monkeypatch
):
    names = ["fan speed", "a.b`c", 'it\'s, "x"', "prediction", "split"]
    custom_pdf = small_features.select(
        "engine_id", "cycle", "rul", *MODEL_FEATURES[3:8]
    ).toPandas()
    custom_pdf.set_axis(["engine_id", "cycle", "RUL", *names], axis=1).to_csv(
        tmp_path / "own.csv", index=False
    )
    original_parse = training.parse_feature_file

    def parse_then_truncate(*args):
        parsed = original_parse(*args)
        (tmp_path / "own.csv").write_text("")
        return parsed

    monkeypatch.setattr(training, "parse_feature_file", parse_then_truncate)
    paths = [str(tmp_path / name) for name in ("own.csv", "model", "out")]

    training.train_on_feature_file(
        spark, *paths, test_share=0.5, seed=7, settings=SMALL_FOREST
    )

    model, [metrics] = RulModel.load(spark, paths[1]), read_json_records(
        tmp_path / "model/metrics"
    )
    assert model.features == (*names[:-1], "split_feature") and model.settings.seed == 7
    assert (
        metrics["test_rows"] == pytest.approx(len(custom_pdf) / 2, rel=0.1)
        and metrics["test_r2"] > 0.8
    )
    assert {
        record["feature"]
        for record in read_csv_records(tmp_path / "model/feature_importance")
    } == set(model.features)
    assert len(read_csv_records(tmp_path / "out/fleet_predictions")) == len(custom_pdf)


def test_summarized_feature_file_contains_only_engine_cycle_label_and_features(
    spark, tmp_path
):
    [summary] = features.feature_file_summary(
        spark, write_tables(tmp_path, TABLES), str(tmp_path)
    ).collect()
    header = set(read_csv_records(tmp_path / "model_features")[0])
    assert (
        header == {"engine_id", "cycle", "rul", *MODEL_FEATURES}
        and summary.n_features == 21
    )


def test_promotes_candidate_only_if_strictly_better(
    spark, small_features, model_dir, tmp_path
):
    out = str(tmp_path)
    saved_model_dir = str(tmp_path / "model")
    empty_updates = make_df(spark, [])
    telemetry.store_telemetry(make_df(spark, make_small_fleet()), out)
    mislabelled = small_features.withColumn("rul", col("rul") + 50)
    training.train_model(
        mislabelled,
        saved_model_dir,
        replace(SMALL_FOREST, split_by="engine_id", test_share=0.4),
    )

    for promoted in (True, False):
        assert (
            delivery.retrain_and_promote(empty_updates, out, saved_model_dir)
            .first()
            .promoted
            is promoted
        )
        assert filesystem.list_commit_ids(spark, saved_model_dir) == [1, 2]
    with pytest.raises(ValueError, match="every engine"):
        delivery.retrain_and_promote(empty_updates, out, model_dir)
