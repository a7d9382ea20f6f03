"""Test that streaming jobs converge to the batch result regardless of arrival order, batch boundaries or crashes."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import (
    make_arrow_table,
    make_edge_case_tables,
    make_df,
    line,
    readings,
    write_tables,
    write_text,
)
from tests.support import assert_matches_sql, assert_same_rows
from wearline.models.model import RulModel
from wearline.models.scoring import score_latest_readings
from wearline.plans import telemetry
from wearline.plans.serving import score_fleet_requests
from wearline.queries import streams as stated
from wearline.sources import filesystem
from wearline.sources.stored import MultipartTable
from wearline.sources.tables import SCHEMAS, read_table, stream_parquet
from wearline.sources.text import stream_lines
from wearline.streaming import revisions
from wearline.streaming.forecasts import DailyRiskCounts, RiskEscalations
from wearline.streaming.requests import RequestScoring
from wearline.streaming.telemetry import (
    FleetRisk,
    LatestReadings,
    LineIngest,
    RollingFeatures,
    TelemetryScoring,
)

TABLES = make_edge_case_tables()
DELIVERIES = 3


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("whole"), TABLES)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def run_with_crash(spark, inbox, monkeypatch, as_if_large):
    """Stream a table in shuffled batches, restarting the job for each. The second run crashes after its first commit."""
    original_commit = filesystem.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise OSError("simulated crash")

    def run(job_factory, table):
        records = random.Random(5).sample(TABLES[table], len(TABLES[table]))
        for batch_index in range(DELIVERIES):
            pq.write_table(
                make_arrow_table(records[batch_index::DELIVERIES], SCHEMAS[table]),
                inbox / f"{batch_index}.parquet",
            )
            stream_df = stream_parquet(spark, str(inbox), SCHEMAS[table])
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="simulated crash"
                ):
                    patch.setattr(filesystem, "commit", commit_then_fail)
                    job_factory().catch_up(stream_df)
            else:
                job_factory().catch_up(stream_df)
        return job_factory().catch_up(stream_df)

    return run


@pytest.mark.parametrize(
    ("job_class", "table", "sql"),
    [
        pytest.param(
            LineIngest, "train_lines", stated.STREAM_INGEST_LINES_SQL, id="lines"
        ),
        pytest.param(
            FleetRisk, "train_telemetry", stated.STREAM_FLEET_RISK_SQL, id="risk"
        ),
        pytest.param(
            LatestReadings,
            "test_telemetry",
            stated.STREAM_LATEST_PER_ENGINE_SQL,
            id="latest",
        ),
        pytest.param(
            RollingFeatures,
            "test_telemetry",
            stated.STREAM_ROLLING_FEATURES_SQL,
            id="rolling",
        ),
        pytest.param(
            DailyRiskCounts,
            "forecast_log",
            stated.STREAM_DAILY_RISK_COUNTS_SQL,
            id="daily",
        ),
        pytest.param(
            RiskEscalations,
            "forecast_log",
            stated.STREAM_RISK_ESCALATIONS_SQL,
            id="escalations",
        ),
    ],
)
def test_final_stream_result_matches_reference_sql(
    spark, tmp_path, data_dir, run_with_crash, job_class, table, sql
):
    result_df = run_with_crash(lambda: job_class(spark, str(tmp_path / "job")), table)
    assert_matches_sql(result_df, data_dir, sql)


def test_requests_are_scored_exactly_once_and_match_batch(
    spark, tmp_path, data_dir, model_dir, run_with_crash
):
    def make_job():
        return RequestScoring(spark, str(tmp_path / "job"), model_dir)

    streamed_df = run_with_crash(make_job, "fleet_requests")

    batch_df = score_fleet_requests(
        read_table(spark, data_dir, "fleet_requests"), model_dir, str(tmp_path / "bulk")
    )
    assert streamed_df.count() == 3
    assert_same_rows(streamed_df.collect(), batch_df.collect())
    assert sorted(row.request_id for row in make_job().quarantine.read().collect()) == [
        2,
        3,
        4,
        5,
    ]


def test_streaming_predictions_match_batch(
    spark, tmp_path, data_dir, model_dir, run_with_crash
):
    streamed_df = run_with_crash(
        lambda: TelemetryScoring(spark, str(tmp_path / "job"), model_dir),
        "test_telemetry",
    )

    batch_df = score_latest_readings(
        RulModel.load(spark, model_dir), read_table(spark, data_dir, "test_telemetry")
    )
    assert_same_rows(
        streamed_df.collect(), batch_df.select(streamed_df.columns).collect()
    )


def test_late_reading_updates_only_affected_rolling_means(spark, tmp_path):
    records = readings({1: [1, 2, 3] * 40, 2: range(1, 30)})
    late_record = {"reading_id": 1000, "engine_id": 1, "cycle": 2, "sensor_2": 1.0}
    job = RollingFeatures(spark, str(tmp_path / "job"))

    job.store(job.prepare(make_df(spark, records)), 0)
    job.store(job.prepare(make_df(spark, [late_record])), 1)

    changes_table = MultipartTable(
        spark, str(tmp_path / "job/rolling_features/changes"), "cycle bigint"
    )
    assert sorted(row.cycle for row in changes_table.read_parts([1]).collect()) == [
        2,
        3,
        3,
        3,
        3,
    ]
    full_data_dir = write_tables(tmp_path, {"test_telemetry": [*records, late_record]})
    assert_matches_sql(job.result(), full_data_dir, stated.STREAM_ROLLING_FEATURES_SQL)


def test_running_stream_ingests_new_text_files(spark, tmp_path, inbox):
    job = LineIngest(spark, str(tmp_path / "job"))
    # The malformed line is synthetic.
    files = {"a.txt": [line(1, 1), "", "cut short"], "b.txt": [line(1, 2), line(2, 9)]}
    query = job.start(stream_lines(spark, str(inbox)), every="100 milliseconds")
    try:
        for name, lines in files.items():
            write_text(tmp_path / name, lines)
            (inbox / name).hardlink_to(tmp_path / name)
            time.sleep(0.3)
            query.processAllAvailable()
    finally:
        query.stop()

    assert [tuple(row[1:]) for row in sorted(job.result().collect())] == [
        (1, 1, 1, 1, 1, 1),
        (2, 0, 0, 2, 2, 9),
    ]
    assert job.lines.readings.read().count() == 3
    assert [row.line for row in job.quarantine.read().collect()] == ["cut short"]


def backdate(path, days: int) -> None:
    timestamp = time.time() - days * 24 * 3600
    os.utime(path, (timestamp, timestamp))


def test_month_old_parquet_file_is_not_skipped(spark, tmp_path, inbox, data_dir):
    schema = SCHEMAS["test_telemetry"]
    for batch_index, age_days in enumerate([0, 30]):
        pq.write_table(
            make_arrow_table(TABLES["test_telemetry"][batch_index::2], schema),
            inbox / f"{batch_index}.parquet",
        )
        backdate(inbox / f"{batch_index}.parquet", age_days)
        result_df = LatestReadings(spark, str(tmp_path / "job")).catch_up(
            stream_parquet(spark, str(inbox), schema)
        )
    assert_matches_sql(result_df, data_dir, stated.STREAM_LATEST_PER_ENGINE_SQL)


def test_streamed_lines_append_to_batch_loaded_table(spark, tmp_path, inbox):
    output_dir = str(tmp_path / "out")
    telemetry.store_telemetry(make_df(spark, readings({1: [1], 2: [1]})), output_dir)
    write_text(inbox / "a.txt", [line(1, 1), line(1, 5)])
    LineIngest(spark, output_dir).catch_up(stream_lines(spark, str(inbox)))

    current_rows = telemetry.read_current_telemetry(spark, output_dir).collect()

    assert sorted((row.engine_id, row.rul) for row in current_rows) == [
        (1, 0),
        (1, 4),
        (1, 4),
        (2, 0),
    ]
    assert sorted(row.reading_id for row in current_rows) == [1, 2, 3, 4]
    assert_same_rows(
        telemetry.merge_updates(make_df(spark, []), output_dir).collect(), current_rows
    )


def test_history_is_skipped_for_in_order_rows_and_scanned_once_for_late_rows(
    spark, tmp_path, monkeypatch, as_if_large
):
    scans = []
    original_materialize = revisions.materialize
    original_read = MultipartTable.read

    def materialize_spy(df, purpose):
        plan = df._jdf.queryExecution().executedPlan().toString()
        scans.extend(
            node
            for node in plan.splitlines()
            if "FileScan" in node and "EqualTo(engine_id,2)" in node
        )
        return original_materialize(df, purpose)

    read_paths = []
    monkeypatch.setattr(revisions, "materialize", materialize_spy)
    monkeypatch.setattr(
        MultipartTable,
        "read",
        lambda table, **kwargs: read_paths.append(table.folder)
        or original_read(table, **kwargs),
    )
    records = sorted(
        readings({1: range(1, 200), 2: range(1, 200)}),
        key=lambda record: record["cycle"],
    )
    late_record = records.pop(
        next(index for index, record in enumerate(records) if record["engine_id"] == 2)
    )
    job = RollingFeatures(spark, str(tmp_path / "job"))

    for batch_id, batch in enumerate([records[:3], records[3:380], records[380:390]]):
        job.store(job.prepare(make_df(spark, batch)), batch_id)
    assert read_paths == []
    job.store(job.prepare(make_df(spark, [late_record, *records[390:]])), 3)

    assert read_paths == [str(tmp_path / "job/history")] and len(scans) == 1
    full_data_dir = write_tables(tmp_path, {"test_telemetry": [*records, late_record]})
    assert_matches_sql(job.result(), full_data_dir, stated.STREAM_ROLLING_FEATURES_SQL)


def test_deduplication_stores_one_state_row_per_id_in_rocksdb(
    spark, tmp_path, data_dir, model_dir
):
    job = RequestScoring(spark, str(tmp_path), model_dir)
    query = job.start(
        stream_parquet(
            spark, f"{data_dir}/fleet_requests.parquet", SCHEMAS["fleet_requests"]
        )
    )
    query.awaitTermination()

    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == len(TABLES["fleet_requests"]) / 2
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
