"""The model queries on the shared tables: exact where SQL can say, and by held-out accuracy where it cannot."""

import inspect

import numpy as np
import pandas as pd
import pytest

from tests.samples import write_tables
from tests.support import (
    assert_same_rows,
    read_json_records,
    run_concurrently,
    get_shared_data_dir,
    fetch_sql_rows,
)
from wearline.models.model import RulModel
from wearline.models.settings import QUICK_FOREST
from wearline.queries import models, streams
from wearline.queries.definitions import VALID_BODIES_CTE, render_for_each
from wearline.queries.features import ML_FEATURES_SQL
from wearline.queries.fleet import LABEL_RUL_SQL, MERGE_TELEMETRY_UPDATES_SQL
from wearline.queries.requests import VECTOR_REQUESTS_TO_ROWS_SQL
from wearline.queries.service import (
    FLEET_SUMMARY_SQL,
    LABEL_TRUNCATED_RUL_SQL,
    LATEST_PER_ENGINE_SQL,
)
from wearline.queries.streams import STREAM_ROLLING_FEATURES_SQL
from wearline.schema import MODEL_FEATURES, READING_KEYS

ENTRY_KEYS = ["request_id", "entry_no"]

QUERIES = [
    models.sensor_elimination,
    models.retrain_and_promote,
    models.train_and_score_fleet,
    models.model_metrics_report,
    models.boosted_rul_model,
    models.cross_validate_rul,
    models.cross_validate_by_engine,
    models.tune_forest,
    models.feature_importance,
    models.linear_rul_baseline,
    models.score_fleet_requests,
    models.score_requests_strict,
    models.score_vector_requests,
    models.score_service_fleet,
    models.live_engine_drilldown,
    models.rescore_with_saved_model,
    streams.stream_score_requests,
    streams.stream_score_telemetry,
]


@pytest.fixture(scope="module")
def data_dir():
    return get_shared_data_dir("sf0.01")


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    """The folder in which each query writes under its own name."""
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def run(spark, data_dir, outputs):
    """Gives the result of a query. Each runs once for the whole module."""

    def result(query) -> pd.DataFrame:
        writes = "output_dir" in inspect.signature(query).parameters
        return query(
            spark, data_dir, *[str(outputs / query.__name__)] * writes
        ).toPandas()

    outcomes = run_concurrently(result, QUERIES)
    return lambda query: outcomes[query].result()


@pytest.fixture(scope="module")
def stated(data_dir):
    def table(sql: str, *columns: str) -> pd.DataFrame:
        return pd.DataFrame(
            fetch_sql_rows(data_dir, f"SELECT {', '.join(columns)} FROM ({sql})"),
            columns=columns,
        )

    return table


@pytest.fixture(scope="module")
def sent(stated):
    """The features of each valid entry, NaN where none was given."""
    values = render_for_each(
        "(entry ->> '$.sensors.{name}')::DOUBLE AS {name}", MODEL_FEATURES
    )
    sql = f"WITH {VALID_BODIES_CTE} SELECT request_id, entry_no, {values} FROM entries"
    return stated(sql, *ENTRY_KEYS, *MODEL_FEATURES).set_index(ENTRY_KEYS).sort_index()


def assert_same_columns(result: pd.DataFrame, expected: pd.DataFrame) -> None:
    def records(table):
        return table.astype(object).where(table.notna(), None).itertuples(index=False)

    assert_same_rows(records(result[expected.columns]), records(expected))


def assert_risk_levels_match(scored: pd.DataFrame) -> None:
    life = scored.predicted_rul
    expected = np.select(
        [life > 70, life > 30, life > 0], ["Normal", "Warning", "Critical"], ""
    )
    assert life.notna().all() and (scored.risk_level.fillna("") == expected).all()


def relative_error(scored: pd.DataFrame) -> float:
    return np.sqrt(
        ((scored.predicted_rul - scored.rul) ** 2).mean(skipna=False)
    ) / scored.rul.std(ddof=0)


def rank_correlation(scored: pd.DataFrame, truth: str) -> float:
    ranks = scored[["predicted_rul", truth]].dropna().rank()
    return ranks.predicted_rul.corr(ranks[truth])


@pytest.mark.parametrize(
    "query", [models.train_and_score_fleet, models.boosted_rul_model]
)
def test_every_reading_is_predicted_and_held_out_ones_accurately(run, stated, query):
    scored = run(query)
    held_out = scored[scored.split == "test"]

    assert_same_columns(
        scored, stated(LABEL_RUL_SQL, "reading_id", "engine_id", "cycle", "rul")
    )
    assert abs(len(held_out) - len(scored) / 5) <= 1.6 * len(scored) ** 0.5
    assert relative_error(held_out) <= 0.6
    assert scored.predicted_rul.min() >= 0


def test_fleet_predictions_carry_their_error_and_risk_level(run):
    scored = run(models.train_and_score_fleet)
    assert_risk_levels_match(scored)
    assert (scored.prediction_error == scored.predicted_rul - scored.rul).all()
    assert scored.predicted_rul.max() <= scored.rul.max()


def test_published_metrics_describe_the_fleet_predictions(run):
    scored = run(models.train_and_score_fleet)
    report = run(models.model_metrics_report).iloc[0]
    held_out = scored[scored.split == "test"]
    error = held_out.prediction_error
    truth = held_out.rul
    flagged = held_out.predicted_rul < 70
    expected = {
        "n_rows": len(scored),
        "test_rows": len(held_out),
        "train_rmse": np.sqrt(
            (scored.prediction_error[scored.split == "train"] ** 2).mean()
        ),
        "test_rmse": np.sqrt((error**2).mean()),
        "test_mae": error.abs().mean(),
        "test_r2": 1 - relative_error(held_out) ** 2,
        "bias": error.mean(),
        "bias_pct": 100 * error.sum() / truth.sum(),
        "early_detection_rate": 100 * flagged[truth < 50].mean(),
        "over_maintenance": (error[truth > 50] < 0).sum(),
        "under_maintenance": (error[truth < 50] > 20).sum(),
        "rows_flagged": flagged.sum(),
        "annual_savings": 25_000 * flagged.sum(),
    }
    assert report[list(expected)].to_dict() == pytest.approx(expected)
    assert 1 / 1.5 < report.cv_rmse / report.test_rmse < 1.5


def test_cross_validation_by_row(run):
    folds = run(models.cross_validate_rul)
    n_rows = len(run(models.train_and_score_fleet))

    assert list(folds.fold) == [1, 2, 3, 4, 5]
    assert folds.test_rows.sum() == n_rows and set(folds.n_rows) == {n_rows}
    assert (folds.test_rows - n_rows / 5).abs().max() <= 1.6 * n_rows**0.5
    assert (folds.cv_rmse[0], folds.cv_std[0]) == pytest.approx(
        (folds.rmse.mean(), folds.rmse.std(ddof=0))
    )
    assert folds.cv_rmse[0] <= 0.6 * folds.baseline_rmse.mean()


def test_cross_validation_by_engine(run, stated):
    scored = run(models.cross_validate_by_engine)
    assert_same_columns(
        scored, stated(LABEL_RUL_SQL, "reading_id", "engine_id", "cycle", "rul")
    )
    assert (
        set(scored.fold) == {1, 2, 3, 4, 5}
        and (scored.groupby("engine_id").fold.nunique() == 1).all()
    )
    assert relative_error(scored) <= 0.6


def test_tuning_marks_the_setting_with_the_lowest_error(run):
    trials = run(models.tune_forest)
    [best] = trials[trials.is_best].itertuples()
    assert sorted(zip(trials.max_depth, trials.min_leaf_rows)) == [
        (2, 4),
        (2, 32),
        (6, 4),
        (6, 32),
        (10, 4),
        (10, 32),
    ]
    assert best.test_rmse == trials.test_rmse.min() <= 0.6 * best.baseline_rmse
    assert 0 < best.test_rows < best.n_rows == len(run(models.train_and_score_fleet))


def test_importances_favour_smoothed_wear_sensors(run):
    ranking = (
        run(models.feature_importance)
        .sort_values("importance_rank")
        .set_index("feature")
    )
    assert tuple(ranking.sort_values("feature_no").index) == MODEL_FEATURES
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.importance.sum() == pytest.approx(1)
    )
    assert (
        ranking.importance["op_setting_3"] == 0
        and ranking.importance.filter(like="op_setting").sum() < 0.05
    )
    assert (
        ranking.in_top_five.sum() == 5
        and ranking.in_top_five.filter(like="rolling_mean").sum() >= 2
    )


def test_the_linear_yardstick_is_at_the_minimum_of_its_objective(run, stated):
    weights = run(models.linear_rul_baseline).set_index("term").weight
    table = stated(ML_FEATURES_SQL, "rul", *MODEL_FEATURES)
    inputs = table.drop(columns="rul").loc[:, lambda columns: columns.nunique() > 1]
    centred = (inputs - inputs.mean()).fillna(0)
    standardized = centred / centred.std(ddof=0)

    residuals = weights.intercept + standardized @ weights[inputs.columns] - table.rul
    gradient = standardized.T @ residuals / len(table) + 0.01 * weights[inputs.columns]
    assert (
        len(weights) == 22
        and abs(residuals.mean()) < 1e-6
        and gradient.abs().max() < 1e-6
    )


def test_elimination_finds_fewer_features_of_equal_accuracy(run):
    steps = run(models.sensor_elimination).sort_values("step")
    [chosen] = steps[steps.is_chosen].itertuples()
    assert list(steps.n_features) == list(range(21, 21 - len(steps), -1))
    assert chosen.n_features < 21 and chosen.test_rmse <= 1.05 * steps.test_rmse.iloc[0]


def test_request_entries_are_scored_with_defaults(run, sent):
    scored = run(models.score_fleet_requests).set_index(ENTRY_KEYS).sort_index()
    assert_risk_levels_match(scored)
    assert scored.n_defaulted.to_dict() == sent.isna().sum(axis=1).to_dict()
    assert scored.predicted_rul[scored.n_defaulted == 0].corr(sent.sensor_4) < -0.5


def test_strict_scoring_names_the_first_missing_feature(run, sent):
    strict = run(models.score_requests_strict).set_index(ENTRY_KEYS).sort_index()
    lenient = run(models.score_fleet_requests).set_index(ENTRY_KEYS).sort_index()
    incomplete = sent.isna().any(axis=1)

    assert (
        strict.missing_feature.dropna().to_dict()
        == sent[incomplete].isna().idxmax(axis=1).to_dict()
    )
    assert (
        strict.predicted_rul.dropna().to_dict()
        == lenient.predicted_rul[~incomplete].to_dict()
    )


def test_streamed_requests_get_the_bulk_answers(run):
    assert_same_columns(
        run(streams.stream_score_requests), run(models.score_fleet_requests)
    )


def test_only_well_formed_positional_requests_are_scored(run, stated):
    responses = run(models.score_vector_requests)
    scored = responses.set_index("request_id")
    well_formed = stated(
        VECTOR_REQUESTS_TO_ROWS_SQL, "request_id", "sensor_4"
    ).set_index("request_id")

    received = "SELECT DISTINCT request_id, unit_number::DOUBLE AS unit_number FROM vector_requests"
    assert_same_columns(
        responses.astype({"unit_number": float}),
        stated(received, "request_id", "unit_number"),
    )
    assert (
        set(scored.index[scored.accepted])
        == set(scored.predicted_rul.dropna().index)
        == set(well_formed.index)
    )
    assert scored.predicted_rul.corr(well_formed.sensor_4) < -0.5


def test_latest_readings_are_ranked_like_their_labels(run, stated):
    scored = run(models.score_service_fleet)
    assert_same_columns(
        scored, stated(LATEST_PER_ENGINE_SQL, "engine_id", "reading_id", "cycle")
    )
    assert_risk_levels_match(scored)
    assert rank_correlation(scored, "final_rul") > 0.8


def test_streamed_telemetry_gets_the_batch_predictions(run, stated):
    streamed = run(streams.stream_score_telemetry)
    means = stated(STREAM_ROLLING_FEATURES_SQL, "reading_id", "sensor_4_rolling_mean")
    assert_same_columns(
        streamed, run(models.score_service_fleet).drop(columns="final_rul").merge(means)
    )


def test_live_cards_show_the_current_prediction(run, stated):
    summary = stated(
        FLEET_SUMMARY_SQL, "engine_id", "total_cycles", "mean_rul", "lean_priority"
    )
    current = run(models.score_service_fleet)[["engine_id", "predicted_rul"]]
    expected = summary.merge(current).rename(columns={"predicted_rul": "shown_rul"})
    assert_same_columns(run(models.live_engine_drilldown), expected)


def test_the_reloaded_model_scores_all_in_service_readings_as_before(run, stated):
    scored = run(models.rescore_with_saved_model)
    labelled = scored.dropna(subset="rul").astype({"rul": int})

    assert_same_columns(
        scored, stated(STREAM_ROLLING_FEATURES_SQL, "reading_id", "engine_id", "cycle")
    )
    assert_same_columns(labelled, stated(LABEL_TRUNCATED_RUL_SQL, "reading_id", "rul"))
    assert_risk_levels_match(scored)
    assert (scored.predicted_rul == scored.unsaved_rul).all()
    assert rank_correlation(scored, "rul") > 0.7


def test_retraining_compares_both_forests_on_whole_unseen_engines(run, stated, outputs):
    scored = run(models.retrain_and_promote)
    held_out = scored[scored.split == "test"]
    n_engines = scored.engine_id.nunique()
    guesses = [
        held_out.current_rul,
        held_out.candidate_rul,
        scored.rul[scored.split == "train"].mean(),
    ]
    current, candidate, baseline = (
        np.sqrt(((guess - held_out.rul) ** 2).mean(skipna=False)) for guess in guesses
    )

    assert_same_columns(
        scored, stated(MERGE_TELEMETRY_UPDATES_SQL, "origin", *READING_KEYS, "rul")
    )
    assert scored.groupby("engine_id").split.nunique().max() == 1
    assert abs(held_out.engine_id.nunique() - n_engines / 5) <= 1.6 * n_engines**0.5 + 1
    assert max(current, candidate) <= 0.6 * baseline and set(scored.promoted) == {
        candidate < current
    }
    [decision] = read_json_records(outputs / "retrain_and_promote/promotion")
    assert list(decision.values()) == pytest.approx(
        [len(held_out), current, candidate, bool(candidate < current)]
    )


def test_refused_positional_requests_are_quarantined(spark, run, outputs):
    responses = run(models.score_vector_requests)
    quarantined = spark.read.parquet(
        str(outputs / "score_vector_requests/quarantine/vector_requests")
    ).toPandas()
    assert (
        sorted(quarantined.request_id)
        == sorted(responses.request_id[~responses.accepted])
        != []
    )


def test_rescoring_reports_the_rows_of_each_risk_level(run, outputs):
    counts = read_json_records(
        outputs / "rescore_with_saved_model/service_risk_level_counts"
    )
    expected = run(models.rescore_with_saved_model).risk_level.value_counts().to_dict()
    assert {level["risk_level"]: level["n_rows"] for level in counts} == expected


def test_boosting_reports_its_test_accuracy(run, outputs):
    held_out = run(models.boosted_rul_model).query("split == 'test'")
    error = held_out.predicted_rul - held_out.rul
    expected = {
        "rmse": np.sqrt((error**2).mean()),
        "mae": error.abs().mean(),
        "r2": 1 - relative_error(held_out) ** 2,
    }
    assert read_json_records(outputs / "boosted_rul_model/model/test_accuracy") == [
        pytest.approx(expected)
    ]


def test_the_best_and_the_smallest_forest_are_the_ones_saved(spark, run, outputs):
    [best] = run(models.tune_forest).query("is_best").itertuples()
    [chosen] = run(models.sensor_elimination).query("is_chosen").itertuples()
    tuned = RulModel.load(spark, f"{outputs}/tune_forest/model")
    smallest = RulModel.load(spark, f"{outputs}/sensor_elimination/model")

    assert (tuned.settings.max_depth, tuned.settings.min_leaf_rows) == (
        best.max_depth,
        best.min_leaf_rows,
    )
    assert (",".join(smallest.features), smallest.settings) == (
        chosen.features,
        QUICK_FOREST,
    )


def test_empty_tables_give_no_predictions_and_no_importance(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})
    outcomes = run_concurrently(lambda query: query(spark, data_dir).collect(), QUERIES)

    sizes = {
        query.__name__: len(outcome.result())
        for query, outcome in outcomes.items()
        if outcome.result()
    }

    summaries = {
        "model_metrics_report": 1,
        "sensor_elimination": 1,
        "cross_validate_rul": 5,
        "tune_forest": 6,
    }
    assert sizes == summaries | {"feature_importance": 21}
    assert {row.importance for row in outcomes[models.feature_importance].result()} == {
        0
    }
