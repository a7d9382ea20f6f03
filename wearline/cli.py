"""Engine-health analytics and remaining-life prediction on Spark. Each command runs one job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearline import schema
from wearline.functions.bands import SERVICE_PRIORITY
from wearline.models.settings import FULL_FOREST, BoostingSettings, Settings
from wearline.plans import (
    chain,
    dashboard,
    delivery,
    ingest,
    serving,
    telemetry,
    training,
)
from wearline.queries import (
    estimates,
    features,
    fleet,
    forecasts,
    models,
    requests,
    service,
    streams,
)
from wearline.session import build_session
from wearline.sources.files import WRITERS
from wearline.sources.tables import read_parquet, stream_parquet
from wearline.sources.text import read_label_text, stream_lines
from wearline.streaming.forecasts import DailyRiskCounts, RiskEscalations
from wearline.streaming.requests import RequestScoring
from wearline.streaming.telemetry import (
    FleetRisk,
    LatestReadings,
    LineIngest,
    RollingFeatures,
    TelemetryScoring,
)
from wearline.workspace import scratch_scope

Action = Callable[[SparkSession, argparse.Namespace], DataFrame]

_OPTIONS = {
    "input": {"required": True, "help": "file or folder to read"},
    "data": {"required": True, "help": "folder of Parquet tables"},
    "output": {
        "required": True,
        "help": "folder that holds the job's tables and reports",
    },
    "labels": {
        "required": True,
        "help": "text file whose line n is the life left of engine n",
    },
    "features": {
        "required": True,
        "help": "CSV with a header: the keys, rul and any numeric features",
    },
    "model": {"required": True, "help": "folder of the saved model"},
    "query": {"required": True, "help": f"SQL over the table {schema.TELEMETRY_TABLE}"},
    "name": {"default": "adhoc", "help": "name of the report (default: %(default)s)"},
    "format": {
        "default": "csv",
        "choices": list(WRITERS),
        "help": "format of the report (default: %(default)s)",
    },
    "strict": {
        "action": "store_true",
        "help": "refuse entries that lack a feature instead of counting it as 0",
    },
    "single-fit": {"action": "store_true", "help": "skip cross-validation"},
    "every": {
        "help": "keep running at this interval, such as '5 minutes' (default: stop once caught up)"
    },
    "trees": {"type": int, "help": "number of trees"},
    "max-depth": {"type": int, "help": "greatest depth of a tree"},
    "min-leaf-rows": {"type": int, "help": "fewest rows in a leaf of a forest"},
    "seed": {"type": int, "help": "seed of all random draws"},
    "test-share": {
        "type": float,
        "help": f"share held out for testing (default: {FULL_FOREST.test_share})",
    },
    "split-by": {
        "choices": ["reading_id", "engine_id"],
        "help": "hold out single readings (default) or whole engines",
    },
    "engine": {
        "dest": "engine_id",
        "type": int,
        "help": "engine to show (default: the first labelled one)",
    },
    "bands": {
        "dest": "priorities",
        "nargs": "+",
        "choices": SERVICE_PRIORITY.names,
        "help": "priorities to show",
    },
    "cycles": {
        "dest": "cycle_range",
        "nargs": 2,
        "type": int,
        "metavar": ("FROM", "TO"),
        "help": "cycles to show",
    },
}
_MODEL_OPTIONS = ("trees", "max-depth", "min-leaf-rows", "seed")
_HOLDOUT_OPTIONS = ("test-share", "split-by")
_DRILLDOWN_OPTIONS = ("model?", "engine", "bands", "cycles")

# The options that set each parameter of a ready-made query. A question mark makes a required option optional.
_QUERY_OPTIONS = {
    "model_dir": ("model?",),
    "settings": _MODEL_OPTIONS,
    "query": ("query?",),
    "engine_id": ("engine",),
    "priorities": ("bands",),
    "cycle_range": ("cycles",),
}

# Each streaming job with the schema of its Parquet input, or None for raw text, and whether it needs a model.
_STREAMS = {
    "stream-lines": (LineIngest, None, False),
    "stream-fleet-risk": (FleetRisk, schema.TELEMETRY_SCHEMA, False),
    "stream-latest": (LatestReadings, schema.TELEMETRY_SCHEMA, False),
    "stream-features": (RollingFeatures, schema.TELEMETRY_SCHEMA, False),
    "stream-predictions": (TelemetryScoring, schema.TELEMETRY_SCHEMA, True),
    "stream-requests": (RequestScoring, schema.FLEET_REQUESTS_SCHEMA, True),
    "stream-daily-counts": (DailyRiskCounts, schema.FORECASTS_SCHEMA, False),
    "stream-escalations": (RiskEscalations, schema.FORECASTS_SCHEMA, False),
}


@dataclass(frozen=True)
class Command:
    name: str
    summary: str
    options: Sequence[str]
    run: Action


_batch_commands: list[Command] = []


def command(*options: str) -> Callable[[Action], Action]:
    """Offer a function as the command of the same name; its docstring is the help."""

    def register(run: Action) -> Action:
        _batch_commands.append(
            Command(run.__name__.replace("_", "-"), run.__doc__, options, run)
        )
        return run

    return register


@command("input", "output", *_MODEL_OPTIONS)
def run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """From raw run-to-failure text to a prediction for every cycle; resumes where it was stopped."""
    return chain.run_fleet_status_pipeline(
        spark, args.input, args.output, _build_settings(args)
    )


@command("input", "output")
def ingest_and_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load raw run-to-failure text, then write the risk, trend and savings reports and the feature file."""
    return ingest.ingest_and_report(spark, args.input, args.output)


@command("input", "output")
def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the stored telemetry table by the labelled readings of raw text files."""
    return telemetry.load_telemetry(spark, args.input, args.output).table


@command("input", "output")
def merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a Parquet delivery of corrected and new readings into the stored table."""
    return telemetry.merge_updates(
        read_parquet(spark, args.input, schema.TELEMETRY_SCHEMA), args.output
    )


@command("output")
def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite the reports and the feature file from the stored table and the lines streamed into it."""
    return ingest.write_reports(
        telemetry.read_current_telemetry(spark, args.output), args.output
    )


@command("query", "output", "name", "format")
def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query over the stored table and write its result as a report."""
    return telemetry.run_sql_report(
        spark, args.query, args.output, args.name, args.format
    )


@command("input", "output")
def refresh_after_delivery(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a Parquet delivery, rewrite the reports and the feature file, and show how priorities changed."""
    return delivery.refresh_after_delivery(
        read_parquet(spark, args.input, schema.TELEMETRY_SCHEMA), args.output
    )


@command("input", "model", "output")
def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a Parquet delivery and replace a model trained with --split-by engine_id if a new one beats it."""
    return delivery.retrain_and_promote(
        read_parquet(spark, args.input, schema.TELEMETRY_SCHEMA),
        args.output,
        args.model,
    )


@command("input", "labels", "output", *_DRILLDOWN_OPTIONS)
def refresh_drilldown(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """From raw in-service text and its label file to every engine's card, and the chosen curve and readings."""
    return dashboard.refresh_drilldown(
        spark, args.input, args.labels, args.output, args.model, _build_selection(args)
    )


@command("input", "labels", "output", *_DRILLDOWN_OPTIONS)
def refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """From raw in-service text and its label file to the data behind every dashboard view."""
    return dashboard.refresh_dashboard(
        spark, args.input, args.labels, args.output, args.model, _build_selection(args)
    )


@command(
    "features", "model", "output", "single-fit", *_MODEL_OPTIONS, *_HOLDOUT_OPTIONS
)
def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, cross-validate and save the forest, then predict every cycle of the feature file."""
    training.train_and_score_fleet(
        spark,
        args.features,
        args.model,
        args.output,
        _build_settings(args),
        not args.single_fit,
    )
    return training.read_metrics(spark, args.model)


@command("features", "model", "output", "trees", "max-depth", "seed", *_HOLDOUT_OPTIONS)
def train_boosted(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save gradient-boosted trees, then predict every cycle of the feature file."""
    rows = _read_features(spark, args)
    return training.train_boosted(
        rows, args.model, args.output, _build_settings(args, BoostingSettings())
    )


@command("input", "model", *_MODEL_OPTIONS)
def train_positional(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save the forest for positional requests on Parquet run-to-failure telemetry."""
    readings = read_parquet(spark, args.input, schema.TELEMETRY_SCHEMA)
    return training.train_vector_model(
        readings, args.model, _build_settings(args)
    ).importance_table(spark)


@command("features", "output", *_MODEL_OPTIONS)
def validate_by_engine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict every reading with a forest that never saw its engine."""
    return training.validate_by_engine(
        _read_features(spark, args), args.output, _build_settings(args)
    )


@command("features", "model", "trees", "seed")
def tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare forest depths and leaf sizes on held-out engines and save the best forest."""
    return training.tune_forest(
        _read_features(spark, args), args.model, _build_settings(args)
    )


@command("features", "model", *_MODEL_OPTIONS)
def eliminate_sensors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find and save the forest with the fewest features that keeps the accuracy."""
    return training.eliminate_sensors(
        _read_features(spark, args), args.model, _build_settings(args)
    )


@command("input", "model", "output", "strict")
def score_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a Parquet table of JSON requests with the saved model."""
    score = (
        serving.score_requests_strictly if args.strict else serving.score_fleet_requests
    )
    return score(
        read_parquet(spark, args.input, schema.FLEET_REQUESTS_SCHEMA),
        args.model,
        args.output,
    )


@command("input", "model", "output")
def score_positional(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a Parquet table of positional requests, by the stand-by rule while there is no model."""
    received = read_parquet(spark, args.input, schema.VECTOR_REQUESTS_SCHEMA)
    return serving.score_vector_requests(received, args.model, args.output)


@command("input", "labels", "model", "output")
def score_fleet(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict the life of every engine in Parquet in-service telemetry from its latest reading."""
    readings = read_parquet(spark, args.input, schema.TELEMETRY_SCHEMA)
    return serving.score_service_fleet(
        readings, read_label_text(spark, args.labels), args.model, args.output
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wearline").setLevel(logging.INFO)
    spark = build_session(f"wearline {args.command}")
    with scratch_scope(spark):
        args.run(spark, args).show(10, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wearline", description=__doc__)
    jobs = parser.add_subparsers(dest="command", required=True, metavar="command")
    _register_commands(jobs.add_parser, [*_batch_commands, *_build_stream_commands()])
    query = jobs.add_parser(
        "query", help="Run a ready-made query and write its result as a report."
    )
    _register_commands(
        query.add_subparsers(required=True, metavar="name").add_parser,
        _build_query_commands(),
    )
    return parser


def _register_commands(
    add_parser: Callable[..., argparse.ArgumentParser], commands: Iterable[Command]
) -> None:
    for offered in commands:
        arguments = add_parser(
            offered.name,
            help=offered.summary.splitlines()[0],
            description=offered.summary,
        )
        arguments.set_defaults(run=offered.run)
        for option in offered.options:
            name = option.removesuffix("?")
            arguments.add_argument(
                f"--{name}",
                **_OPTIONS[name] | ({} if name == option else {"required": False}),
            )


def _build_stream_commands() -> Iterator[Command]:
    def run(
        job_class: type,
        declared: str | None,
        spark: SparkSession,
        args: argparse.Namespace,
    ) -> DataFrame:
        job = (
            job_class(spark, args.output, args.model)
            if "model" in args
            else job_class(spark, args.output)
        )
        stream = (
            stream_parquet(spark, args.input, declared)
            if declared
            else stream_lines(spark, args.input)
        )
        job.start(stream, args.every).awaitTermination()
        return job.result()

    for name, (job_class, declared, needs_model) in _STREAMS.items():
        options = ["input", "output", "every", *(["model"] if needs_model else [])]
        yield Command(
            name, job_class.__doc__, options, partial(run, job_class, declared)
        )


def _build_query_commands() -> Iterator[Command]:
    def run(
        query: Callable, spark: SparkSession, args: argparse.Namespace
    ) -> DataFrame:
        parameters = inspect.signature(query).parameters
        # Each query keeps its files apart, so that none resumes another's stream or replaces a job's model.
        folders = {
            "output_dir": f"{args.output}/queries/{query.__name__}",
            "model_dir": vars(args).get("model"),
        }
        given = vars(args) | folders
        if "settings" in parameters:
            given["settings"] = _build_settings(args, parameters["settings"].default)
        chosen = {
            name: given[name] for name in parameters if given.get(name) is not None
        }
        return WRITERS[args.format](
            query(spark, args.data, **chosen), f"{args.output}/reports", query.__name__
        )

    for module in (
        fleet,
        service,
        features,
        models,
        requests,
        forecasts,
        estimates,
        streams,
    ):
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__:
                own = [
                    option
                    for key in inspect.signature(query).parameters
                    for option in _QUERY_OPTIONS.get(key, ())
                ]
                yield Command(
                    name,
                    query.__doc__,
                    ("data", "output", "format", *own),
                    partial(run, query),
                )


def _read_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return training.parse_feature_file(spark, args.features)


def _build_settings(
    args: argparse.Namespace, defaults: Settings = FULL_FOREST
) -> Settings:
    return replace(defaults, **_get_provided_fields(args, defaults))


def _build_selection(args: argparse.Namespace) -> dashboard.Selection:
    return dashboard.Selection(**_get_provided_fields(args, dashboard.Selection))


def _get_provided_fields(args: argparse.Namespace, record: object) -> dict[str, object]:
    given = {field.name: getattr(args, field.name, None) for field in fields(record)}
    return {name: value for name, value in given.items() if value is not None}
