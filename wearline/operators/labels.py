"""Remaining useful life (RUL) labels for run-to-failure and in-service engines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wearline.functions.bands import SERVICE_PRIORITY
from wearline.functions.values import finite_columns
from wearline.operators.skew import join_engine_summary
from wearline.schema import READING_KEYS

IS_USABLE = "engine_id IS NOT NULL AND cycle IS NOT NULL"

_LOW_DIGITS_MODULUS = 10**9


def select_usable_readings(
    telemetry: DataFrame, channels: Sequence[str] = ()
) -> DataFrame:
    """Select keys and ``channels`` from readings with a non-null engine ID and cycle. Non-finite values become null."""
    return telemetry.filter(IS_USABLE).select(*READING_KEYS, *finite_columns(channels))


def compute_engine_lifetimes(
    telemetry: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute ``max_cycle``, ``n_rows``, ``mean_countdown`` and any extra aggregates for each engine.

    ``mean_countdown`` is the mean of ``max_cycle - cycle``. It is derived from the sum of cycles, so reports need
    only one partial aggregation, in batch or streaming, and no join back to the readings. High and low digits are
    summed separately so that differences between very large cycles are not lost to double-precision rounding.
    """
    high_digits_sql, low_digits_sql = (
        f"(double(max(cycle) {digits_op}) * count(*) - sum(double(cycle {digits_op})))"
        for digits_op in (f"DIV {_LOW_DIGITS_MODULUS}", f"% {_LOW_DIGITS_MODULUS}")
    )
    return (
        telemetry.filter(IS_USABLE)
        .groupBy("engine_id")
        .agg(
            expr("max(cycle) AS max_cycle"),
            expr("count(*) AS n_rows"),
            expr(
                f"({high_digits_sql} * {_LOW_DIGITS_MODULUS} + {low_digits_sql}) / count(*) AS mean_countdown"
            ),
            *extra_aggregates,
        )
    )


def label_rul(readings: DataFrame, lives: DataFrame | None = None) -> DataFrame:
    """Add ``max_cycle`` and ``rul`` to run-to-failure readings, treating each engine's last cycle as its failure.

    Pass ``lives`` when the output of :func:`compute_engine_lifetimes` is cheaper to get elsewhere than from ``readings``.
    """
    lives = compute_engine_lifetimes(readings) if lives is None else lives
    summary = lives.select("engine_id", "max_cycle", "n_rows")
    labelled = join_engine_summary(readings.filter(IS_USABLE), summary, "reading_id")
    return labelled.drop("n_rows").withColumn("rul", expr("max_cycle - cycle"))


def compute_service_lifetimes(telemetry: DataFrame, labels: DataFrame) -> DataFrame:
    """Extend :func:`compute_engine_lifetimes` with each in-service engine's ``final_rul``, or null if unlabelled."""
    return compute_engine_lifetimes(telemetry).join(
        labels.select("engine_id", "final_rul"), "engine_id", "left"
    )


def label_in_service(readings: DataFrame, lives: DataFrame) -> DataFrame:
    """Add the columns from :func:`compute_service_lifetimes` and ``rul``, which decreases to the engine's ``final_rul``.

    Readings of unlabelled engines are kept, with a null ``rul``.
    """
    joined = join_engine_summary(readings.filter(IS_USABLE), lives, "reading_id")
    return joined.withColumn("rul", expr("final_rul + max_cycle - cycle"))


def reconcile_published_rul(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the correct RUL alongside the legacy dashboards' reversed label, which increases toward the last cycle."""
    labelled = label_in_service(
        readings, compute_service_lifetimes(readings, labels)
    ).filter("rul IS NOT NULL")
    return labelled.withColumn(
        "published_mean", expr("final_rul - mean_countdown")
    ).select(
        *READING_KEYS,
        expr("final_rul + cycle - max_cycle AS published_rul"),
        "rul",
        SERVICE_PRIORITY.name_of("published_mean").alias("published_priority"),
    )
