"""Aggregate expressions that evaluate ``predicted_rul`` against the true ``rul``, for any grouping."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt, try_divide

from wearline.functions.savings import DEFAULT_SAVINGS, SavingsPlan

# All in cycles: the RMSE target, the true RUL below which maintenance is due, the overestimate allowed before
# a prediction counts as a miss, and the resulting predicted RUL below which an engine is flagged.
TARGET_RMSE = 15
MAINTENANCE_DUE_RUL = 50
RUL_TOLERANCE = 20
FLAG_THRESHOLD = MAINTENANCE_DUE_RUL + RUL_TOLERANCE

IS_DUE = f"rul < {MAINTENANCE_DUE_RUL}"
IS_HEALTHY = f"rul > {MAINTENANCE_DUE_RUL}"
IS_FLAGGED = f"predicted_rul < {FLAG_THRESHOLD}"


def mean_squared_error(prediction_col: str = "predicted_rul") -> Column:
    return expr(f"avg(({prediction_col} - rul) * ({prediction_col} - rul))")


def rmse(prediction_col: str = "predicted_rul") -> Column:
    return sqrt(mean_squared_error(prediction_col))


def build_regression_aggregates() -> list[Column]:
    """Build the ``rmse``, ``mae`` and ``r2`` aggregates. ``r2`` is null when the true RUL is constant."""
    variance = expr("if(min(rul) < max(rul), var_pop(rul), null)")
    return [
        rmse().alias("rmse"),
        expr("avg(abs(predicted_rul - rul)) AS mae"),
        (1 - try_divide(mean_squared_error(), variance)).alias("r2"),
    ]


def percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator`` as a percentage of ``denominator``, or 0 if the denominator is zero or null."""
    return f"coalesce(try_divide(100D * {numerator}, {denominator}), 0D)"


def build_maintenance_aggregates(
    savings: SavingsPlan = DEFAULT_SAVINGS,
) -> list[Column]:
    """Build aggregates for bias, early detection rate, over- and under-maintenance, flag count and savings."""
    flagged_count = expr(f"count_if({IS_FLAGGED})")
    detection_rate_sql = percent_sql(
        f"count_if({IS_DUE} AND {IS_FLAGGED})", f"count_if({IS_DUE})"
    )
    return [
        expr("avg(predicted_rul - rul) AS bias"),
        expr("try_divide(100 * avg(predicted_rul - rul), avg(rul)) AS bias_pct"),
        expr(f"{detection_rate_sql} AS early_detection_rate"),
        expr(f"count_if({IS_HEALTHY} AND predicted_rul < rul) AS over_maintenance"),
        expr(
            f"count_if({IS_DUE} AND predicted_rul > rul + {RUL_TOLERANCE}) AS under_maintenance"
        ),
        flagged_count.alias("rows_flagged"),
        savings.yearly(flagged_count).alias("annual_savings"),
    ]
