"""Missing-value handling and prediction post-processing.

Expressions that are repeated for every channel are built as SQL strings, which takes one JVM call
instead of one per operator.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# When no model is available, the prediction for unit n is this RUL minus n.
FALLBACK_RUL = 100.0


def quoted(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def is_finite_sql(name: str) -> str:
    """Return a SQL predicate that is false for NaN and both infinities; Spark orders NaN above infinity."""
    return f"abs({name}) < double('Infinity')"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities with null, the canonical representation of a missing value."""
    return expr(f"if({is_finite_sql(name)}, {name}, null)")


def finite_columns(names: Iterable[str]) -> list[Column]:
    """Return the equivalent of :func:`finite_or_null` for each column, preserving column names."""
    return [
        expr(f"if({is_finite_sql(name)}, {name}, null) AS {name}")
        for name in map(quoted, names)
    ]


def double_sql(value: float | None) -> str:
    """Return a SQL double literal that round-trips to exactly ``value``."""
    return "double(null)" if value is None else f"double('{value!r}')"


def clamp_rul(prediction: Column) -> Column:
    """Clamp negative RUL predictions to zero, preserving nulls."""
    return when(prediction < 0, 0.0).otherwise(prediction)


def fallback_rul(unit_number: Column) -> Column:
    """Return the placeholder RUL prediction used when no model is available."""
    return clamp_rul(FALLBACK_RUL - unit_number)
