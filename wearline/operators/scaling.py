"""Mean imputation and standardization, fitted on one DataFrame and applied to any other.

``pyspark.ml`` has an imputer and a scaler, but they take a pass each, fail on an all-null column, and use the
sample standard deviation. This module takes a single pass and uses the population standard deviation.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from wearline.functions.values import double_sql, quoted
from wearline.operators.profiles import compute_column_statistics
from wearline.session import create_small_dataframe

SCALER_SCHEMA = (
    "feature string, feature_no int, n_missing bigint, mean_value double, scale double"
)

_REPRODUCIBLE_DIGITS = 8


@dataclass(frozen=True)
class Moments:
    """Counts, mean and population variance of a column. Use ``+`` to merge the moments of disjoint row sets."""

    n_present: int = 0
    n_missing: int = 0
    mean: float = 0.0
    variance: float = 0.0

    def __add__(self, other: "Moments") -> "Moments":
        n_present = self.n_present + other.n_present
        weight = other.n_present / max(n_present, 1)
        delta = other.mean - self.mean
        variance = (
            (1 - weight) * self.variance
            + weight * other.variance
            + weight * (1 - weight) * delta * delta
        )
        return Moments(
            n_present,
            self.n_missing + other.n_missing,
            self.mean + weight * delta,
            variance,
        )


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column, in the order given."""
    return _pool_moments(compute_column_statistics(df, columns).collect(), columns)


def compute_leave_group_out_moments(
    df: DataFrame, columns: Sequence[str], group_col: str, group_values: Iterable
) -> list[dict[str, Moments]]:
    """Compute the moments excluding each of ``group_values`` in turn, in a single pass. Assumes few groups."""
    stats_rows = compute_column_statistics(df, columns, [group_col]).collect()
    return [
        _pool_moments((row for row in stats_rows if row[group_col] != value), columns)
        for value in group_values
    ]


@dataclass(frozen=True)
class FeatureScale:
    """A feature's imputation value (None if all values were missing) and its standard deviation after imputation."""

    feature: str
    n_missing: int
    mean_value: float | None
    scale: float

    @classmethod
    def from_moments(cls, feature: str, moments: Moments) -> "FeatureScale":
        """Derive the scale from moments. Imputed values equal the mean, so they add to the count but no deviation."""
        if moments.n_present == 0:
            return cls(feature, moments.n_missing, None, 1.0)
        present_fraction = moments.n_present / (moments.n_present + moments.n_missing)
        return cls(
            feature,
            moments.n_missing,
            moments.mean,
            math.sqrt(moments.variance * present_fraction) or 1.0,
        )

    def repeatable(self) -> "FeatureScale":
        """Round for reproducibility, since the last digits depend on the order in which partial sums are merged."""
        if self.mean_value is None:
            return self
        mean_value, scale = (
            float(f"{value:.{_REPRODUCIBLE_DIGITS}g}")
            for value in (self.mean_value, self.scale)
        )
        return replace(self, mean_value=mean_value, scale=scale)

    def standardized_sql(self) -> str:
        centred = f"{quoted(self.feature)} - {double_sql(self.mean_value)}"
        return f"coalesce(({centred}) * {double_sql(1 / self.scale)}, 0D)"


@dataclass(frozen=True)
class Scaler:
    """Scaling parameters for a model's features, in model order. Missing values are always represented as nulls."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def from_moments(cls, moments: Mapping[str, Moments]) -> "Scaler":
        return cls(tuple(FeatureScale.from_moments(*item) for item in moments.items()))

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaler":
        """Load a scaler from a DataFrame produced by :meth:`to_table`."""
        rows = sorted(df.collect(), key=lambda row: row.feature_no)
        return cls(
            tuple(
                FeatureScale(r.feature, r.n_missing, r.mean_value, r.scale)
                for r in rows
            )
        )

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(scale.feature for scale in self.scales)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (scale.feature, feature_no, scale.n_missing, scale.mean_value, scale.scale)
            for feature_no, scale in enumerate(self.scales, start=1)
        ]
        return create_small_dataframe(spark, rows, SCALER_SCHEMA)

    def without(self, feature: str) -> "Scaler":
        return Scaler(tuple(scale for scale in self.scales if scale.feature != feature))

    def repeatable(self) -> "Scaler":
        return Scaler(tuple(scale.repeatable() for scale in self.scales))

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing features with their means and count each row's imputed values in ``n_filled``."""
        means = {
            scale.feature: scale.mean_value
            for scale in self.scales
            if scale.mean_value is not None
        }
        imputed_cols = {
            name: expr(f"coalesce({name}, {double_sql(mean)})")
            for name, mean in means.items()
        }
        n_filled = expr(" + ".join(["0", *(f"int({name} IS NULL)" for name in means)]))
        return df.withColumn("n_filled", n_filled).withColumns(imputed_cols)

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardized value. Nulls become 0, the standardized mean."""
        return df.withColumns(
            {scale.feature: expr(scale.standardized_sql()) for scale in self.scales}
        )

    def standardized_array(self) -> Column:
        return expr(
            f"array({', '.join(scale.standardized_sql() for scale in self.scales)})"
        )


def _pool_moments(
    stats_rows: Iterable[Row], columns: Sequence[str]
) -> dict[str, Moments]:
    pooled = dict.fromkeys(columns, Moments())
    for row in stats_rows:
        mean = row.mean_value or 0.0
        stddev = row.std_value or 0.0
        pooled[columns[row.place]] += Moments(
            row.n_present, row.n_missing, mean, stddev * stddev
        )
    return pooled
