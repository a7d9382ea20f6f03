"""Four binning rules that map remaining useful life (RUL) to a category.

The rules look alike but handle boundaries differently: an RUL of exactly 30 has health status 'Warning' and risk
level 'Critical'.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wearline.functions.values import double_sql


@dataclass(frozen=True)
class Bands:
    """Named intervals between ascending ``edges``, most severe first. Out-of-range values map to null."""

    names: tuple[str, ...]
    edges: tuple[float, ...]
    right_closed: bool

    def name_of(self, column: str) -> Column:
        return self._case(column, [f"'{name}'" for name in self.names])

    def rank_of(self, column: str) -> Column:
        """Return the band's severity rank, starting at 1 for the most severe."""
        return self._case(column, [str(rank) for rank, _ in self.ranked()])

    def ranked(self) -> list[tuple[int, str]]:
        return list(enumerate(self.names, start=1))

    def _case(self, column: str, results: list[str]) -> Column:
        branches = []
        for low, high, result in zip(self.edges, self.edges[1:], results):
            lower_op = ">" if self.right_closed or math.isinf(low) else ">="
            upper_op = "<=" if self.right_closed and math.isfinite(high) else "<"
            condition = f"{column} {lower_op} {double_sql(low)} AND {column} {upper_op} {double_sql(high)}"
            branches.append(f"WHEN {condition} THEN {result}")
        return expr(f"CASE {' '.join(branches)} END")


# Classifies a run-to-failure engine by its mean RUL.
MAINTENANCE_PRIORITY = Bands(
    ("High Risk - Schedule MRO", "Medium - Monitor", "Low - Extend Interval"),
    (-math.inf, 50, 100, math.inf),
    right_closed=False,
)

# Classifies a reading by its actual RUL.
HEALTH_STATUS = Bands(
    ("Critical", "Warning", "Normal"), (-math.inf, 30, 70, math.inf), right_closed=False
)

# Classifies a prediction. A predicted RUL of zero or less has a null risk level.
RISK_LEVEL = Bands(
    ("Critical", "Warning", "Normal"), (0, 30, 70, math.inf), right_closed=True
)

# Classifies an in-service engine by its mean RUL.
SERVICE_PRIORITY = Bands(
    ("High Risk", "Medium", "Low"), (-1, 30, 70, 1000), right_closed=True
)
