"""Global row numbers and prefix sums, without an unpartitioned window that would move all rows to one task.

Rows are range-partitioned. Each partition is processed independently, then offset by the total of those before it.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wearline.workspace import materialize

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add ``output_col``, a 1-based global row number ordered by ``order_by``."""
    partitioned = _partition_by_range(df, order_by)
    row_number = _compute_partition_offsets(partitioned, lit(1)) + expr("_place + 1")
    return partitioned.select(*df.columns, row_number.alias(output_col))


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer column ``weight_col`` over all preceding rows."""
    partitioned = _partition_by_range(df, order_by)
    running_sum = F.sum(weight_col).over(Window.partitionBy("_range").orderBy("_place"))
    prefix_sum = (
        _compute_partition_offsets(partitioned, col(weight_col))
        + running_sum
        - col(weight_col)
    )
    return partitioned.select(*df.columns, prefix_sum.alias(output_col))


def _partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by``, adding the partition ID ``_range`` and the 0-based index within it, ``_place``.

    Spark resamples range boundaries on every execution, so the result is materialized to give all downstream steps
    the same partitions.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = partitioned.selectExpr(
        "*",
        "spark_partition_id() AS _range",
        f"monotonically_increasing_id() & {_ROW_INDEX_MASK} AS _place",
    )
    return materialize(indexed, "ranges")


def _compute_partition_offsets(partitioned: DataFrame, weight: Column) -> Column:
    """Return an expression for the total ``weight`` of all preceding partitions.

    Collects one value per partition to the driver, so the size is bounded by the shuffle partition count.
    """
    totals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
