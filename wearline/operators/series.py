"""Skew-aware window functions over each engine's time series.

A regular engine is one window partition. A hot engine's series is split into blocks of roughly equal size, even
within a cycle, and each block becomes its own partition. The few preceding rows that a block's window needs are
copied into it as overlap rows and dropped afterwards. The result matches a plain window and takes one shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from wearline.functions.draws import SEED
from wearline.operators.skew import get_hot_key_threshold, find_hot_keys

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]

# Block count for an engine at the hot key threshold. Hash partitioning only balances tasks if there are many blocks.
_MIN_BLOCKS = 16

# Together these cap the number of keys sampled for block boundaries. The first also caps the boundary broadcast.
_MAX_BLOCKS = 16_384
_KEYS_PER_BLOCK = 64


@dataclass(frozen=True)
class HotEngines:
    """The engines too large for one task (at most ``MAX_HOT_KEYS``) and their estimated total row count."""

    ids: tuple[int, ...] = ()
    n_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> "HotEngines":
        row_counts = dict(find_hot_keys(df, ["engine_id"]).collect())
        return cls(tuple(row_counts), sum(row_counts.values()))

    def __bool__(self) -> bool:
        return bool(self.ids)

    def includes(self) -> Column:
        return expr(
            f"engine_id IN ({', '.join(f'{engine_id}L' for engine_id in self.ids)})"
        )


def get_first_rows_per_key(
    df: DataFrame,
    order_by: Sequence[str | Column],
    limit: int,
    keys: Sequence[str] = ("engine_id",),
) -> DataFrame:
    """Return the first ``limit`` rows for each key.

    Spark applies this kind of rank filter in every map task before the shuffle, so a hot key shuffles at
    most ``limit`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(f"_rank <= {limit}").drop("_rank")


def get_last_rows_per_key(
    df: DataFrame,
    order_by: Sequence[str],
    limit: int,
    keys: Sequence[str] = ("engine_id",),
) -> DataFrame:
    """Return the last ``limit`` rows for each key, filtered map-side as in :func:`get_first_rows_per_key`."""
    return get_first_rows_per_key(df, [desc(name) for name in order_by], limit, keys)


def with_trailing_window(
    df: DataFrame,
    order_by: Sequence[str],
    reach: int,
    build_columns: WindowColumns,
    hot_engines: HotEngines | None = None,
    sort_output: bool = False,
) -> DataFrame:
    """Add window columns that look back at most ``reach`` rows in an engine's series.

    ``build_columns`` receives the ordered window and returns the columns by name. ``order_by`` must uniquely
    identify each row within an engine. With ``sort_output`` the window uses range partitioning, which leaves the
    result sorted by engine and ``order_by`` without a second shuffle.
    """
    hot_engines = HotEngines.of(df) if hot_engines is None else hot_engines
    if not hot_engines:
        return _apply_window(df, ["engine_id"], order_by, build_columns, sort_output)

    replicated_df = _assign_blocks(df, order_by, hot_engines, reach).selectExpr(
        "*", "explode(if(_near_end, array(false, true), array(false))) AS _lent"
    )
    with_overlap_df = replicated_df.selectExpr(
        *df.columns, "_block + int(_lent) AS _block", "_lent"
    )
    return _apply_window_by_block(with_overlap_df, order_by, build_columns, sort_output)


def with_running_max(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    hot_engines: HotEngines | None = None,
) -> DataFrame:
    """Add ``output_col``, the running maximum of ``value_col`` per engine, including the current row."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            output_col: F.max(value_col).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
        }

    hot_engines = HotEngines.of(df) if hot_engines is None else hot_engines
    if not hot_engines:
        return _apply_window(df, ["engine_id"], order_by, build_columns)

    # Each block's overlap row is the maximum row of all preceding blocks. This window sees only one row per block.
    row_struct = struct(value_col, *(name for name in df.columns if name != value_col))
    preceding_blocks = (
        Window.partitionBy("engine_id")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks_df = _assign_blocks(df, order_by, hot_engines, reach=1)
    overlap_df = (
        blocks_df.filter(hot_engines.includes())
        .groupBy("engine_id", "_block")
        .agg(F.max(row_struct).alias("peak"))
        .select("_block", F.max("peak").over(preceding_blocks).alias("peak"))
        .filter("peak IS NOT NULL")
        .selectExpr("peak.*", "_block", "true AS _lent")
    )
    with_overlap_df = blocks_df.selectExpr(
        *df.columns, "_block", "false AS _lent"
    ).unionByName(overlap_df)
    return _apply_window_by_block(with_overlap_df, order_by, build_columns)


def _assign_blocks(
    df: DataFrame, order_by: Sequence[str], hot_engines: HotEngines, reach: int
) -> DataFrame:
    """Add ``_block`` (0 for regular engines) and ``_near_end`` (true for at least ``reach`` rows before a boundary)."""
    boundaries_df, max_boundaries = _sample_block_boundaries(
        df, order_by, hot_engines, reach
    )
    keyed_df = df.withColumns({"_key": struct(*order_by), "_block": lit(0)})
    blocks_df = keyed_df.join(broadcast(boundaries_df), "engine_id", "left")
    # Binary search for the number of boundaries at or before the row.
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        blocks_df = blocks_df.withColumn(
            "_block",
            expr(f"_block + if(get(_cuts, _block + {step - 1}) <= _key, {step}, 0)"),
        )
    return blocks_df.selectExpr(
        *df.columns, "_block", "get(_approaches, _block) <= _key AS _near_end"
    )


def _sample_block_boundaries(
    df: DataFrame, order_by: Sequence[str], hot_engines: HotEngines, reach: int
) -> tuple[DataFrame, int]:
    """Return each hot engine's block start keys (``_cuts``) and the maximum number of boundaries per engine.

    Boundaries are evenly spaced among randomly sampled keys. ``_approaches`` holds the sampled key ``reach``
    positions before each boundary. Sampled keys come from real rows, so at least ``reach`` rows lie between the two.
    """
    n_blocks = min(
        _MIN_BLOCKS * hot_engines.n_rows // get_hot_key_threshold(df), _MAX_BLOCKS
    )
    n_keys = min(n_blocks * _KEYS_PER_BLOCK, hot_engines.n_rows)
    stride = max(n_keys // n_blocks, reach)

    def keys_before_boundaries_sql(offset: int) -> str:
        return f"filter(keys, (key, n) -> n + {offset} BETWEEN 1 AND size(keys) - 1 AND (n + {offset}) % {stride} = 0)"

    boundaries_df = (
        df.filter(hot_engines.includes())
        .sample(n_keys / hot_engines.n_rows, SEED)
        .groupBy("engine_id")
        .agg(sort_array(collect_list(struct(*order_by))).alias("keys"))
        .selectExpr(
            "engine_id",
            f"{keys_before_boundaries_sql(0)} AS _cuts",
            f"{keys_before_boundaries_sql(reach)} AS _approaches",
        )
    )
    # Collect the boundaries so they stay the same across later actions and task retries.
    arrow_table = boundaries_df.toArrow()
    return df.sparkSession.createDataFrame(arrow_table), max(
        map(len, arrow_table["_cuts"]), default=0
    )


def _apply_window_by_block(
    df: DataFrame,
    order_by: Sequence[str],
    build_columns: WindowColumns,
    sort_output: bool = False,
) -> DataFrame:
    windowed_df = _apply_window(
        df, ["engine_id", "_block"], order_by, build_columns, sort_output
    )
    return windowed_df.filter("NOT _lent").drop("_block", "_lent")


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_columns: WindowColumns,
    sort_output: bool = False,
) -> DataFrame:
    partitioned_df = df.repartitionByRange(*keys) if sort_output else df
    return partitioned_df.withColumns(
        dict(build_columns(Window.partitionBy(*keys).orderBy(*order_by)))
    )
