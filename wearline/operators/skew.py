"""Skew-aware joins for data in which one key, such as a test-bench engine, holds a large fraction of the rows.

A per-engine table grows with the fleet, so it cannot be broadcast unconditionally, and a shuffle join would
send all rows of a hot engine to one task. These joins combine both strategies: the few hot keys use a broadcast
join of bounded size while their rows are spread across all tasks, and the remaining keys use a regular join.
The per-key table is fully computed before that join starts, so adaptive query execution (AQE) converts it to a
broadcast join whenever the measured size allows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count, desc, expr, struct, when

from wearline.functions.draws import SEED

HOT_KEY_THRESHOLD_CONF = "spark.wearline.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 100_000

# Caps every list of hot keys. A key beyond the cap holds less than 1/MAX_HOT_KEYS of the rows and
# takes the regular path, with the same result.
MAX_HOT_KEYS = 20_000

# Expected number of sampled rows for a key at the hot key threshold when estimating row counts.
_SAMPLES_PER_HOT_KEY = 200


def get_hot_key_threshold(table: DataFrame) -> int:
    """Return the row count above which a key is considered hot, from the table's session config."""
    return int(
        table.sparkSession.conf.get(
            HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)
        )
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` keys that have too many rows for one task, with their estimated ``n_rows``.

    Exact counts would shuffle every distinct key. The estimate only affects how a key is processed, not the result.
    """
    fraction = _SAMPLES_PER_HOT_KEY / max(
        get_hot_key_threshold(df), _SAMPLES_PER_HOT_KEY
    )
    counts_df = (
        df.sample(fraction, SEED)
        .groupBy(*keys)
        .agg(ceil(count("*") / fraction).alias("n_rows"))
    )
    return _select_top_hot_keys(counts_df)


def join_engine_summary(
    df: DataFrame, summary_df: DataFrame, row_id_col: str, only: str = "true"
) -> DataFrame:
    """Join each row to its engine's summary. The summary columns are null if the summary fails the ``only`` filter.

    ``summary_df`` is an aggregate of ``df`` with one row per engine and its row count in ``n_rows``, so hot
    engines are found without another pass. ``row_id_col`` names a bigint column that uniquely identifies rows.
    A selective ``only`` filter shrinks the joined table, which can avoid shuffling ``df``.
    """
    keys = ["engine_id"]
    values_struct = when(expr(only), struct(*summary_df.drop(*keys).columns)).alias(
        "_values"
    )
    hot_keys_df = _select_top_hot_keys(
        summary_df.select(*keys, values_struct, "n_rows")
    ).drop("n_rows")
    joined_df = _skew_join(
        df,
        _pack_value_columns(summary_df.filter(only), keys),
        hot_keys_df,
        keys,
        row_id_col,
    )
    return joined_df.select(*df.columns, "_values.*")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an 'inner', 'left' or 'anti' join with a lookup table of any size that has at most one row per key.

    The join keys in ``df`` must not be null. The first key and ``row_id_col`` must be bigint columns.
    """
    packed_df = _pack_value_columns(lookup_df, keys)
    hot_keys_df = (
        find_hot_keys(df, keys).drop("n_rows").join(packed_df, list(keys), "left")
    )
    joined_df = _skew_join(df, packed_df, hot_keys_df, keys, row_id_col)
    if how == "anti":
        return joined_df.filter("_values IS NULL").select(*df.columns)
    if how == "inner":
        return joined_df.filter("_values IS NOT NULL").select(*df.columns, "_values.*")
    if how == "left":
        return joined_df.select(*df.columns, "_values.*")
    raise ValueError(f"unknown kind of join: {how!r}")


def _select_top_hot_keys(counts_df: DataFrame) -> DataFrame:
    return (
        counts_df.filter(f"n_rows > {get_hot_key_threshold(counts_df)}")
        .orderBy(desc("n_rows"))
        .limit(MAX_HOT_KEYS)
    )


def _pack_value_columns(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = [name for name in table.columns if name not in keys]
    return table.select(*keys, struct(*value_cols).alias("_values"))


def _skew_join(
    df: DataFrame,
    packed_df: DataFrame,
    hot_keys_df: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
) -> DataFrame:
    first_key, *other_keys = keys
    hot_keys_df = hot_keys_df.selectExpr(
        *keys, "_values AS _hot_values", "true AS _is_hot"
    )
    # Rows with a hot key use their row ID as the join key to spread evenly; any accidental match is ignored.
    routed_df = df.join(broadcast(hot_keys_df), list(keys), "left").withColumn(
        "_route", expr(f"if(_is_hot, {row_id_col}, {first_key})")
    )
    joined_df = routed_df.join(
        packed_df.withColumnRenamed(first_key, "_route"),
        ["_route", *other_keys],
        "left",
    )
    return joined_df.withColumn("_values", expr("if(_is_hot, _hot_values, _values)"))
