"""Helpers for passing rows with arbitrary column names through an operator, using only built-in Spark functions.

Operators work on narrow DataFrames of keys and counts. The text is not shuffled until :func:`fetch_rows` joins the
full rows back to the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct, xxhash64

from wearline.functions.values import quoted
from wearline.operators.skew import join_lookup
from wearline.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col(quoted(name))


def exclude_columns(names: list[str], excluded: list[str]) -> list[str]:
    """Return the ``names`` not in ``excluded``. Matching is case-insensitive, as in Spark."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fields of the ``row`` struct followed by ``extra_cols``, which replace fields with the same name."""
    field_names = exclude_columns(df.schema["row"].dataType.names, list(extra_cols))
    return df.select(
        *(col("row")[name].alias(name) for name in field_names), *extra_cols
    )


def row_key(df: DataFrame, id_col: str) -> Column:
    """Build a ``key`` struct from a row's id and a hash of all its values. Only exact duplicate rows share a key."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        is_unhashable = "map<" in dtype or "variant" in dtype
        hash_inputs += [
            column(name).isNull(),
            column(name).cast("string") if is_unhashable else column(name),
        ]
    return struct(
        column(id_col).alias("id"), xxhash64(*hash_inputs).alias("content")
    ).alias("key")


def seeded_draw(namespace: str, seed: int) -> Column:
    """Build ``draw``, a seeded random sort key that hashes ``key.id``, or ``key.content`` if the id is null."""
    content_fallback = expr("if(key.id IS NULL, key.content, null)")
    return xxhash64(lit(f"{namespace}:{seed}"), "key.id", content_fallback).alias(
        "draw"
    )


def origin() -> Column:
    """Return the input partition id, used to salt duplicate rows. Unlike a row number, it is stable across retries."""
    return spark_partition_id().cast("long").alias("origin")


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df``, which must be unique on ``join_key``. The join is null-safe and salts hot keys."""
    key_cols = {"_hash": xxhash64(join_key), "_boxed": struct(join_key)}
    salted_df = df.withColumns(key_cols | {"_salt": origin()})
    return join_lookup(
        salted_df,
        lookup_df.withColumns(key_cols).drop(join_key),
        list(key_cols),
        "_salt",
        how,
    ).drop(*key_cols, "_salt")


def fetch_rows(
    df: DataFrame, id_col: str, keys_df: DataFrame, selected_df: DataFrame
) -> DataFrame:
    """Join the full ``row`` onto ``selected_df`` by ``key``. ``keys_df`` must hold the key of every row in ``df``.

    Rows are shuffled once and not sorted. Duplicate rows would fan out in that join, so they are deduplicated
    first and joined separately.
    """
    keyed_df = df.select(row_key(df, id_col), pack_row())
    duplicate_keys_df = materialize(
        keys_df.groupBy("key").count().filter("count > 1"), "repeated-keys"
    )
    if duplicate_keys_df.isEmpty():
        return keyed_df.join(selected_df.hint("shuffle_hash"), "key")
    unique_keys_df = materialize(
        look_up(selected_df, duplicate_keys_df, "key", "anti"), "unique-keys"
    )
    deduplicated_df = materialize(
        look_up(keyed_df, duplicate_keys_df, "key")
        .drop("count")
        .dropDuplicates(["key"]),
        "repeated-rows",
    )
    return keyed_df.join(unique_keys_df.hint("shuffle_hash"), "key").unionByName(
        look_up(selected_df, deduplicated_df, "key")
    )
