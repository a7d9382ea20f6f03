"""Shards of equal row counts that each hold the corpus's mixture of sources. Built-in functions only.

The rows of each source are shuffled by a seeded hash and ranked. Row r of n stands at the fraction (r - 1/2) / n,
and sorting all rows by that fraction interleaves the sources in proportion, so any stretch of the order is a
stratified sample. Both rankings run over range partitions of narrow keys: no source has to fit one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wearline.functions.draws import SEED
from wearline.llm.rows import (
    column,
    fetch_rows,
    look_up,
    origin,
    row_key,
    seeded_draw,
    unpack_row,
)
from wearline.operators.ordering import number_rows
from wearline.workspace import materialize, scratch_scope


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = SEED,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add to every row its ``shard``, from 0, and its ``slot`` there, gapless from 0, replacing such input columns.

    Shard sizes are at most one row apart; with fewer rows than shards some stay empty. Null is a source and an id
    like any other. Every row gets a slot of its own, be it repeated or its text null, empty, very long or equal to
    another's. The result depends on the rows and the seed, not on their order or partitioning: equal fractions go by
    source, and equal ids by a hash of the whole row.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    keys = materialize(
        docs.select(
            column(source_col).alias("source"), row_key(docs, id_col), origin()
        ),
        "keys",
    )
    n_rows = max(keys.count(), 1)
    with scratch_scope(docs.sparkSession):
        cut = _interleave_sources(keys, seed).withColumn(
            "shard", expr(f"int(position * {n_shards} DIV {n_rows})")
        )
        first_position = f"(bigint(shard) * {n_rows} + {n_shards - 1}) DIV {n_shards}"
        places = cut.selectExpr("key", "shard", f"position - {first_position} AS slot")
        places = materialize(places, "places", outlive_scope=True)
    return unpack_row(fetch_rows(docs, id_col, keys, places), "shard", "slot")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write each shard to ``shard=<n>`` in a new ``folder``, as Parquet files that in name order follow its slots.

    A large shard is written by many tasks.
    """
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _interleave_sources(keys: DataFrame, seed: int) -> DataFrame:
    """Each ``key`` with its ``position``, from 0, in the order of fractional ranks; ties go by source."""
    drawn = keys.select("*", seeded_draw("shard", seed))
    numbered = number_rows(drawn, ["source", "draw", "key", "origin"], "number").select(
        "source", "key", "number"
    )
    sources = numbered.groupBy("source").agg(
        F.min("number").alias("first_number"), count("*").alias("n_rows")
    )
    ranked = look_up(numbered, materialize(sources, "sources"), "source")
    fractions = ranked.selectExpr(
        "key", "number", "(number - first_number + 0.5D) / n_rows AS fraction"
    )
    return number_rows(fractions, ["fraction", "number"], "place").selectExpr(
        "key", "place - 1 AS position"
    )
