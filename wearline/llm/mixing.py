"""Mix sources by target weight into shards that are each a representative sample. Uses only built-in functions.

Each source's documents are concatenated in a seeded random order, repeated until the source reaches its target,
and split into blocks of equal word count. A splitting tree allocates each source's exact block quota across the
shards. Each shard then takes its own range of the permuted blocks and shuffles their documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    when,
    xxhash64,
)

from wearline.functions.draws import SEED
from wearline.llm.rows import (
    WORD_PATTERN,
    column,
    fetch_rows,
    look_up,
    origin,
    row_key,
    seeded_draw,
    unpack_row,
)
from wearline.llm.splitting_tree import split_quotas
from wearline.operators.ordering import number_rows, with_exclusive_prefix_sum
from wearline.workspace import materialize, scratch_scope

# A prime larger than any quota, so multiplying by it permutes the block numbers modulo the quota.
_STRIDE = 1_000_000_000_000_000_003


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for a mix.

    The mix targets ``share`` times the corpus word count, with each source capped at ``max_epochs`` times its own.
    It is split into at least ``min_shards`` shards, targeting ``shard_words`` words each.
    """

    share: float = 1.0
    max_epochs: int = 3
    shard_words: int = 8_000_000
    min_shards: int = 16
    blocks_per_shard: int = 512
    seed: int = SEED


@dataclass(frozen=True)
class MixPlan:
    """Document metadata and shard assignments for a mix, without the document text.

    ``documents`` has one ``(row_no, key, source, size, source_size, target)`` row per input row. ``places`` has
    one ``(row_no, key, epoch, shard, slot, shard_rows)`` row per sampled copy.
    """

    documents: DataFrame
    places: DataFrame
    n_shards: int

    def report(self) -> DataFrame:
        """Return each input row's number of ``copies`` in the mix and their total word count (``taken``)."""
        copy_counts_df = self.places.groupBy("row_no").agg(count("*").alias("copies"))
        report_df = self.documents.join(copy_counts_df, "row_no", "left").fillna(
            0, ["copies"]
        )
        return report_df.selectExpr(
            "key.id AS doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "source",
        )


def assign_cycled_weights(
    docs_df: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning ``weights`` round-robin in source code point order, nulls last."""
    sources_df = (
        docs_df.select(column(source_col).alias("source"))
        .distinct()
        .selectExpr("*", "source IS NULL AS is_last")
    )
    numbered_df = number_rows(sources_df, ["is_last", "source"], "number")
    weight = lit([float(weight) for weight in weights])[
        expr(f"int((number - 1) % {len(weights)})")
    ]
    return numbered_df.select("source", weight.alias("weight"))


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    with_places: bool = True,
) -> DataFrame:
    """Return one row per document copy sampled by :func:`plan_mix`, ordered by shard and slot.

    ``with_places`` adds ``epoch`` (the zero-based copy index), ``shard`` and ``slot``, replacing any existing
    columns with those names.
    """
    plan = plan_mix(docs_df, weights_df, settings, id_col, text_col, source_col)
    sampled_df = fetch_rows(docs_df, id_col, plan.documents, plan.places.drop("row_no"))
    # Give each partition an equal slice of one shard. Hash partitioning would cause skew, and range partitioning
    # needs a sampling pass.
    partitions_per_shard = -(
        -int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        // plan.n_shards
    )
    partition_id = expr(
        f"int(shard * {partitions_per_shard} + slot * {partitions_per_shard} DIV shard_rows)"
    )
    sorted_df = sampled_df.repartitionById(
        plan.n_shards * partitions_per_shard, partition_id
    ).sortWithinPartitions("shard", "slot")
    return unpack_row(sorted_df, *(("epoch", "shard", "slot") if with_places else ()))


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    settings: MixSettings = MixSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Compute each row's copy count and shard assignments from the ``(source, weight)`` rows in ``weights_df``.

    Sizes are word counts. Targets are proportional to weight, and any shortfall from a source capped by
    ``max_epochs`` is redistributed to the others. Documents are never split, so a source misses its target by at
    most half a document, and copy counts within a source differ by at most one.

    Null is a valid source and id. Sources without a positive weight are excluded, as are null or blank texts.
    Duplicate rows count as separate documents, and multiple weights for a source are summed. The result depends on
    the rows and the seed, not on row order or partitioning; ties on id are broken by a hash of the full row. Other
    columns may have any names, and empty input produces an empty mix.
    """
    word_counts_df = docs_df.select(
        column(source_col).alias("source"),
        coalesce(regexp_count(column(text_col), lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        row_key(docs_df, id_col),
        origin(),
    )
    with scratch_scope(docs_df.sparkSession):
        sort_keys_df = materialize(word_counts_df, "sizes").select(
            "*", seeded_draw("mix", settings.seed)
        )
        offsets_df = with_exclusive_prefix_sum(
            sort_keys_df, ["source", "draw", "key", "origin"], "size", "start"
        )
        offsets_df = offsets_df.select(
            "source",
            "size",
            "key",
            "start",
            monotonically_increasing_id().alias("row_no"),
        )
        offsets_df = materialize(offsets_df, "tape")
        sources_df = _with_targets(
            _join_source_weights(offsets_df, weights_df), settings
        )
        doc_metadata_df = materialize(
            look_up(offsets_df, sources_df, "source"),
            "mix-documents",
            outlive_scope=True,
        )
        total_words = round(sources_df.agg(F.sum("target")).first()[0] or 0)
        n_shards = max(settings.min_shards, -(-total_words // settings.shard_words))
        words_per_block = max(1, total_words // (n_shards * settings.blocks_per_shard))
        assignments_df = _assign_shard_slots(
            doc_metadata_df, sources_df, n_shards, words_per_block, settings.seed
        )
        assignments_df = materialize(assignments_df, "mix-places", outlive_scope=True)
    return MixPlan(
        doc_metadata_df.select(
            "row_no", "key", "source", "size", "source_size", "target"
        ),
        assignments_df,
        n_shards,
    )


def _join_source_weights(offsets_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Return each source's size, weight and ``source_no``: its start offset, unique among non-empty sources."""
    source_sizes_df = offsets_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("start").alias("source_no")
    )
    valid_weights_df = weights_df.filter("weight > 0 AND weight < double('inf')")
    source_weights_df = valid_weights_df.groupBy(col("source").alias("weighted")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    joined_df = source_sizes_df.join(
        source_weights_df, expr("source <=> weighted"), "left"
    )
    return materialize(joined_df.drop("weighted").fillna(0.0, ["weight"]), "sources")


def _with_targets(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Add a ``target`` word count, increasing the words per unit of weight until no more sources reach their cap."""
    max_words = col("source_size") * settings.max_epochs
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= max_words
        remaining_words = F.sum("source_size") * settings.share - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        [next_rate] = sources_df.agg(
            remaining_words / F.sum(when(~is_capped, col("weight")))
        ).first()
        if next_rate is None or next_rate <= rate:
            return sources_df.withColumn(
                "target", least(col("weight") * rate, max_words.cast("double"))
            ).drop("weight")
        rate = next_rate


def _assign_shard_slots(
    doc_metadata_df: DataFrame,
    sources_df: DataFrame,
    n_shards: int,
    words_per_block: int,
    seed: int,
) -> DataFrame:
    quotas_df = sources_df.filter("target > 0").selectExpr(
        "source_no", f"ceil(target / {words_per_block}) AS quota"
    )
    permutation_expr = (
        f"pmod(cast(turn AS decimal(18)) * {_STRIDE} + hash({seed}, source_no), quota)"
    )
    blocks_df = (
        split_quotas(quotas_df, n_shards, seed)
        .selectExpr(
            "*", "explode(sequence(first_block, first_block + n_blocks - 1)) AS turn"
        )
        .selectExpr("source_no", f"bigint({permutation_expr}) AS block", "shard")
    )
    # Keep a copy if its midpoint offset is below the target, and assign it to the block containing that midpoint.
    copies_df = (
        doc_metadata_df.filter("size > 0")
        .selectExpr("*", "explode(sequence(0, int(target / source_size))) AS epoch")
        .withColumn(
            "middle", expr("epoch * source_size + (start - source_no) + size / 2")
        )
        .filter("middle < target")
        .withColumn("block", floor(col("middle") / words_per_block))
    )
    shard_window = Window.partitionBy("shard")
    slot_window = shard_window.orderBy(
        xxhash64(lit(seed), "source_no", "middle"), "source_no", "middle"
    )
    return copies_df.join(blocks_df, ["source_no", "block"]).select(
        *("row_no", "key", "epoch", "shard"),
        (row_number().over(slot_window).cast("long") - 1).alias("slot"),
        count("*").over(shard_window).alias("shard_rows"),
    )
