"""Allocate exact per-source block quotas to shards, equivalent to a global random shuffle. Built-in functions only.

Each tree node covers a range of shards and a range of block numbers per source. A split assigns the left child as
many blocks as its shards can hold. The per-source counts follow a multivariate hypergeometric distribution, sampled
one source at a time. The right child gets the remainder, so every block is assigned exactly once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array

# A node stores all its sources in one row. Above this limit, sources are hash-partitioned into several trees, each
# spread evenly across the shards.
SOURCES_PER_TREE = 256

# Number of tree levels between repartitions. Each level can double the node count.
_LEVELS_PER_STAGE = 6


def split_quotas(
    quotas: DataFrame,
    n_shards: int,
    seed: int,
    sources_per_tree: int = SOURCES_PER_TREE,
) -> DataFrame:
    """Split ``(source_no, quota)`` rows into ``(shard, source_no, quota, first_block, n_blocks)`` rows.

    Each source's block ranges are disjoint and sum to its quota. Shard sizes differ by at most one block per tree.
    """
    n_trees = max(1, -(-quotas.count() // sources_per_tree))
    full_range = expr(
        "named_struct('source_no', source_no, 'quota', quota, 'first_block', 0L, 'n_blocks', quota)"
    )
    nodes = (
        quotas.groupBy(expr(f"pmod(xxhash64(source_no), {n_trees})").alias("tree"))
        .agg(
            F.sum("quota").alias("total"),
            sort_array(collect_list(full_range)).alias("ranges"),
        )
        .selectExpr("*", "0 AS low", f"{n_shards} AS high")
    )
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "tree", "low"
            )
        nodes = _split_nodes(nodes, n_shards, seed)
    return nodes.selectExpr("low AS shard", "inline(ranges)")


def hypergeometric_sql(
    population: str, successes: str, draws: str, seed_sql: str
) -> str:
    """Build SQL that samples the number of ``successes`` in ``draws`` from ``population``, seeded by ``seed_sql``.

    Uses the Gumbel-max trick for an exact sample: a single pass accumulates each count's log-probability, adds Gumbel
    noise and takes the argmax. Tail counts whose probability is negligible in double precision are skipped.
    """
    mean = f"(double({draws}) * {successes} / greatest({population}, 1))"
    max_deviation = f"(10 * sqrt({mean}) + 30)"
    min_count = f"greatest(0L, {draws} + {successes} - {population}, floor({mean} - {max_deviation}))"
    max_count = f"least({successes}, {draws}, ceil({mean} + {max_deviation}))"
    gumbel = (
        f"-ln(-ln((shiftrightunsigned(xxhash64({seed_sql}, k), 12) + 0.5D) / {2**52}D))"
    )
    pmf_ratio = f"double({successes} - k) * ({draws} - k) / (k + 1) / ({population} - {successes} - {draws} + k + 1)"
    return f"""aggregate(
        sequence({min_count}, {max_count}),
        named_struct('log_p', 0D, 'best', named_struct('score', double('-inf'), 'k', 0L)),
        (sweep, k) -> named_struct(
            'log_p', sweep.log_p + ln({pmf_ratio}),
            'best', greatest(sweep.best, named_struct('score', sweep.log_p + {gumbel}, 'k', k))),
        sweep -> sweep.best.k)"""


def _split_nodes(nodes: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split each node's shard range ``[low, high)`` and return the non-empty children. Leaves are unchanged."""

    def cumulative_capacity_sql(shard: str) -> str:
        return f"(({shard} * total + pmod(xxhash64({seed}, tree), {n_shards})) DIV {n_shards})"

    sample = hypergeometric_sql(
        "urn.blocks", "r.n_blocks", "urn.draws", f"{seed}, low, high, r.source_no"
    )
    left_counts = f"""aggregate(
        ranges,
        named_struct(
            'blocks', {cumulative_capacity_sql("high")} - {cumulative_capacity_sql("low")},
            'draws', {cumulative_capacity_sql("middle")} - {cumulative_capacity_sql("low")},
            'drawn', cast(array() AS array<bigint>)),
        (urn, r) -> transform(array({sample}), n -> named_struct(
            'blocks', urn.blocks - r.n_blocks, 'draws', urn.draws - n, 'drawn', concat(urn.drawn, array(n))))[0],
        urn -> urn.drawn)"""

    def child_sql(low: str, high: str, first_block: str, n_blocks: str) -> str:
        block_range = f"""named_struct(
            'source_no', r.source_no, 'quota', r.quota, 'first_block', {first_block}, 'n_blocks', {n_blocks})"""
        ranges = f"filter(zip_with(ranges, to_left, (r, n) -> {block_range}), r -> r.n_blocks > 0)"
        return f"named_struct('low', {low}, 'high', {high}, 'ranges', {ranges})"

    left = child_sql("low", "middle", "r.first_block", "n")
    right = child_sql("middle", "high", "r.first_block + n", "r.n_blocks - n")
    sampled = nodes.selectExpr("*", "int((low + high) DIV 2) AS middle").selectExpr(
        "*", f"{left_counts} AS to_left"
    )
    return sampled.selectExpr(
        "tree", "total", f"inline(array({left}, {right}))"
    ).filter("size(ranges) > 0")
