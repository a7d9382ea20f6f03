"""Exact top-k search by integer inner product, using global score histograms for selection.

Each query tracks a score window known to contain its kth highest score. In each pass, every tile (one query block
paired with one candidate block) computes its scores and bins those inside the windows. The histograms are summed, and
each window narrows to the bin where the cumulative count reaches k. A final pass selects candidates above the kth
score and breaks ties at that score by smallest id. Recomputing scores in each pass is cheaper than storing them.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    least,
    row_number,
    transform,
    when,
)

from wearline.llm.rows import column
from wearline.workspace import materialize, scratch_scope

BLOCK_ROWS = 4096
BINS = 1024
MAX_SCORE = 2**62 - 1

_QUERIES_PER_BATCH = 256
_MAX_EXACT_DOUBLE_INT = 2**53
_NO_SCORE = -(2**63)


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return transform(
        vector, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
    bins: int = BINS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``(query_id, rank, vec_id, score)``, ranked from 1.

    Ids and components are integers, and ties go to the smaller id. Rows with a null id, vector or component are
    dropped. Shorter vectors are zero-padded. Duplicate candidates are ranked separately, and duplicate queries each
    get their own results. Other columns are ignored, and the result is empty if either input is empty. Scores are
    exact up to ``MAX_SCORE`` (about 4.6e18) in magnitude and clamped beyond that.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1 and bins at least 2")
    with scratch_scope(queries.sparkSession):
        (queries, query_stats), (candidates, candidate_stats) = (
            _prepare_vectors(df, id_col, vector_col) for df in (queries, candidates)
        )
        # Cauchy-Schwarz bound on the absolute score, with a margin for rounding error.
        bound = min(
            math.ceil(query_stats.max_norm * candidate_stats.max_norm * (1 + 1e-9)),
            MAX_SCORE,
        )
        tiles = _TileGrid(
            candidates,
            query_stats.n_rows,
            candidate_stats.n_rows,
            block_rows,
            bound,
            exclude_own_id,
        )

        windows = queries.selectExpr(
            "*", f"{-bound}L AS low", f"{bound}L AS high", f"{k}L AS wanted"
        )
        width = 2 * bound + 1
        while width > 1:
            width = -(-width // bins)
            counts = tiles.apply(
                windows,
                partial(_compute_histogram, n_bins=bins, bin_width=width),
                ["row_no", "bin", "n"],
            )
            windows = materialize(
                _narrow_windows(windows, counts, width), "score-windows"
            )

        by_score_desc = Window.partitionBy("row_no").orderBy(desc("score"), "vec_id")
        hits = tiles.apply(
            windows, _select_top_candidates, ["row_no", "query_id", "vec_id", "score"]
        )
        ranked = hits.select(
            "query_id",
            row_number().over(by_score_desc).alias("rank"),
            "vec_id",
            "score",
        )
        return materialize(
            ranked.filter(col("rank") <= k), "neighbours", outlive_scope=True
        )


class _TileGrid:
    """Pairs every block of queries with every block of candidates. Neither side is broadcast or collected."""

    def __init__(
        self,
        candidates: DataFrame,
        n_queries: int,
        n_candidates: int,
        block_rows: int,
        bound: int,
        exclude_own: bool,
    ):
        self.n_blocks = {
            "query_block": n_queries // block_rows + 1,
            "candidate_block": n_candidates // block_rows + 1,
        }
        self.candidates = self._deal(candidates, "candidate_block", "query_block")
        self.fits_double = bound < _MAX_EXACT_DOUBLE_INT
        self.exclude_own = exclude_own

    def apply(
        self, queries: DataFrame, reduce_scores: Callable, output_cols: list[str]
    ) -> DataFrame:
        """Run ``reduce_scores(queries, candidate_ids, scores)`` over all tiles and return its integer columns."""
        fits_double = self.fits_double
        exclude_own = self.exclude_own
        schema = pa.schema([(name, pa.int64()) for name in output_cols])

        def process_tile(query_block, candidate_block):
            batches = _iter_tile_scores(
                query_block, candidate_block, fits_double, exclude_own
            )
            return pa.Table.from_batches(
                [pa.record_batch(reduce_scores(*batch), schema) for batch in batches],
                schema,
            )

        cogrouped = self._deal(queries, "query_block", "candidate_block").cogroup(
            self.candidates
        )
        return cogrouped.applyInArrow(
            process_tile, ", ".join(f"{name} long" for name in output_cols)
        )

    def _deal(self, df: DataFrame, block_col: str, other_block_col: str) -> GroupedData:
        block_sql = f"pmod(xxhash64(row_no), {self.n_blocks[block_col]}) AS {block_col}"
        other_blocks_sql = f"explode(sequence(0L, {self.n_blocks[other_block_col] - 1})) AS {other_block_col}"
        return df.selectExpr("*", block_sql, other_blocks_sql).groupBy(*self.n_blocks)


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> tuple[DataFrame, Row]:
    """Return the valid rows as ``(row_no, id, vector)``, along with their ``n_rows`` and ``max_norm`` statistics."""
    typed = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    non_null = typed.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    vectors = materialize(
        non_null.selectExpr("monotonically_increasing_id() AS row_no", "*"), "vectors"
    )
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return (
        vectors,
        vectors.selectExpr(
            "count(*) AS n_rows", f"coalesce(max({norm}), 0) AS max_norm"
        ).first(),
    )


def _narrow_windows(windows: DataFrame, counts: DataFrame, bin_width: int) -> DataFrame:
    """Narrow each window to the bin containing the kth score, or the lowest score if there are fewer than k.

    ``wanted`` is updated to the number of results still needed from that bin.
    """
    histograms = counts.groupBy("row_no", "bin").agg(F.sum("n").alias("n"))
    by_bin_desc = Window.partitionBy("row_no").orderBy(desc("bin"))
    cumulative_counts = histograms.withColumn(
        "above", F.sum("n").over(by_bin_desc) - col("n")
    )
    top_bins = cumulative_counts.join(
        windows.select("row_no", "wanted"), "row_no"
    ).filter("above < wanted")
    cutoff_bins = top_bins.groupBy("row_no").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    low = col("low") + col("bin") * bin_width
    updated_cols = {
        "low": low,
        "high": least("high", low + (bin_width - 1)),
        "wanted": expr("wanted - above"),
    }
    return (
        windows.join(cutoff_bins, "row_no")
        .withColumns(updated_cols)
        .select(*windows.columns)
    )


def _iter_tile_scores(
    queries: pa.Table, candidates: pa.Table, fits_double: bool, exclude_own: bool
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Yield a tile's score matrix in batches of queries, with candidates sorted by id."""
    if not queries.num_rows or not candidates.num_rows:
        return
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    query_matrix = _to_matrix(queries["vector"])
    candidate_matrix = _to_matrix(candidates["vector"])
    n_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
    for start in range(0, queries.num_rows, _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        query_cols = {
            name: queries[name][batch].to_numpy()
            for name in ("row_no", "id", "low", "high", "wanted")
        }
        scores = _multiply_matrices(
            query_matrix[batch, :n_dims], candidate_matrix[:, :n_dims].T, fits_double
        )
        if exclude_own:
            scores[query_cols["id"][:, None] == ids] = _NO_SCORE
        yield query_cols, ids, scores


def _multiply_matrices(
    left: np.ndarray, right: np.ndarray, fits_double: bool
) -> np.ndarray:
    """Multiply two integer matrices, clamping the result to ``[-MAX_SCORE, MAX_SCORE]``.

    The float64 product is much faster, so it is used when exact. Otherwise it serves to detect int64 overflow.
    """
    float_product = left.astype(np.float64) @ right.astype(np.float64)
    if fits_double:
        return float_product.astype(np.int64)
    saturated = np.sign(float_product).astype(np.int64) * MAX_SCORE
    return np.where(
        np.abs(float_product) < 1.5 * MAX_SCORE,
        (left @ right).clip(-MAX_SCORE, MAX_SCORE),
        saturated,
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _compute_histogram(
    queries: dict[str, np.ndarray],
    ids: np.ndarray,
    scores: np.ndarray,
    n_bins: int,
    bin_width: int,
) -> list[np.ndarray]:
    low = queries["low"]
    rows, columns = np.nonzero(
        (scores >= low[:, None]) & (scores <= queries["high"][:, None])
    )
    flat_indices = rows * n_bins + (scores[rows, columns] - low[rows]) // bin_width
    counts = np.bincount(flat_indices, minlength=len(low) * n_bins).reshape(-1, n_bins)
    # Prune bins below this tile's local cutoff, since they cannot contain the global kth score.
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (counts_above < queries["wanted"][:, None]))
    return [queries["row_no"][rows], bins, counts[rows, bins]]


def _select_top_candidates(
    queries: dict[str, np.ndarray], ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Select at most k candidates per query, regardless of how many tie with the kth score."""
    kth_score = queries["low"][:, None]
    ties = scores == kth_score
    rows, columns = np.nonzero(
        (scores > kth_score)
        | ties & (ties.cumsum(axis=1) <= queries["wanted"][:, None])
    )
    return [
        queries["row_no"][rows],
        queries["id"][rows],
        ids[columns],
        scores[rows, columns],
    ]
