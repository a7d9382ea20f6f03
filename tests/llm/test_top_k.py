"""Compare histogram-based top-k selection with a brute-force sort of all scores."""

import math
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import table, add_extra_columns
from tests.support import assert_matches_sql, get_shared_data_dir
from wearline.llm import queries
from wearline.llm.top_k import MAX_SCORE, quantize, top_k

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def compute_expected_top_k(
    query_rows: list, candidate_rows: list, k: int
) -> list[tuple]:
    def drop_nulls(rows: list) -> list:
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]

    expected = []
    for query_id, query in drop_nulls(query_rows):
        candidates = [
            (vec_id, vector)
            for vec_id, vector in drop_nulls(candidate_rows)
            if vec_id != query_id
        ]
        nearest = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(nearest, start=1)
        ]
    return sorted(expected)


@pytest.mark.parametrize(
    ("largest", "bins", "k"), [(1, 4, 7), (200, 64, 5), (10**9, 65_536, 3)]
)
def test_top_k_is_exact_across_multiple_tiles_and_passes(spark, largest, bins, k):
    rng = random.Random(largest)
    # Scores of the largest vectors differ only in digits that would be lost in double precision.
    lower_bound = -largest if largest < 1000 else largest - 2
    ids = rng.sample(range(-99, 400), 150)
    rows = [
        (vec_id, [rng.randint(lower_bound, largest) for _ in range(4)])
        for vec_id in ids
    ]
    rows += [(1000 + i, rows[0][1]) for i in range(75)]

    result_df = top_k(
        table(spark, rows[::4], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        k,
        block_rows=40,
        bins=bins,
    )

    assert sorted(result_df.collect()) == compute_expected_top_k(rows[::4], rows, k)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [5, 5, 5]),
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
    ]
    vectors_df = add_extra_columns(
        table(spark, rows, VECTORS_SCHEMA), "score", "rank", "id", "row_no"
    )
    assert sorted(top_k(vectors_df, vectors_df, 9).collect()) == compute_expected_top_k(
        rows, rows, 9
    )


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    single_df = table(spark, [(1, [3])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert [
        top_k(*inputs, 5).count()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    ] == [0, 0, 0]
    assert top_k(single_df, single_df, 5, exclude_own_id=False).collect() == [
        (1, 1, 1, 9)
    ]


def test_clamps_only_out_of_range_scores(spark):
    vectors_df = table(
        spark,
        [(1, [2**40]), (2, [2**41]), (3, [2**62]), (4, [2**21 + 1]), (5, [-(2**63)])],
        VECTORS_SCHEMA,
    )
    actual = (
        top_k(vectors_df.filter("vec_id = 1"), vectors_df, 4, bins=65_536)
        .orderBy("rank")
        .select("vec_id", "score")
        .collect()
    )
    assert actual == [
        (2, MAX_SCORE),
        (3, MAX_SCORE),
        (4, 2**61 + 2**40),
        (5, -MAX_SCORE),
    ]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    embedding_df = table(
        spark,
        [([0.1, -0.1, None, math.nan, math.inf, -math.inf],)],
        "embedding array<float>",
    )
    assert embedding_df.select(quantize(col("embedding"), 256)).first()[0] == [
        25,
        -26,
        None,
        None,
        None,
        None,
    ]


def test_nearest_vectors_query_matches_sql(spark):
    data_dir = get_shared_data_dir("sf0.1")
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), data_dir, queries.NEAREST_VECTORS_SQL
    )
