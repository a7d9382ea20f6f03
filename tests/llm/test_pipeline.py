"""End-to-end pipeline test on synthetic documents, and per-stage tests on edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_random_text, table, add_extra_columns
from tests.support import run_concurrently
from wearline import workspace

STAGES = dict(corpus_pipeline.STAGES)


def stage_results(spark, docs) -> dict:
    def run_stage(name: str) -> tuple:
        result_df = STAGES[name](spark, docs, "")
        return result_df.dtypes, result_df.collect()

    return {
        name: future.result()
        for name, future in run_concurrently(run_stage, STAGES).items()
    }


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path, monkeypatch):
    clean = [
        (doc_id, generate_random_text(doc_id, 2000), "abc"[doc_id % 3])
        for doc_id in range(30)
    ]
    duplicates = [(100, clean[1][1], "b"), (101, clean[2][1].upper() + " more", "c")]
    passage = generate_random_text(50, 20)
    low_quality = [
        (200, "too short", "b"),
        (201, passage * 9, "c"),
        (202, f"{passage} {generate_random_text(51, 70)} {passage}", "c"),
    ]
    table(spark, clean + duplicates + low_quality).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(workspace, "_shared_folder", lambda _: str(shared_dir))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert all(
        row.doc_id < 30 and row.round_trip and row.n_tokens > 2000 for row in result
    )
    assert Counter("abc"[row.doc_id % 3] for row in result) == {
        "a": 5,
        "b": 10,
        "c": 15,
    }
    assert len({row.doc_id for row in result}) == 25
    assert len(list(shared_dir.iterdir())) == 1


def test_stages_handle_edge_case_rows_and_preserve_schema(spark):
    rows = [
        (1, None, None),
        (2, "", None),
        (None, generate_random_text(1, 60), None),
        *[(3, generate_random_text(2, 60), None)] * 2,
    ]
    rows += [(4, generate_random_text(3, 100_000), None)]
    docs = add_extra_columns(
        table(spark, rows),
        "kept",
        "fingerprint",
        "shard",
        "slot",
        "token_ids",
        "round_trip",
    )

    *filter_results, (_, encoded_rows) = stage_results(spark, docs).values()

    assert all(
        dtypes == docs.dtypes and {row.shard for row in output} == {"own shard"}
        for dtypes, output in filter_results
    )
    assert [Counter(row.doc_id for row in output) for _, output in filter_results] == [
        {None: 1, 3: 2, 4: 1},
        {1: 1, None: 1, 3: 1, 4: 1},
        {None: 1, 3: 2, 4: 1},
    ]
    assert Counter(
        (row.doc_id, row.n_tokens > 0, row.round_trip) for row in encoded_rows
    ) == Counter((doc_id, bool(text), True) for doc_id, text, _ in rows)


@pytest.mark.parametrize(
    ("rows", "sizes"), [([], [0, 0, 0, 0]), ([(None, None, None)], [0, 1, 0, 1])]
)
def test_stages_handle_empty_and_all_null_input(spark, rows, sizes):
    assert [
        len(result) for _, result in stage_results(spark, table(spark, rows)).values()
    ] == sizes
