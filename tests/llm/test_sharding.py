"""Tests that shards are balanced, contiguous, stratified and independent of input order and partitioning."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import get_executed_plan, table, add_extra_columns
from tests.support import get_shared_data_dir
from wearline.llm import queries, tables
from wearline.llm.sharding import assign_shards, write_shards

ROWS = [
    (doc_id, f"text {doc_id}", ["hot", "hot", "hot", "b", "b", None, ""][doc_id % 7])
    for doc_id in range(1400)
]
ROWS += [(5, "the same row", "twins")] * 400 + [
    (None, None, "rare"),
    (None, "x" * 2_000_000, "rare"),
    (5, "", "rare"),
]


def assert_balanced_and_contiguous(sharded_rows: list, n_shards: int) -> None:
    sizes = Counter(row.shard for row in sharded_rows)
    assert (
        sorted(sizes) == list(range(n_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert sorted((row.shard, row.slot) for row in sharded_rows) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]


def test_shards_and_shard_prefixes_are_stratified_by_source(spark, as_if_large):
    sharded_df = assign_shards(
        add_extra_columns(table(spark, ROWS), "SLOT", "draw", "origin"), 7
    )
    sharded_rows = sharded_df.collect()

    assert "Python" not in get_executed_plan(sharded_df)
    assert Counter(row[:4] for row in sharded_rows) == Counter(
        (*row, "own draw") for row in ROWS
    )
    assert_balanced_and_contiguous(sharded_rows, 7)
    source_counts = Counter(source for _, _, source in ROWS)
    for shard in range(7):
        for length in (20, 100, 300):
            prefix = [
                row.source
                for row in sharded_rows
                if row.shard == shard and row.slot < length
            ]
            assert all(
                abs(prefix.count(source) - n * len(prefix) / len(ROWS)) < 2.5
                for source, n in source_counts.items()
            )


def test_order_depends_only_on_seed(spark):
    def collect_assignments(rows: list, partitions: int, seed: int) -> Counter:
        return Counter(
            assign_shards(table(spark, rows, partitions=partitions), 3, seed).collect()
        )

    assert (
        collect_assignments(ROWS[::-1], 5, seed=1)
        == collect_assignments(ROWS, 1, seed=1)
        != collect_assignments(ROWS, 1, seed=2)
    )


def test_small_or_empty_input_leaves_shards_empty(spark):
    assert sorted(
        assign_shards(table(spark, ROWS[:2]), 16).select("shard", "slot").collect()
    ) == [(0, 0), (8, 0)]
    assert assign_shards(table(spark, []), 16).collect() == []
    with pytest.raises(ValueError):
        assign_shards(table(spark, []), 0)


def test_shards_are_written_in_slot_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sharded_df = assign_shards(table(spark, ROWS[:100]), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))

    output_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert Counter(output_df.collect()) == Counter(sharded_df.collect())
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_query_assigns_all_shared_documents_to_shards(spark):
    data_dir = get_shared_data_dir("sf0.01")
    sharded_rows = queries.document_shards(spark, data_dir).collect()
    texts = tables.documents(spark, data_dir).select("doc_id", "text").collect()

    assert_balanced_and_contiguous(sharded_rows, 16)
    assert sorted((*row[:4], row.grown_shard) for row in sharded_rows) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    )
