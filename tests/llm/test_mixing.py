"""Tests for mix targets against a reference implementation, and for the splitting tree's sampling distribution."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    get_executed_plan,
    generate_random_text,
    table,
    add_extra_columns,
    split_into_words,
)
from tests.support import get_shared_data_dir
from wearline.llm import queries, tables
from wearline.llm.mixing import (
    MixSettings,
    assign_cycled_weights,
    mix_sources,
    plan_mix,
)
from wearline.llm.splitting_tree import hypergeometric_sql, split_quotas

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: Fraction(remaining * weight, sum(uncapped.values()))
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_mixed_to_cycled_weights(report: list, docs: list) -> None:
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_into_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = compute_expected_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )

    assert Counter((row.doc_id, row.size, row.source) for row in report) == Counter(
        (doc_id, len(split_into_words(text)), source) for doc_id, text, source in docs
    )
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        copies = [row.copies for row in source_rows if row.size] or [0]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(copies) <= min(3, min(copies) + 1)


def test_samples_follow_hypergeometric_distribution(spark):
    small_sql = hypergeometric_sql("20L", "7L", "15L", "id")
    large_sql = hypergeometric_sql("20000L", "400L", "5000L", "id")
    samples = (
        spark.range(4000)
        .selectExpr(f"{small_sql} AS small", f"{large_sql} AS large")
        .toPandas()
    )
    for k in range(8):
        probability = math.comb(7, k) * math.comb(13, 15 - k) / math.comb(20, 15)
        assert abs((samples.small == k).mean() - probability) <= 4 * math.sqrt(
            probability / 4000
        )
    assert samples.large.mean() == pytest.approx(100, abs=0.6)
    assert samples.large.var() == pytest.approx(100 * 0.98 * 0.75, rel=0.1)


@pytest.mark.parametrize(
    ("n_shards", "sources_per_tree", "n_trees"), [(1, 9, 1), (7, 9, 1), (100, 2, 3)]
)
def test_split_quotas_assigns_each_block_once_to_balanced_shards(
    spark, n_shards, sources_per_tree, n_trees
):
    quotas = {10: 5000, 20: 1, 30: 333, 40: 2500, 50: 17}

    assignments_df = split_quotas(
        table(spark, quotas.items(), "source_no long, quota long"),
        n_shards,
        1,
        sources_per_tree,
    )

    blocks, sizes = defaultdict(list), Counter()
    for row in assignments_df.collect():
        blocks[row.source_no] += range(row.first_block, row.first_block + row.n_blocks)
        sizes[row.shard] += row.n_blocks
    assert all(
        sorted(blocks[source]) == list(range(quota)) for source, quota in quotas.items()
    )
    assert (
        sorted(sizes) == list(range(n_shards))
        and max(sizes.values()) - min(sizes.values()) <= n_trees
    )


def test_edge_case_rows_and_skewed_source_meet_targets_regardless_of_partitioning(
    spark, as_if_large
):
    rows = [
        (
            doc_id,
            generate_random_text(doc_id, 1 + doc_id % 40),
            "hot" if doc_id % 3 else "é",
        )
        for doc_id in range(600)
    ]
    rows += [(7, "the same row", "Z")] * 300 + [
        (None, "no id here", None),
        (None, "nor here", ""),
    ]
    rows += [
        (900, None, "blank"),
        (901, " ", "hot"),
        (902, generate_random_text(1, 9000), "\U0001f600"),
        (903, "tiny", "\uffff"),
    ]

    def collect_report(partitions: int) -> list:
        docs = table(spark, rows, partitions=partitions)
        return plan_mix(docs, assign_cycled_weights(docs, (1, 2, 3))).report().collect()

    baseline = collect_report(1)
    assert_mixed_to_cycled_weights(baseline, rows)
    assert Counter(collect_report(7)) == Counter(baseline)


def test_each_shard_is_shuffled_and_matches_source_weights(spark):
    rows = [(doc_id, "one two", "abc"[doc_id % 3]) for doc_id in range(6000)] + [
        (1, "one two", "b")
    ] * 50
    docs = add_extra_columns(table(spark, rows), "shard", "size")
    weights_df = table(
        spark,
        [("a", 1.0), ("b", 1.0), ("b", 2.0), ("c", math.nan), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )

    mixed_df = mix_sources(docs, weights_df, MixSettings(min_shards=4))

    assert "Python" not in get_executed_plan(mixed_df)
    mixed_pdf = mixed_df.drop("tags").toPandas()
    assert mixed_pdf.shard.is_monotonic_increasing
    assert mixed_pdf.source.value_counts().to_dict() == pytest.approx(
        {"a": 6050 / 4, "b": 6050 * 3 / 4}, abs=0.5
    )
    assert (
        set(mixed_pdf["size"]) == {"own size"}
        and not mixed_pdf[mixed_pdf.doc_id != 1].duplicated(["doc_id", "epoch"]).any()
    )
    for _, shard in mixed_pdf.groupby("shard"):
        is_a = shard.source == "a"
        assert shard.slot.tolist() == list(range(len(shard))) and len(
            shard
        ) == pytest.approx(6050 / 4, rel=0.05)
        assert is_a.mean() == pytest.approx(1 / 4, abs=0.06)
        assert (is_a != is_a.shift()).mean() == pytest.approx(3 / 8, abs=0.08)


def test_oversized_mix_is_capped_at_max_epochs(spark):
    docs = table(spark, [(1, "a b", "s"), (2, "c", "t")])
    report_df = plan_mix(
        docs, assign_cycled_weights(docs, (1,)), MixSettings(share=10, max_epochs=2)
    ).report()
    assert sorted(report_df.select("doc_id", "target", "taken").collect()) == [
        (1, 4.0, 4),
        (2, 2.0, 2),
    ]


def test_query_meets_targets_on_shared_documents(spark):
    data_dir = get_shared_data_dir("sf0.01")
    docs = (
        tables.documents(spark, data_dir).select("doc_id", "text", "source").collect()
    )
    assert_mixed_to_cycled_weights(queries.source_mix(spark, data_dir).collect(), docs)
