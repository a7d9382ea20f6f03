"""Tests for SimHash fingerprints, edges and near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    generate_random_text,
    table,
    add_extra_columns,
    split_into_words,
)
from tests.support import get_shared_data_dir
from wearline.llm import queries, simhash, tables
from wearline.llm.components import find_component_roots

ALL_BITS = 2**64 - 1


def compute_expected_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = split_into_words(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * votes.count("1") > len(bits))) for votes in zip(*bits)),
        2,
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def compute_expected_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compute_expected_groups(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & ALL_BITS).bit_count() <= max_distance
    )
    return compute_expected_roots(fingerprints, edges)


def flip_random_bits(rng: random.Random, bits: int, n_flips: int) -> int:
    return bits ^ sum(1 << position for position in rng.sample(range(64), n_flips))


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference_implementation(spark, size):
    texts = [
        None,
        "",
        " \t",
        "One",
        "a B\vc",
        "a b c d",
        "É é\xa0x A b C d e",
        "a tie",
        "x " * 70_000,
        generate_random_text(1, 500),
    ]
    rows = simhash.with_fingerprints(
        table(spark, [(1, text, None) for text in texts]), size
    ).collect()
    assert {row.text: row.fingerprint for row in rows} == {
        text: signed(compute_expected_fingerprint(text, size)) for text in texts
    }


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 5, 7])
def test_edges_match_pairs_within_max_hamming_distance(spark, max_distance):
    rng = random.Random(max_distance)
    base_hashes = [rng.getrandbits(64) for _ in range(1500)]
    distances = [
        rng.choice([1, max_distance, max_distance, max_distance + 1])
        for _ in base_hashes
    ]
    pairs = [
        sorted((signed(bits), signed(flip_random_bits(rng, bits, distance))))
        for bits, distance in zip(base_hashes, distances)
    ]
    fingerprints_df = table(
        spark, {(bits,) for pair in pairs for bits in pair}, "fingerprint long"
    )

    edges = (
        simhash.build_spanning_edges(fingerprints_df, max_distance)
        .select("parent", "node")
        .collect()
    )

    assert set(edges) == {
        tuple(pair)
        for pair, distance in zip(pairs, distances)
        if 0 < distance <= max_distance
    }


def test_tiling_skewed_buckets_preserves_connectivity(spark, as_if_large):
    rng = random.Random(2)
    dense_cluster = [flip_random_bits(rng, 0, rng.randrange(8)) for _ in range(600)]
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_random_bits(rng, chain[-1], 4))
    members = dict(
        zip(rng.sample(range(10_000), 661), map(signed, dense_cluster + chain))
    )
    members_df = table(spark, members.items(), "member long, fingerprint long")

    roots = dict(
        simhash.find_first_members(members_df, 4, tile_rows=16)
        .select("fingerprint", "first_member")
        .collect()
    )

    assert {
        member: roots[bits] for member, bits in members.items()
    } == compute_expected_groups(members, 4)


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    dense_cluster = [
        (signed(sum(1 << position for position in positions)),)
        for positions in combinations(range(64), 2)
    ]
    assert simhash.build_spanning_edges(
        table(spark, dense_cluster, "fingerprint long"), 4
    ).count() < 30 * len(dense_cluster)


def test_finds_connected_components_of_long_chains_and_stars(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((max(nodes[200:300]), node) for node in nodes[200:300]),
    ]
    edges += [rng.sample(nodes[300:], 2) for _ in range(70)]
    edges_df = table(
        spark,
        [(max(edge), min(edge)) for edge in edges if edge[0] != edge[1]],
        "node long, parent long",
    )
    expected = {
        node: root
        for node, root in compute_expected_roots(nodes, edges).items()
        if node != root
    }
    assert sorted(find_component_roots(edges_df).collect()) == sorted(expected.items())


def test_groups_and_deduplicates_edge_case_rows(spark, as_if_large):
    long_text = generate_random_text(1, 4000)
    duplicate_text = generate_random_text(2, 60)
    null_id_text = generate_random_text(3, 60)
    rows = [
        (7, None, None),
        (5, "", "s"),
        (9, long_text + " end", "s"),
        (8, long_text.upper(), "s"),
        (None, long_text, "s"),
    ]
    rows += [(100, duplicate_text, "s")] * 200 + [
        (doc_id, duplicate_text, "s") for doc_id in range(101, 300)
    ]
    rows += [(None, null_id_text, "s")] * 2 + [(8, generate_random_text(4, 60), "s")]
    docs = add_extra_columns(
        table(spark, rows), "fingerprint", "member", "component_id"
    )

    groups = (
        simhash.find_near_duplicate_groups(docs)
        .select("doc_id", "component_id")
        .collect()
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)

    components = [5, 5, 8, 8, 8, *[100] * 399, None, None, 8]
    assert sorted(groups, key=lambda row: str(tuple(row))) == sorted(
        zip((row[0] for row in rows), components), key=str
    )
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted((row[:4] for row in deduplicated_df.collect()), key=str) == sorted(
        ((*rows[i], "own fingerprint") for i in (1, 3, 5, -2, -1)), key=str
    )


def test_empty_input_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(table(spark, [])).collect() == []


def test_query_matches_brute_force_on_shared_documents(spark):
    data_dir = get_shared_data_dir("sf0.01")
    texts = tables.documents(spark, data_dir).select("doc_id", "text").collect()
    fingerprints = {
        doc_id: compute_expected_fingerprint(text) for doc_id, text in texts
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in compute_expected_groups(fingerprints, 4).items()
    ]
    assert sorted(queries.near_duplicates(spark, data_dir).collect()) == sorted(
        expected
    )
