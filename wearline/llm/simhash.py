"""SimHash near-duplicate detection, using an exact anchor-point similarity join (Afrati et al., 2014).

The anchors are the codewords of a Hamming code with covering radius 1, so each bit string has a *home* anchor at
most one bit away, where it is indexed (flagged ``resident``). A string that *probes* every anchor within 1 + t bits
therefore finds all strings within t bits of it at their home anchors.

A code over all 64 bits would need thousands of probes per fingerprint. However, fingerprints within 4 bits differ by
at most 2 in the first half or at most 1 in the second, so each half is covered separately. That gives 2^28 anchors
and about 96 probes per distinct fingerprint, and only about one in a million unrelated pairs is compared.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, struct

from wearline.functions.draws import SEED
from wearline.llm.batches import (
    concatenated_ranges,
    iter_weighted_slices,
    split_words,
    get_string_buffers,
    sanitize_utf8,
    with_computed_columns,
)
from wearline.llm.components import find_component_roots, contract_to_stars
from wearline.llm.rows import column, fetch_rows, look_up, row_key, unpack_row
from wearline.operators.skew import MAX_HOT_KEYS
from wearline.session import create_small_dataframe
from wearline.workspace import materialize, scratch_scope

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# A hot anchor is split into tiles of about this many indexed rows and this many probe rows.
TILE_ROWS = 4096

_PAIRS_PER_BATCH = 1 << 20
_SAMPLES_PER_TILE = 32


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. A bit is set if it is set in over half of the text's shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle is joined with single spaces and hashed with
    XXH64. A text shorter than ``shingle_words`` forms one shingle. A null or blank text has fingerprint 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(
        docs, sanitize_utf8(text_col), "fingerprint long", fingerprint_fn
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, so all null and blank texts form one group.
    Rows with null or duplicate ids are matched on their own text; ``component_id`` is null only if all ids in the
    group are null. Texts are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    texts_df = docs.select(
        column(id_col).alias("member"), column(text_col).alias("text")
    )
    members_df = materialize(
        with_fingerprints(texts_df, shingle_words).drop("text"), "fingerprints"
    )
    labelled_df = look_up(
        members_df, find_first_members(members_df, max_distance), "fingerprint"
    )
    return labelled_df.selectExpr(
        "member AS doc_id", "fingerprint", "first_member AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per group, as defined by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the full row, and
    identical rows are deduplicated. All columns are preserved, regardless of their names.
    """
    sort_key = struct(column(id_col).isNull().alias("lacks_id"), row_key(docs, id_col))
    texts_df = docs.select(sort_key.alias("member"), column(text_col).alias("text"))
    members_df = materialize(
        with_fingerprints(texts_df, shingle_words).drop("text"), "fingerprints"
    )
    representatives_df = materialize(
        find_first_members(members_df, max_distance)
        .select("first_member.key")
        .distinct(),
        "keepers",
    )
    return unpack_row(
        fetch_rows(docs, id_col, members_df.select("member.key"), representatives_df)
    )


def find_first_members(
    members_df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``first_member``, the smallest ``member`` in its connected component."""
    with scratch_scope(members_df.sparkSession):
        # Deduplicate first so each fingerprint is assigned to its anchors only once.
        distinct_df = materialize(
            members_df.groupBy("fingerprint").agg(F.min("member").alias("member")),
            "distinct",
        )
        roots_df = find_component_roots(
            build_spanning_edges(
                distinct_df.select("fingerprint"), max_distance, tile_rows
            )
        )
        components_df = distinct_df.join(
            roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        components_df = materialize(
            components_df.withColumn("root", coalesce("root", "fingerprint")), "rooted"
        )
        first_members_df = materialize(
            components_df.groupBy("root").agg(F.min("member").alias("first_member")),
            "firsts",
        )
        labelled_df = look_up(
            components_df.drop("member"), first_members_df, "root"
        ).drop("root")
        return materialize(labelled_df, "components", outlive_scope=True)


def build_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Build ``(node, parent)`` edges with the same components as the graph of all pairs within ``max_distance``.

    Each tile emits fewer edges than it has rows, regardless of how many of its pairs match.
    """
    assignments_df = _assign_anchors(fingerprints_df, max_distance)
    hot_anchors_df = broadcast(
        _find_hot_anchors(fingerprints_df, max_distance, tile_rows)
    )
    sliced_df = assignments_df.join(hot_anchors_df, "anchor", "left").fillna(
        1, ["resident_slices", "visitor_slices"]
    )
    tiled_df = sliced_df.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), if(resident, resident_slices, visitor_slices)) AS own",
        "explode(sequence(0L, if(resident, visitor_slices, resident_slices) - 1)) AS other",
    ).selectExpr(
        "xxhash64(anchor, if(resident, own, other), if(resident, other, own)) AS tile",
        "resident",
        "fingerprint",
    )
    compare_fn = partial(_compare_in_tiles, max_distance=max_distance)
    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_fn, "node long, parent long")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict:
    words, doc_indices = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(doc_indices, minlength=len(texts))
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_starts = concatenated_ranges(np.cumsum(n_words) - n_words, n_shingles)

    word_buffer, offsets = get_string_buffers(
        pc.binary_join_element_wise(words, "", " ")
    )
    spans = zip(
        offsets[shingle_starts].tolist(),
        (offsets[shingle_starts + np.repeat(widths, n_shingles)] - 1).tolist(),
    )
    data = word_buffer.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(data[start:stop], HASH_SEED) for start, stop in spans], "<u8"
    )

    # Per-document byte histograms take 8 passes, whereas counting individual bits would take 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return {
        "fingerprint": np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None]
        ).view("<i8")
    }


def _assign_anchors(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(anchor, resident, fingerprint)`` rows: one per fingerprint part at its home anchor, and one per probe.

    Codewords are the bit strings whose *syndrome*, the XOR of the positions of their set bits, is 0. XORing a string
    with a mask that has the same syndrome therefore gives an anchor.
    """
    if not 0 <= max_distance <= 11:
        raise ValueError(f"max_distance must be from 0 to 11, not {max_distance}")
    n_parts = 2 if max_distance <= 5 else 4
    width = 64 // n_parts
    # If every part exceeded its threshold, the distances would add up to more than max_distance.
    thresholds = [
        (max_distance - part) // n_parts
        for part in range(min(n_parts, max_distance + 1))
    ]
    patterns = [
        (part, reduce(xor, positions, 0), sum(1 << pos for pos in positions), False)
        for part, threshold in enumerate(thresholds)
        for n_flips in range(threshold + 2)
        for positions in combinations(range(width), n_flips)
    ]
    home_masks = [0, *(1 << pos for pos in range(1, width))]
    patterns += [
        (part, *syndrome_and_mask, True)
        for part in range(len(thresholds))
        for syndrome_and_mask in enumerate(home_masks)
    ]
    patterns_df = create_small_dataframe(
        fingerprints_df.sparkSession,
        [(*pattern, home_masks[pattern[1]]) for pattern in patterns],
        "part int, syndrome int, move long, resident boolean, to_home long",
    )

    part_mask = (1 << width) - 1
    parts_expr = ", ".join(
        f"shiftright(fingerprint, {width * part}) & {part_mask}L"
        for part in range(len(thresholds))
    )
    parity_masks = [
        sum(1 << pos for pos in range(width) if pos >> bit & 1)
        for bit in range(width.bit_length() - 1)
    ]
    syndrome_expr = " + ".join(
        f"bit_count(value & {mask}L) % 2 * {1 << bit}"
        for bit, mask in enumerate(parity_masks)
    )
    parts_df = fingerprints_df.selectExpr(
        "fingerprint", f"posexplode(array({parts_expr})) AS (part, value)"
    )
    candidates_df = parts_df.withColumn("syndrome", expr(syndrome_expr)).join(
        broadcast(patterns_df), ["part", "syndrome"]
    )
    # Each pair only needs to be compared once, so skip anchors below the fingerprint's home anchor.
    pruned_df = candidates_df.filter("(value ^ move) >= (value ^ to_home)")
    return pruned_df.selectExpr(
        f"(value ^ move) * {n_parts} + part AS anchor", "resident", "fingerprint"
    )


def _find_hot_anchors(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return slice counts for the indexed and probe rows of up to ``MAX_HOT_KEYS`` of the most skewed anchors.

    Sizes are estimated from a sample. They only affect partitioning, not which pairs are compared.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_TILE / tile_rows)
    sample_df = _assign_anchors(
        fingerprints_df.sample(sample_fraction, SEED), max_distance
    )
    slice_counts_df = sample_df.groupBy("anchor").agg(
        expr(
            f"greatest(1, ceil(count_if(resident) / {sample_fraction * tile_rows}D))"
        ).alias("resident_slices"),
        expr(
            f"greatest(1, ceil(count_if(NOT resident) / {sample_fraction * tile_rows}D))"
        ).alias("visitor_slices"),
    )
    n_tiles = expr("resident_slices * visitor_slices")
    return (
        slice_counts_df.filter(n_tiles > 1)
        .orderBy(n_tiles.desc(), "anchor")
        .limit(MAX_HOT_KEYS)
    )


def _compare_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_tile(batches):
        tile_ids, is_indexed, fingerprints = (col.to_numpy() for col in table.columns)
        indexed = fingerprints[is_indexed]
        probes = fingerprints[~is_indexed]
        starts = np.searchsorted(tile_ids[is_indexed], tile_ids[~is_indexed])
        counts = (
            np.searchsorted(tile_ids[is_indexed], tile_ids[~is_indexed], side="right")
            - starts
        )
        nodes = parents = fingerprints[:0]
        for chunk in iter_weighted_slices(counts, _PAIRS_PER_BATCH):
            left = np.repeat(probes[chunk], counts[chunk])
            right = indexed[concatenated_ranges(starts[chunk], counts[chunk])]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left != right)
            nodes, parents = contract_to_stars(
                np.r_[nodes, left[is_match]], np.r_[parents, right[is_match]]
            )
        yield pa.record_batch({"node": nodes, "parent": parents})


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile so that no tile is split across output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if (
            last_tile_start
            or pending
            and pending[-1]["tile"][-1].as_py() != tile_ids[0]
        ):
            yield pa.Table.from_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.Table.from_batches(pending)
