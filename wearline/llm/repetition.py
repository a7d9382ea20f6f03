"""Quality rules that filter out short and repetitive documents, using a word-level suffix array.

Suffixes with a common prefix are adjacent in the suffix array, so every repeated sequence is an interval of the
longest-common-prefix (LCP) array. The deepest interval containing a suffix is the longest repeat starting at that
position. Maximal repeats are those not contained in any other, so both sets cover the same spans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from wearline.llm.batches import (
    make_list_array,
    split_words,
    get_string_buffers,
    sanitize_utf8,
    with_computed_columns,
)
from wearline.llm.rows import column, unpack_row, pack_row

# Characters that are frequent in markup and junk but rare in prose.
SYMBOLS = b"#*$%&|<>"

METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    covered_words long, longest_repeat long, repeat_spans array<struct<start: long, stop: long>>"""

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class RepetitionRules:
    """Document quality thresholds. All bounds are inclusive and all lengths are in words."""

    min_words: int = 50
    max_repeat_window_percent: int = 50
    min_repeat: int = 10
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def evaluate_quality(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every row, replacing input columns with the same names.

    - ``n_words``, ``word_chars``: the number of words (split on ASCII whitespace) and their total code points.
    - ``n_symbols``: characters in ``SYMBOLS``. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words inside a trigram that occurs at least twice.
    - ``repeat_spans``: the union of all occurrences (including first and overlapping ones) of repeats of at least
      ``min_repeat`` words, as zero-based half-open word ranges. Its size is ``covered_words`` and ``covered_fraction``.
    - ``longest_repeat``: the length of the longest repeated sequence, even if shorter than ``min_repeat``.
    - ``base_failed``: too few words, or too many in repeated trigrams.
    - ``kept``: not ``base_failed``, and within the limits on covered fraction and longest repeat.

    A null or blank text scores 0 on every metric and is rejected. Rows are evaluated independently, so duplicates
    are preserved, other columns have no effect and empty input gives empty output. Texts are never truncated, and
    memory use is linear in text length.
    """
    min_repeat = rules.min_repeat
    metrics_df = with_computed_columns(
        docs,
        sanitize_utf8(text_col),
        METRICS_SCHEMA,
        lambda texts: compute_metrics(texts, min_repeat),
    )
    n_words = col("n_words")
    covered_fraction = col("covered_words") / greatest(n_words, lit(1))
    exceeds_window_limit = (
        100 * col("n_repeat_words") > rules.max_repeat_window_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | exceeds_window_limit
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        col("longest_repeat") <= rules.max_longest_repeat
    )
    return metrics_df.withColumns(
        {
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def filter_quality(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns unchanged."""
    packed_df = docs.select(pack_row(), column(text_col).alias("text"))
    return unpack_row(evaluate_quality(packed_df, rules).filter("kept"))


def compute_metrics(texts: pa.Array, min_repeat: int) -> dict:
    """Compute the ``METRICS_SCHEMA`` columns for a chunk of texts."""
    words, doc_indices = split_words(texts)

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts)).astype(np.int64)

    # Documents use disjoint symbols, so one suffix array covers the chunk and no repeat crosses a document boundary.
    repeat_lengths = find_longest_repeats(_encode_per_document(words, doc_indices))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices, repeat_lengths)
    is_covered = _compute_coverage_mask(repeat_lengths, min_repeat)
    data, offsets = get_string_buffers(words)
    symbol_word_indices = (
        np.searchsorted(
            offsets, np.flatnonzero(np.isin(data, list(SYMBOLS))), side="right"
        )
        - 1
    )
    return {
        "n_words": np.bincount(doc_indices, minlength=len(texts)),
        "word_chars": sum_per_document(pc.utf8_length(words).to_numpy()),
        "n_symbols": np.bincount(
            doc_indices[symbol_word_indices], minlength=len(texts)
        ),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": sum_per_document(
            _compute_coverage_mask(repeat_lengths, _WINDOW_WORDS)
        ),
        "covered_words": sum_per_document(is_covered),
        "longest_repeat": longest_repeat,
        "repeat_spans": _find_covered_spans(is_covered, doc_indices, len(texts)),
    }


def find_longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated sequence starting at each position."""
    repeat_lengths = np.zeros(len(symbols), np.int64)
    if len(symbols):
        suffix_array = build_suffix_array(symbols)
        lcp = build_lcp_array(symbols, suffix_array)
        repeat_lengths[suffix_array] = np.maximum(lcp, np.r_[lcp[1:], 0])
    return repeat_lengths


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each iteration sorts only the suffixes that are still tied."""
    n = len(symbols)
    suffix_array = np.arange(n)
    unresolved = np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    keys, prefix_length = symbols, 1
    while len(unresolved):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[unresolved[sort_order]]
        keys = keys[sort_order]
        suffix_array[unresolved] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, unresolved + 1, 0)
        )
        is_tied = ~(is_group_start & np.r_[is_group_start[1:], True])
        unresolved = unresolved[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * (n + 1) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``suffix_array``. Symbols must be non-negative.

    A match that continues the match at the previous position shares its end position. Only the remaining matches
    are compared, which takes O(n log n) steps even for a text of one repeated word.
    """
    n = len(symbols)
    padded = np.r_[symbols, -1]
    positions = np.arange(n)
    predecessor = np.empty(n, np.int64)
    predecessor[suffix_array] = np.r_[n, suffix_array[:-1]]
    is_match = symbols == padded[predecessor]
    is_continuation = np.r_[False, is_match[:-1] & (np.diff(predecessor) == 1)]
    match_ends = positions + is_match
    active = np.flatnonzero(is_match & ~is_continuation)
    width = 1
    while len(active):
        lookahead = match_ends[active, None] + np.arange(width)
        shift = (predecessor[active] - active)[:, None]
        is_equal = padded.take(lookahead, mode="clip") == padded.take(
            lookahead + shift, mode="clip"
        )
        n_matched = np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)
        match_ends[active] += n_matched
        active = active[n_matched == width]
        width = 2 * width
    return (np.maximum.accumulate(match_ends) - positions)[suffix_array]


def _encode_per_document(strings: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Encode strings as integers that are equal if and only if both the string and the document match."""
    return doc_indices * len(strings) + strings.dictionary_encode().indices.to_numpy()


def _compute_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
        )
        > positions
    )


def _find_covered_spans(
    is_covered: np.ndarray, doc_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    same_span = is_covered[1:] & is_covered[:-1] & (doc_indices[1:] == doc_indices[:-1])
    span_starts = np.flatnonzero(is_covered & np.r_[True, ~same_span])
    span_ends = np.flatnonzero(is_covered & np.r_[~same_span, True])
    doc_starts = np.searchsorted(doc_indices, doc_indices[span_starts])
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_starts, span_ends + 1 - doc_starts], ["start", "stop"]
    )
    return make_list_array(
        np.bincount(doc_indices[span_starts], minlength=n_texts), spans
    )


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines_per_doc = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_doc.flatten()
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "")
    doc_indices = lines_per_doc.value_parent_indices().filter(has_word).to_numpy()
    # Sorting only reorders lines within a document, so the result stays aligned with doc_indices.
    line_ids = np.sort(_encode_per_document(lines.filter(has_word), doc_indices))
    return np.bincount(
        doc_indices[1:][line_ids[1:] == line_ids[:-1]], minlength=len(texts)
    )
