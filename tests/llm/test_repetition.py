"""Tests for the quality rules against a brute-force count of repeated n-grams."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    get_executed_plan,
    generate_random_text,
    table,
    add_extra_columns,
    split_into_words,
)
from tests.support import get_shared_data_dir
from wearline.llm import queries, tables
from wearline.llm.repetition import (
    RepetitionRules,
    filter_quality,
    evaluate_quality,
    build_lcp_array,
    compute_metrics,
    build_suffix_array,
)

TEXTS = st.none() | st.lists(
    st.sampled_from(["a", "b", "é#", "\x1c", "\xa0", " ", " ", " ", "\n", "\r", "\v"])
).map("".join)


def compute_expected_coverage(words: list[str], n: int) -> list[bool]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [position in covered for position in range(len(words))]


def compute_expected_metrics(text: str | None, min_repeat: int) -> dict:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    covered = compute_expected_coverage(words, min_repeat)
    runs = [
        list(run)
        for is_covered, run in groupby(range(len(words)), covered.__getitem__)
        if is_covered
    ]
    longest = 0
    while any(compute_expected_coverage(words, longest + 1)):
        longest += 1
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": sum(compute_expected_coverage(words, 3)),
        "covered_words": sum(covered),
        "longest_repeat": longest,
        "repeat_spans": [{"start": run[0], "stop": run[-1] + 1} for run in runs],
    }


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp_lengths = [
        len(commonprefix([symbols[i:], symbols[j:]]))
        for i, j in zip(suffix_array, suffix_array[1:])
    ]
    assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
    assert build_lcp_array(np.array(symbols), np.array(suffix_array)).tolist() == [
        0,
        *lcp_lengths,
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 4))
def test_batch_metrics_match_per_text_brute_force(texts, min_repeat):
    metrics = pa.table(
        compute_metrics(pa.array(texts * 2, pa.string())[1:], min_repeat)
    )
    assert metrics.to_pylist() == [
        compute_expected_metrics(text, min_repeat) for text in (texts * 2)[1:]
    ]


def test_quality_thresholds_are_inclusive(spark):
    def make_text_with_repeat(repeat_length: int, n_unique_words: int) -> str:
        passage = " ".join(f"r{i}" for i in range(repeat_length))
        return " ".join([passage, *(f"u{i}" for i in range(n_unique_words)), passage])

    cases = [
        (0, 50),
        (0, 49),
        (15, 70),
        (15, 69),
        (200, 2000),
        (201, 2000),
        (25, 50),
        (25, 49),
        (9, 32),
    ]
    docs = table(
        spark,
        [
            (doc_id, make_text_with_repeat(*case), "s")
            for doc_id, case in enumerate(cases)
        ],
    )
    result = evaluate_quality(docs).orderBy("doc_id").collect()

    assert [row.base_failed for row in result] == [
        False,
        True,
        False,
        False,
        False,
        False,
        False,
        True,
        False,
    ]
    assert [row.kept for row in result] == [
        True,
        False,
        True,
        False,
        True,
        False,
        False,
        False,
        True,
    ]
    assert result[2].repeat_spans == [(0, 15), (85, 100)]
    assert filter_quality(docs, RepetitionRules(min_repeat=9)).count() == 3


def test_quality_rules_handle_edge_case_rows(spark):
    valid_text = generate_random_text(1, 80)
    rows = [
        (1, None, None),
        (2, "", "s"),
        (3, " \n", "s"),
        (4, "go " * 300_000, "s"),
        *[(None, valid_text, None)] * 2,
    ]
    docs = add_extra_columns(table(spark, rows), "KEPT", "n_words")

    quality_df = evaluate_quality(docs)

    assert quality_df.orderBy("doc_id").select(
        "doc_id", "n_words", "longest_repeat", "kept", "row"
    ).collect() == [
        *[
            (
                None,
                80,
                compute_expected_metrics(valid_text, 10)["longest_repeat"],
                True,
                "own row",
            )
        ]
        * 2,
        *[(doc_id, 0, 0, False, "own row") for doc_id in (1, 2, 3)],
        (4, 300_000, 299_999, False, "own row"),
    ]
    assert filter_quality(docs).collect() == docs.filter("doc_id IS NULL").collect()
    assert evaluate_quality(docs.limit(0)).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).selectExpr("string(unhex('61FF2062')) AS text")
    assert evaluate_quality(invalid_utf8_df).select(
        "n_words", "word_chars"
    ).collect() == [(2, 3)]


def test_filter_evaluates_udf_once_without_shuffle(spark):
    plan = get_executed_plan(
        filter_quality(tables.documents(spark, get_shared_data_dir("sf0.001")))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_matches_brute_force_on_shared_documents(spark):
    data_dir = get_shared_data_dir("sf0.001")
    texts = dict(tables.documents(spark, data_dir).select("doc_id", "text").collect())
    result = queries.document_quality(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        expected = compute_expected_metrics(
            texts[row.doc_id], RepetitionRules().min_repeat
        )
        del expected["repeat_spans"]
        assert {name: row[name] for name in expected} == expected
