"""Tests for the masked language model: normalisation, gradients, per-word reference scoring and held-out accuracy."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import table, add_extra_columns, split_into_words
from tests.support import get_shared_data_dir
from wearline.llm import queries, tables
from wearline.llm.pseudo_likelihood import (
    LanguageModel,
    TrainingSettings,
    score_documents,
    train_language_model,
)
from wearline.llm.window_network import NetworkShape, WindowNetwork

TINY_SHAPE = NetworkShape(reach=1, width=3, hidden=5, groups=3, group_size=4)
SMALL_SETTINGS = TrainingSettings(NetworkShape(groups=8, group_size=8), batch_words=128)


def generate_bracketed_phrases(seed: int, n_phrases: int) -> str:
    """Generate phrases where only right context predicts the first word and only left context predicts the last."""
    rng = random.Random(seed)
    bracket_ids = [rng.randrange(10) for _ in range(n_phrases)]
    return " ".join(
        f"open{bracket_id} filler{rng.randrange(300)} close{bracket_id}"
        for bracket_id in bracket_ids
    )


TRAINING_ROWS = [
    (doc_id, generate_bracketed_phrases(doc_id, 60), "s") for doc_id in range(300)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(spark, [*TRAINING_ROWS, (None, None, None), (1, "", None)]),
        SMALL_SETTINGS,
    )


def compute_expected_score(
    model: LanguageModel, counts: Counter, text: str | None
) -> float:
    shape = model.network.shape
    words = split_into_words(text)
    symbol_ids = dict(
        zip([*counts, *words], model.symbols.of(pa.array([*counts, *words])).tolist())
    )
    symbol_counts = Counter()
    for word, n in counts.items():
        symbol_counts[symbol_ids[word]] += n
    score = 0.0
    for i, word in enumerate(words):
        context_positions = [
            j for j in range(i - shape.reach, i + shape.reach + 1) if j != i
        ]
        window = [
            symbol_ids[words[j]] if 0 <= j < len(words) else shape.n_symbols
            for j in context_positions
        ]
        [symbol_log_prob] = model.network.log_probabilities(
            np.array([window]), np.array([symbol_ids[word]])
        )
        emission_prob = (
            1
            if word in model.symbols.shortlist
            else max(counts[word], 1) / (symbol_counts[symbol_ids[word]] + 1)
        )
        score += symbol_log_prob + math.log(emission_prob)
    return score


def make_random_network(shape: NetworkShape = TINY_SHAPE) -> WindowNetwork:
    network = WindowNetwork(
        shape, np.random.default_rng(1).normal(size=len(WindowNetwork(shape).weights))
    )
    network.layers["hidden"][:, -1], network.layers["hidden_bias"][-1] = 0, 1
    return network


def test_symbol_probabilities_sum_to_one():
    windows = np.tile([3, TINY_SHAPE.n_symbols], (TINY_SHAPE.n_symbols, 1))
    assert np.exp(
        make_random_network().log_probabilities(
            windows, np.arange(TINY_SHAPE.n_symbols)
        )
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("width", [3, 4])
def test_gradient_matches_finite_differences(width):
    network = make_random_network(replace(TINY_SHAPE, width=width))
    rng = np.random.default_rng(2)
    examples = rng.integers(TINY_SHAPE.n_symbols + 1, size=(30, 2)), rng.integers(
        TINY_SHAPE.n_symbols, size=30
    )

    def loss(weights: np.ndarray) -> float:
        return -WindowNetwork(network.shape, weights).log_probabilities(*examples).sum()

    steps = 1e-6 * np.eye(len(network.weights))
    numerical_gradient = [
        (loss(network.weights + step) - loss(network.weights - step)) / 2e-6
        for step in steps
    ]
    expected = WindowNetwork(network.shape, np.array(numerical_gradient))
    # The constant hidden unit that supplies the output biases is frozen.
    expected.layers["hidden"][:, -1] = expected.layers["hidden_bias"][-1] = 0
    assert network.gradient(*examples) == pytest.approx(expected.weights, abs=1e-6)


def test_model_uses_bidirectional_context(spark, model):
    [held_out] = score_documents(
        table(spark, [(1, generate_bracketed_phrases(-1, 500), "s")]), model
    ).collect()
    # Bidirectional context determines both brackets; a unidirectional model would add ln(10) loss per phrase for one.
    assert -held_out.log_likelihood / 500 < math.log(300) + math.log(10) / 4


@pytest.mark.parametrize("lexicon_words", [0, 25, 10_000])
def test_scores_match_per_word_sum_regardless_of_broadcast_size(
    spark, model, as_if_large, lexicon_words
):
    counts = Counter(
        word for _, text, _ in TRAINING_ROWS for word in split_into_words(text)
    )
    texts = [
        None,
        "",
        "\n",
        "open1",
        "never Seen 語 open2",
        "x" * 200_000,
        generate_bracketed_phrases(7, 100),
        generate_bracketed_phrases(7, 100),
    ]
    rows = [(i // 2 or None, text, None) for i, text in enumerate(texts)]
    docs = add_extra_columns(table(spark, rows), "score", "n_tokens", "row_no")

    scores = (
        score_documents(docs, model, lexicon_words=lexicon_words)
        .orderBy("doc_id", "n_tokens")
        .collect()
    )

    assert dict(model.word_counts.collect()) == counts
    expected = sorted(
        rows, key=lambda row: (row[0] or 0, len(split_into_words(row[1])))
    )
    assert [row[:2] for row in scores] == [
        (doc_id, len(split_into_words(text))) for doc_id, text, _ in expected
    ]
    expected_scores = [
        compute_expected_score(model, counts, text) for _, text, _ in expected
    ]
    assert [row.log_likelihood for row in scores] == pytest.approx(
        expected_scores, rel=1e-5
    )
    assert all((row.pseudo_perplexity is None) == (row.n_tokens == 0) for row in scores)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(str(tmp_path / "model"))
    docs = table(spark, [(1, generate_bracketed_phrases(1, 100_000), "s")])
    [score] = score_documents(
        docs, LanguageModel.load(spark, str(tmp_path / "model"))
    ).collect()
    assert [score] == score_documents(
        docs, model
    ).collect() and score.n_tokens == 300_000


def test_empty_corpus_produces_uniform_model(spark):
    uniform_model = train_language_model(table(spark, []), SMALL_SETTINGS)
    assert score_documents(table(spark, []), uniform_model).collect() == []
    [score] = score_documents(
        table(spark, [(1, "any two", "s")]), uniform_model
    ).collect()
    assert score.pseudo_perplexity == pytest.approx(SMALL_SETTINGS.shape.n_symbols)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    docs = tables.documents(spark, get_shared_data_dir("sf0.01")).repartition(
        2, "doc_id"
    )
    trained = train_language_model(docs.filter("pmod(hash(text), 5) > 0"))
    unigram_baseline = WindowNetwork.from_counts(
        trained.network.shape, trained.symbol_counts, 1
    )

    def compute_nats_per_word(network: WindowNetwork) -> float:
        scorer = LanguageModel(
            network, trained.symbols, trained.symbol_counts, trained.word_counts
        )
        scores_df = score_documents(docs.filter("pmod(hash(text), 5) = 0"), scorer)
        return scores_df.selectExpr("-sum(log_likelihood) / sum(n_tokens)").first()[0]

    assert (
        compute_nats_per_word(trained.network)
        < compute_nats_per_word(unigram_baseline) - 0.5
    )


def test_query_scores_all_shared_documents(spark):
    data_dir = get_shared_data_dir("sf0.001")
    texts = tables.documents(spark, data_dir).select("doc_id", "text").collect()
    scores = queries.document_likelihoods(spark, data_dir).collect()
    assert sorted(row[:2] for row in scores) == sorted(
        (doc_id, len(split_into_words(text))) for doc_id, text in texts
    )
    assert all(1 < row.pseudo_perplexity < math.inf for row in scores)
