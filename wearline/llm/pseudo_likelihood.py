"""Score documents by masked pseudo-likelihood: the sum of each word's log-probability given its surrounding context.

    P(word | window) = P(symbol | window) * count(word) / count(symbol)

The most frequent words each get a dedicated symbol; the rest are hashed into shared symbols by suffix and
capitalization. A window network predicts the symbol, and exact corpus counts distribute a shared symbol's probability
among its words, so the model covers a vocabulary of any size.

Training is data-parallel and reads every document. Each task trains a replica of the network on its partition, and
Spark averages the replicas. This runs in a few steps over disjoint corpus splits of increasing size, so the replicas'
hidden units are aligned before most of the data is consumed.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise, product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    exp,
    explode,
    log,
    monotonically_increasing_id,
    octet_length,
    try_divide,
)

from wearline.functions.draws import SEED, uniform_draw
from wearline.functions.values import quoted
from wearline.llm.batches import (
    iter_chunks,
    make_list_array,
    split_words,
    get_string_buffers,
    sanitize_utf8,
    with_computed_columns,
)
from wearline.llm.rows import column
from wearline.llm.window_network import NetworkShape, WindowNetwork
from wearline.sources import filesystem
from wearline.workspace import materialize, scratch_scope

# Cap the broadcast word counts at 20 MB. Counts for all other words come from a join, with the same result.
LEXICON_WORDS = 1 << 18
LEXICON_WORD_BYTES = 64

_CHUNK_BYTES = 4 << 20
_WORDS_PER_BATCH = 1024

# Weight deltas are summed in fixed point (multiples of 1/4096), so the average is independent of summation order.
_FIXED_POINT_SCALE = 4096


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. Every epoch averages the replicas at each cumulative corpus fraction in ``averaging_points``."""

    shape: NetworkShape = NetworkShape()
    epochs: int = 1
    averaging_points: tuple[float, ...] = (0.1, 0.4, 1.0)
    batch_words: int = 2048
    learning_rate: float = 0.1
    seed: int = SEED


class SymbolMapper:
    """Maps words to symbol ids: dedicated ids for the ``shortlist`` first, then shared hash buckets."""

    def __init__(self, shortlist: list[str], n_symbols: int):
        self.shortlist = shortlist
        self.n_shared = n_symbols - len(shortlist)

    def of(self, words: pa.StringArray) -> np.ndarray:
        data, offsets = get_string_buffers(words)
        suffix = np.zeros(len(words), np.uint32)
        for i in (1, 2, 3):
            suffix = suffix << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        first_byte = data[offsets[:-1]]
        # Fibonacci hashing: the multiplier is 2^32 divided by the golden ratio.
        bucket_ids = (suffix * np.uint32(2654435769) >> 12) % (self.n_shared // 2) * 2
        bucket_ids += (first_byte >= ord("A")) & (first_byte <= ord("Z"))
        shortlist_ids = (
            pc.index_in(words, pa.array(self.shortlist, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            shortlist_ids >= 0, shortlist_ids, len(self.shortlist) + bucket_ids
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``word_counts`` has columns ``(word, n)`` and grows with the corpus; the rest is fixed-size."""

    network: WindowNetwork
    symbols: SymbolMapper
    symbol_counts: np.ndarray
    word_counts: DataFrame

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        self.word_counts.write.parquet(f"{folder}/word_counts")
        state = {
            "shape": asdict(self.network.shape),
            "weights": self.network.weights.tolist(),
            "shortlist": self.symbols.shortlist,
            "symbol_counts": self.symbol_counts.tolist(),
        }
        filesystem.write_text(
            self.word_counts.sparkSession, f"{folder}/network.json", json.dumps(state)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        state = json.loads(filesystem.read_text(spark, f"{folder}/network.json"))
        shape = NetworkShape(**state["shape"])
        return cls(
            WindowNetwork(shape, np.array(state["weights"], np.float32)),
            SymbolMapper(state["shortlist"], shape.n_symbols),
            np.array(state["symbol_counts"]),
            spark.read.parquet(f"{folder}/word_counts"),
        )


def train_language_model(
    docs: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    text_col: str = "text",
) -> LanguageModel:
    """Split texts on ASCII whitespace, count the words and train the model on all of them.

    Null texts are ignored and duplicates count every time; a corpus with no words gives a uniform model. As in all
    data-parallel training, the weights depend on the input partitioning, but not on task placement or
    retries.
    """
    text = sanitize_utf8(text_col).alias("text")
    shape = settings.shape
    partial_counts = docs.select(text).mapInArrow(_count_words, "word string, n long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    mapper = SymbolMapper(
        _get_most_frequent_words(word_counts, shape.n_symbols // 2)["word"].to_pylist(),
        shape.n_symbols,
    )

    mapped_df = with_computed_columns(
        word_counts,
        F.col("word"),
        "symbol long",
        lambda words: {"symbol": mapper.of(words)},
    )
    symbol_counts = _to_dense_vector(
        mapped_df.groupBy("symbol").agg(F.sum("n")), shape.n_symbols
    )

    network = WindowNetwork.from_counts(shape, symbol_counts, settings.seed)
    split_key = uniform_draw(quoted(text_col), "training", settings.seed)
    steps = product(range(settings.epochs), pairwise((0.0, *settings.averaging_points)))
    for step, (_, (low, high)) in enumerate(steps):
        train_fn = partial(
            _train_replica,
            start=network.weights,
            symbols=mapper,
            settings=settings,
            step=step,
        )
        split_df = docs.filter((split_key >= low) & (split_key < high)).select(text)
        deltas_df = (
            split_df.mapInArrow(train_fn, "place long, weighted long")
            .groupBy("place")
            .agg(F.sum("weighted"))
        )
        sums = _to_dense_vector(deltas_df, len(network.weights) + 1)
        network = WindowNetwork(
            shape, (network.weights + sums[:-1] / max(sums[-1], 1)).astype(np.float32)
        )
    return LanguageModel(network, mapper, symbol_counts, word_counts)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    lexicon_words: int = LEXICON_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` (in nats) and ``pseudo_perplexity`` for each input row.

    A null or blank text has no tokens, a log-likelihood of 0 and a null perplexity. Every row is scored on its own
    untruncated text, even if its id is null or duplicated. Out-of-vocabulary words count as one additional word of
    their symbol. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    lexicon = spark.sparkContext.broadcast(
        _get_most_frequent_words(model.word_counts, lexicon_words)
    )
    network, mapper = model.network, model.symbols
    symbol_totals = model.symbol_counts + (
        np.arange(len(model.symbol_counts)) >= len(mapper.shortlist)
    )

    def score_chunk(texts: pa.Array) -> dict:
        words, doc_indices = split_words(texts)
        targets = mapper.of(words)
        # Sort by symbol so the words in a batch share one group and need only one matrix multiplication.
        order = np.argsort(
            targets.astype(np.min_scalar_type(len(symbol_totals))), kind="stable"
        )
        batches = _iter_window_batches(
            targets, doc_indices, order, network.shape, _WORDS_PER_BATCH
        )
        scores = -np.log(symbol_totals).take(targets)
        scores[order] += np.concatenate(
            [[], *starmap(network.log_probabilities, batches)]
        )
        counts = (
            lexicon.value["n"]
            .take(pc.index_in(words, lexicon.value["word"]))
            .combine_chunks()
        )
        scores += np.log(counts.fill_null(1).to_numpy())
        is_rare = counts.is_null().to_numpy(zero_copy_only=False)
        return {
            "n_tokens": np.bincount(doc_indices, minlength=len(texts)),
            "score": np.bincount(doc_indices, scores, len(texts)),
            "rare_words": make_list_array(
                np.bincount(doc_indices[is_rare], minlength=len(texts)),
                words.filter(is_rare),
            ),
        }

    texts_df = docs.select(
        column(id_col).alias("doc_id"), sanitize_utf8(text_col).alias("text")
    )
    schema = "n_tokens long, score double, rare_words array<string>"
    scored_df = with_computed_columns(
        texts_df, F.col("text"), schema, score_chunk, _CHUNK_BYTES
    ).drop("text")
    with scratch_scope(spark):
        scored_df = materialize(
            scored_df.withColumn("row_no", monotonically_increasing_id()),
            "network-scores",
        )
        # Frequent words are in the broadcast lexicon. If one is too long for it, AQE handles the resulting join skew.
        rare_words_df = scored_df.select(
            "row_no", explode("rare_words").alias("word")
        ).join(model.word_counts, "word")
        rare_scores_df = rare_words_df.groupBy("row_no").agg(
            F.sum(log("n").cast("decimal(14, 12)")).cast("double").alias("rest")
        )
        likelihoods_df = scored_df.join(rare_scores_df, "row_no", "left").selectExpr(
            "doc_id", "n_tokens", "score + coalesce(rest, 0) AS log_likelihood"
        )
        result_df = likelihoods_df.withColumn(
            "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
        )
        result_df = materialize(result_df, "scores", outlive_scope=True)
    lexicon.unpersist()
    return result_df


def _get_most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    short_words_df = word_counts.filter(octet_length("word") <= LEXICON_WORD_BYTES)
    # Spark's top-N would send `limit` words from every partition to a single task. Pre-filter the candidates with
    # an approximate count threshold, set low enough that none of the top words is dropped.
    n_words = max(short_words_df.count(), 1)
    fraction = min(1.0, limit / n_words)
    min_count = (
        short_words_df.approxQuantile("n", [1 - 3 * fraction], fraction)
        if 0 < 3 * fraction < 1
        else [0]
    )
    return (
        short_words_df.filter(F.col("n") >= min_count[0])
        .orderBy(desc("n"), "word")
        .limit(limit)
        .toArrow()
    )


def _to_dense_vector(entries_df: DataFrame, length: int) -> np.ndarray:
    """Collect ``(index, value)`` rows into a zero-filled dense vector. Indices must be less than ``length``."""
    indices, values = (col.to_numpy() for col in entries_df.toArrow().columns)
    vector = np.zeros(length, values.dtype)
    vector[indices] = values
    return vector


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, _ in _iter_word_chunks(batches):
        yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    start: np.ndarray,
    symbols: SymbolMapper,
    settings: TrainingSettings,
    step: int,
) -> Iterator[pa.RecordBatch]:
    """Run one Adagrad pass over a partition. Yield the weight deltas times the word count, then the count itself."""
    network = WindowNetwork(settings.shape, start.copy())
    rng = np.random.default_rng([settings.seed, step])
    learning_rate = settings.learning_rate / (1 + step) ** 0.5
    squared_grad_sum = np.full_like(start, 1e-6 * settings.batch_words**2)
    n_words = 0
    for words, doc_indices in _iter_word_chunks(batches):
        n_words += len(words)
        shuffled_indices = rng.permutation(len(words))
        for batch in _iter_window_batches(
            symbols.of(words),
            doc_indices,
            shuffled_indices,
            settings.shape,
            settings.batch_words,
        ):
            gradient = network.gradient(*batch)
            squared_grad_sum += np.square(gradient)
            gradient *= learning_rate
            gradient /= np.sqrt(squared_grad_sum)
            network.weights -= gradient
    if n_words:
        weighted_deltas = np.rint(
            np.r_[network.weights - start, 1].astype(np.float64)
            * n_words
            * _FIXED_POINT_SCALE
        )
        yield pa.record_batch(
            {
                "place": np.arange(len(weighted_deltas)),
                "weighted": weighted_deltas.astype(np.int64),
            }
        )


def _iter_word_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    return (
        split_words(texts)
        for batch in batches
        for texts in iter_chunks(batch["text"], _CHUNK_BYTES)
    )


def _iter_window_batches(
    symbols: np.ndarray,
    doc_indices: np.ndarray,
    order: np.ndarray,
    shape: NetworkShape,
    batch_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield evenly sized ``(windows, targets)`` batches in ``order``. A window excludes its target and other texts."""
    if not len(order):
        return
    starts = np.arange(len(symbols)) + shape.reach * doc_indices
    padded = np.full(
        starts[-1] + 2 * shape.reach + 1,
        shape.n_symbols,
        np.min_scalar_type(shape.n_symbols),
    )
    padded[starts + shape.reach] = symbols
    starts = starts.take(order)
    columns = [padded[offset:].take(starts) for offset in range(2 * shape.reach + 1)]
    targets = columns.pop(shape.reach)
    n_batches = -(-len(order) // batch_size)
    yield from zip(
        np.array_split(np.stack(columns, axis=1), n_batches),
        np.array_split(targets, n_batches),
    )
