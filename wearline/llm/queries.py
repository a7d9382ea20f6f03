"""Queries that run each corpus operator on a full table in a data directory, with DuckDB equivalents where possible."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from wearline.llm import (
    html_text,
    mixing,
    pseudo_likelihood,
    repetition,
    sharding,
    simhash,
    tables,
    tokens,
)
from wearline.llm.piece_model import load_piece_model, parse_piece_model
from wearline.llm.top_k import quantize, top_k
from wearline.llm.warc_reader import describe_payloads, read_archives
from wearline.llm.warc_writer import write_archives
from wearline.workspace import generate_shared_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and repetition metrics, and whether it passes the quality rules."""
    quality_df = repetition.evaluate_quality(tables.documents(spark, data_dir))
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("covered_words", "covered_fraction", "longest_repeat"),
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, and whether they decode back to the original text."""
    return tokenize_documents(tables.documents(spark, data_dir), model_path)


def tokenize_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``(doc_id, token_ids, n_tokens, round_trip)``. Defaults to the model in ``$TOKENIZER_DIR``."""
    if model_path:
        model = load_piece_model(docs.sparkSession, model_path)
    elif "TOKENIZER_DIR" in os.environ:
        model = parse_piece_model(
            Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()
        )
    else:
        raise ValueError(
            f"give a model path, or set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    encoded_df = tokens.encode_and_decode(docs, model)
    return encoded_df.selectExpr(
        "doc_id",
        "token_ids",
        "bigint(nvl(array_size(token_ids), 0)) AS n_tokens",
        "decoded <=> text AS round_trip",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(tables.documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` inner-product neighbours of every ``query_every``-th vector, with values floored to 1/256."""
    vectors_df = tables.read_embeddings(spark, data_dir).select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors_df.filter(col("vec_id") % query_every == 0), vectors_df, k)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with source weights cycling 1, 2, 3."""
    docs = tables.documents(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.assign_cycled_weights(docs, SOURCE_WEIGHTS)
    ).report()


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus and return each document's pseudo-likelihood."""
    docs = tables.documents(spark, data_dir)
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.train_language_model(docs)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return html_text.extract_text(tables.read_pages(spark, data_dir)).select(
        "page_id", "url", "text"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return metadata for each record's full payload."""
    archive_dir = f"{output_dir or generate_shared_path(spark, 'pages')}/archives"
    write_archives(tables.read_pages(spark, data_dir), archive_dir)
    records_df = describe_payloads(read_archives(spark, archive_dir))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
    first AS refers_to
FROM linked
"""


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text."""
    sharded_df = sharding.assign_shards(tables.documents(spark, data_dir), n_shards)
    return sharded_df.selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 1L AS size",
        "crc32(binary(nvl(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
