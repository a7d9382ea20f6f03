"""Corpus preprocessing pipeline: quality filtering, near-deduplication, source mixing and SentencePiece encoding.

Each stage is materialized to shared storage and read back by the next, so losing an executor never recomputes an
earlier stage. All stages except the last preserve their input columns, regardless of name. Every stage processes texts
of any length without truncation, accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from wearline.llm import mixing, queries, repetition, simhash, tables
from wearline.workspace import materialize, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or too repetitive. Duplicate rows are kept or dropped together."""
    return repetition.filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id from each group.

    Null ids sort last, and all null and blank texts form one group.
    """
    return simhash.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's total word count, cycling weights 1, 2, 3 over the sorted sources (nulls last).

    Each row, including duplicates, is emitted once per time it is sampled: up to three times, never if it has no words.
    """
    return mixing.mix_sources(
        docs,
        mixing.assign_cycled_weights(docs, queries.SOURCE_WEIGHTS),
        with_places=False,
    )


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row to token ids (null for null text) and check that they decode back to the original text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("mix_sources", mix_to_weights),
    ("sentencepiece", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Only the final stage's output is retained in storage."""
    docs = tables.documents(spark, sf_dir)
    *intermediate_stages, (final_name, final_stage) = STAGES
    with scratch_scope(spark):
        for name, stage in intermediate_stages:
            with scratch_scope(spark):
                docs = materialize(stage(spark, docs, sf_dir), name, outlive_scope=True)
        return materialize(
            final_stage(spark, docs, sf_dir), final_name, outlive_scope=True
        )
