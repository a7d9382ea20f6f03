"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from wearline.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(partitions)


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus columns with edge-case names and types."""
    extra_columns = [
        lit(f"own {name}").alias(name) for name in (*names, "row", "key", "a.b`c")
    ]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
