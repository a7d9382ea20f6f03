"""Readers and parsers for headerless text files: telemetry (26 fields per line) and labels (one number per line)."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from wearline.operators.ordering import with_exclusive_prefix_sum
from wearline.schema import CHANNELS
from wearline.sources.tables import BATCH_BYTES, build_file_stream_reader
from wearline.workspace import materialize

KEY_FIELDS = ("engine_id", "cycle")
FIELD_COUNT = len(KEY_FIELDS) + len(CHANNELS)

# In Java regexes \s matches ASCII whitespace only. Possessive quantifiers keep matching linear on long malformed lines.
_KEY_PATTERN = r"[+-]?+[0-9]{1,18}+"
_NUMBER_PATTERN = (
    r"(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN)"
)
_VALID_LINE_PATTERN = rf"\A\s*+{_KEY_PATTERN}\s++{_KEY_PATTERN}(?:\s++{_NUMBER_PATTERN}){{{len(CHANNELS)}}}+\s*+\z"
# Fast path: a typical line of short decimals separated by single spaces needs no check for non-finite values.
_PLAIN_LINE_PATTERN = rf"\A{_KEY_PATTERN} {_KEY_PATTERN}(?: -?+[0-9]{{1,18}}+\.?+[0-9]{{0,18}}+){{{len(CHANNELS)}}}+ *+\z"
_BLANK_LINE_PATTERN = r"\A\s*+\z"
_LABEL_LINE_PATTERN = r"\A\s*+([0-9]{1,9})\s*+\z"

_FILE_METADATA_EXPRS = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS _split_start",
)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text under ``path`` as ``file_name`` and ``line``, plus the position columns :func:`number_lines` needs.

    LF is the only line separator; CR is treated as whitespace.
    """
    text_df = spark.read.text(path, lineSep="\n")
    return text_df.selectExpr(
        *_FILE_METADATA_EXPRS,
        "monotonically_increasing_id() AS _serial",
        "value AS line",
    )


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream ``file_name`` and ``line`` from the text files that land in ``folder``; see :func:`number_batch_lines`."""
    text_df = build_file_stream_reader(spark, batch_bytes).text(folder, lineSep="\n")
    return text_df.selectExpr(*_FILE_METADATA_EXPRS, "value AS line")


def number_batch_lines(batch: DataFrame) -> DataFrame:
    """Materialize a micro-batch of lines, each with its position in load order.

    Rows from a table already have a ``line_id``. Lines from :func:`stream_lines` get a per-file ``line_no``,
    since their global position depends on files that have not arrived yet. The unused column is null.
    """
    if "line_id" in batch.columns:
        return materialize(batch, "lines").withColumn("line_no", expr("bigint(null)"))
    numbered_df = number_lines(
        batch.withColumn("_serial", monotonically_increasing_id())
    )
    return numbered_df.withColumn("line_id", expr("bigint(null)"))


def number_lines(df: DataFrame) -> DataFrame:
    """Add ``line_no``, the line number within the file, and ``line_id``, the global line number in file name order.

    Large files are read in splits by multiple tasks. A line's number is its position in its split plus the line
    count of all preceding splits, so the result does not depend on how Spark splits the files.
    """
    split_keys = ["file_name", "_split_start"]
    # Join on a hash instead of the file name to keep the lookup table small.
    lines = materialize(df.withColumn("_split", xxhash64(*split_keys)), "lines")
    splits = lines.groupBy("_split", *split_keys).agg(
        expr("count(*) AS _size"), expr("min(_serial) AS _first")
    )
    splits = with_exclusive_prefix_sum(splits, split_keys, "_size", "_before")
    splits = splits.withColumn(
        "_before_file", F.min("_before").over(Window.partitionBy("file_name"))
    ).drop(*split_keys)
    joined_df = lines.join(materialize(splits, "splits"), "_split", "left")
    numbered_df = joined_df.withColumn(
        "line_id", expr("_before + _serial - _first + 1")
    )
    data_columns = [name for name in df.columns if not name.startswith("_")]
    return numbered_df.selectExpr(
        "line_id", "line_id - _before_file AS line_no", *data_columns
    )


def parse_telemetry_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` ('valid', 'blank' or 'rejected') and the 26 typed fields, null unless the line is valid.

    The raw ``line`` is kept only for rejected lines. NaN and numbers that overflow a double become null.
    """
    line = col("line")
    finite_fields = transform(
        _split_fields(line),
        lambda field: when(F.abs(field.cast("double")) < math.inf, field),
    )
    fields = when(line.rlike(_PLAIN_LINE_PATTERN), split(line, " ")).when(
        line.rlike(_VALID_LINE_PATTERN), finite_fields
    )
    status = when(expr("_fields IS NOT NULL"), "valid").when(
        line.rlike(_BLANK_LINE_PATTERN), "blank"
    )
    casts = [
        expr(
            f"{'bigint' if name in KEY_FIELDS else 'double'}(get(_fields, {index})) AS {name}"
        )
        for index, name in enumerate(KEY_FIELDS + CHANNELS)
    ]
    return (
        lines.withColumn("_fields", fields)
        .select(*lines.columns, status.otherwise("rejected").alias("status"), *casts)
        .withColumn("line", expr("if(status = 'rejected', line, null)"))
    )


def get_valid_readings(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as telemetry, using ``line_id`` (load order) as the ``reading_id``."""
    return parsed_df.filter("status = 'valid'").selectExpr(
        "line_id AS reading_id", *KEY_FIELDS, *CHANNELS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text, ``n_fields``, ``reason`` and the first ``bad_field``."""
    fields = _split_fields(col("line"))
    valid_flags = transform(
        fields,
        lambda field, index: when(
            index < len(KEY_FIELDS), field.rlike(rf"\A{_KEY_PATTERN}\z")
        ).otherwise(field.rlike(rf"\A{_NUMBER_PATTERN}\z")),
    )
    reason_sql = f"""CASE WHEN bad_field IS NULL THEN 'field_count'
                      WHEN bad_field <= {len(KEY_FIELDS)} THEN 'bad_key' ELSE 'bad_number' END"""
    return (
        parsed_df.filter("status = 'rejected'")
        .drop("status", *KEY_FIELDS, *CHANNELS)
        .withColumn("n_fields", size(fields))
        .withColumn(
            "bad_field",
            when(
                col("n_fields") == FIELD_COUNT,
                array_position(valid_flags, False).cast("int"),
            ),
        )
        .withColumn("reason", expr(reason_sql))
    )


def read_telemetry_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse and number the lines of the telemetry files under ``path``. The text is read and parsed only once."""
    return number_lines(parse_telemetry_lines(scan_lines(spark, path)))


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Parse ``engine_id``, ``final_rul`` and ``status`` ('ok', 'blank' or 'unreadable'). Line n labels engine n."""
    line = col("line")
    status = (
        when(line.rlike(_LABEL_LINE_PATTERN), "ok")
        .when(line.rlike(_BLANK_LINE_PATTERN), "blank")
        .otherwise("unreadable")
    )
    return lines.select(
        col("line_no").alias("engine_id"),
        regexp_extract(line, _LABEL_LINE_PATTERN, 1)
        .try_cast("bigint")
        .alias("final_rul"),
        status.alias("status"),
    )


def read_label_text(spark: SparkSession, path: str) -> DataFrame:
    """Read labels from a file with no key column, or from several such files concatenated in name order."""
    return parse_label_lines(
        number_lines(scan_lines(spark, path)).selectExpr("line_id AS line_no", "line")
    )


def _split_fields(line: Column) -> Column:
    return regexp_extract_all(line, lit(r"\S+"), 0)
