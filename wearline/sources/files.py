"""Report file I/O. The CSV, JSON and Parquet writers overwrite the output and read it back with the same schema.

Each task writes its own part file. Sort order is preserved when the part files are read in filename order.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from wearline.functions.values import finite_or_null, quoted
from wearline.schema import FEATURE_FILE_SCHEMA, READING_KEYS, RESULT_COLUMNS


def write_csv(
    rows: DataFrame, folder: str, name: str, one_line: bool = False
) -> DataFrame:
    """Write CSV with a header in each part file and nulls as empty fields. See :func:`read_csv` for ``one_line``."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return read_csv(rows.sparkSession, path, rows.schema, one_line)


def write_json(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write JSON Lines, including null fields."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").json(path, ignoreNullFields=False)
    return read_json(rows.sparkSession, path, rows.schema)


def write_parquet(rows: DataFrame, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


WRITERS = {"csv": write_csv, "json": write_json, "parquet": write_parquet}


def write_lines(lines: DataFrame, folder: str, name: str) -> None:
    """Write a single string column as plain text, overwriting any existing output."""
    lines.write.mode("overwrite").text(f"{folder}/{name}")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, one_line: bool = False
) -> DataFrame:
    """Read CSV, failing if the header or any value does not match ``schema``.

    Strings may contain line breaks, so a file with string columns is splittable only if ``one_line`` guarantees one
    line per row. Empty fields are read as null; a custom ``nullValue`` keeps quoted empty strings from becoming null.
    """
    multiline = not one_line and any(
        isinstance(field.dataType, StringType) for field in schema
    )
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=multiline,
        nullValue="\0",
    )


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.json(path, schema, mode="FAILFAST")


def read_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header, treating every column except the keys and the ``rul`` label as a numeric feature.

    Unlabelled rows are dropped, and NaN and infinite values become null. Feature names that collide with
    ``RESULT_COLUMNS`` get the suffix ``_feature``. If the ``reading_id`` column is missing, a row hash is used as a
    surrogate key, which keeps splits and folds independent of row order and file layout. Other missing key columns
    are filled with nulls.
    """
    header_row = spark.read.text(path).first()
    column_names = (
        StructType.fromDDL(FEATURE_FILE_SCHEMA).names
        if header_row is None
        else next(csv.reader([header_row.value]))
    )
    non_feature_columns = {
        name: name.lower()
        for name in column_names
        if name.lower() in (*READING_KEYS, "rul")
    }
    if "rul" not in non_feature_columns.values() or len(non_feature_columns) == len(
        column_names
    ):
        raise ValueError(f"the header in {path} must name rul and at least one feature")
    schema = StructType(
        [
            StructField(
                name, LongType() if name in non_feature_columns else DoubleType()
            )
            for name in column_names
        ]
    )

    def clean_column(name: str) -> Column:
        if name in non_feature_columns:
            return col(name).alias(non_feature_columns[name])
        return finite_or_null(quoted(name)).alias(
            f"{name}_feature" if name.lower() in RESULT_COLUMNS else name
        )

    df = read_csv(spark, path, schema).select(*map(clean_column, column_names))
    if "reading_id" not in df.columns:
        df = df.selectExpr("xxhash64(*) AS reading_id", "*")
    missing_key_exprs = [
        f"bigint(null) AS {key}" for key in READING_KEYS if key not in df.columns
    ]
    return df.selectExpr("*", *missing_key_exprs).filter("rul IS NOT NULL")
