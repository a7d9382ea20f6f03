"""Commit marker and manifest I/O through the Hadoop FileSystem API (HDFS, object stores, local)."""

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def commit(spark: SparkSession, folder: str, number: int) -> None:
    """Write a commit marker recording that table part or model version ``number`` in ``folder`` is fully written."""
    write_text(spark, f"{folder}/_committed/{number}", "")


def list_commit_ids(spark: SparkSession, folder: str) -> list[int]:
    """Return the commit IDs in ``folder`` in ascending order."""
    return list_entry_numbers(spark, f"{folder}/_committed")


def list_entry_numbers(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    """Return the numeric suffixes of directory entries named ``<prefix><number>``, in ascending order."""
    fs, dir_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(dir_path):
        return []
    # There may be thousands of entries, so fetch the paths as one string to avoid a Py4J call per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(dir_path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(
        map(
            int,
            re.findall(
                rf"/{re.escape(f'{dir_path.getName()}/{prefix}')}(\d+)[,}}]", listing
            ),
        )
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
