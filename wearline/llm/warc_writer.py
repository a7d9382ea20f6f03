"""Write pages to WARC archives, deduplicating identical payloads with revisit records."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit, sha2

from wearline.llm.batches import sanitize_utf8
from wearline.llm.rows import column, look_up
from wearline.llm.warc_format import resolve_uri, serialize
from wearline.sources import filesystem
from wearline.workspace import materialize, scratch_scope

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

# The extension header for the page id, and the standard revisit profile for identical payloads.
PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ROWS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per ``(page_id, url, html)`` row to a new ``folder`` and return the record count.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the smallest id is written as a response and the rest as revisits. Null ids sort last,
    and rows tied for the smallest id are all written as responses with the same record id. A null URL is written as
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns are ignored. Empty
    input produces no archives.

    Each task writes one archive (uncompressed if ``gzip_level`` is None) to a temporary path and renames it on
    completion, so a retried task overwrites its own output. A ``_SUCCESS`` marker is written last.
    """
    spark = pages.sparkSession
    hadoop_fs, path = filesystem.resolve_hadoop_path(spark, folder)
    if hadoop_fs.exists(path):
        raise FileExistsError(folder)
    hadoop_fs.mkdirs(path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive,
        folder=hadoop_fs.makeQualified(path).toString(),
        date=date,
        gzip_level=gzip_level,
    )

    captures = pages.select(
        column("page_id").cast("long").alias("page_id"),
        sanitize_utf8("url").alias("url"),
        coalesce(column("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    with scratch_scope(spark):
        dedup_candidates = captures.filter(length("payload") >= min_revisit_bytes)
        by_digest = dedup_candidates.groupBy("digest").agg(
            F.min("page_id").alias("original"), count("*").alias("n_pages")
        )
        originals = materialize(
            by_digest.filter("n_pages > 1").drop("n_pages"), "repeated-payloads"
        )
        record_counts = look_up(captures, originals, "digest", "left").mapInArrow(
            write_partition, "n_records long"
        )
        [n_records] = record_counts.agg(F.sum("n_records")).first()
    filesystem.write_text(spark, f"{folder}/_SUCCESS", "")
    return n_records or 0


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, gzip_level: int | None
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    task_context, n_records = TaskContext.get(), 0
    arrow_fs, path = resolve_uri(folder)
    temp_path = f"{path}/_attempt-{task_context.taskAttemptId()}"
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for batch in chain([first_batch], batches):
            n_records += batch.num_rows
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                for capture in batch.slice(start, _ROWS_PER_BATCH).to_pylist():
                    archive.write(_serialize_page(date, gzip_level, **capture))
    arrow_fs.move(
        temp_path,
        f"{path}/part-{task_context.partitionId():05d}.warc{'' if gzip_level is None else '.gz'}",
    )
    yield pa.record_batch({"n_records": [n_records]})


def _serialize_page(
    date: str,
    gzip_level: int | None,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    is_revisit = original is not None and original != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(original, digest) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return serialize(
        fields, http_header.encode() + (b"" if is_revisit else payload), gzip_level
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
