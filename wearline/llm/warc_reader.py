"""Read WARC archives of any size in parallel byte ranges, with validated record boundaries.

A payload may contain the magic bytes or an entire nested archive. Each range is therefore first scanned for
*candidates*: offsets where a well-formed record appears to start, each paired with the offset of its successor. A
candidate is a real record only if the successor chain reaches it from the start of the file. Pointer jumping traverses
that chain, first within each range and then across ranges, in a number of steps logarithmic in the file size.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    length,
    lit,
    sequence,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wearline.llm.rows import look_up
from wearline.llm.warc_content import extract_content
from wearline.llm.warc_format import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Record,
    open_archive,
    read_record_at,
)
from wearline.llm.warc_writer import PAGE_ID_FIELD
from wearline.workspace import materialize, scratch_scope

RANGE_BYTES = 8 << 20
RANGES_PER_TASK = 16

UNREADABLE = "unreadable"

RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "content_encoding": pa.string(),
        "payload": pa.binary(),
    }
)

# A candidate's exit is the first offset on its chain that is not a candidate in the same range.
_CANDIDATE_TYPE = pa.struct(
    {"offset": pa.int64(), "successor": pa.int64(), "exit": pa.int64()}
)
_RANGES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "compressed": pa.bool_(),
        "candidates": pa.list_(_CANDIDATE_TYPE),
    }
)

_BATCH_BYTES = 4 << 20


def read_archives(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    inflate: bool = False,
) -> DataFrame:
    """Read archives from a file, directory or glob, returning one ``RECORDS_SCHEMA`` row per record.

    Archives must be uncompressed or have one gzip member per record. Missing fields are null, and revisit records have
    an empty payload. If the record chain breaks, e.g. in a truncated file, a single ``unreadable`` row reports the
    offset. Nothing after that offset is returned, since it could be part of a payload.

    Chunked HTTP bodies are reassembled. With ``inflate``, gzip and deflate bodies are decompressed unless they are
    corrupt, truncated or would exceed 64 MiB. ``content_encoding`` reports any remaining compression.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    n_ranges = ceil(col("length") / range_bytes)
    total_ranges, max_ranges_per_file = (
        value or 0 for value in files.agg(F.sum(n_ranges), F.max(n_ranges)).first()
    )
    n_tasks = max(
        1,
        total_ranges // RANGES_PER_TASK,
        min(total_ranges, 2 * spark.sparkContext.defaultParallelism),
    )
    ranges = files.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    )
    ranges = ranges.selectExpr(
        "path", "start", f"least(start + {range_bytes}, length) AS stop"
    )
    scanned = ranges.repartition(n_tasks).mapInArrow(
        _find_candidates, from_arrow_schema(_RANGES_SCHEMA)
    )
    scanned = materialize(scanned, "warc-candidates")

    reachable = _find_reachable_offsets(scanned, max_ranges_per_file)
    by_range = reachable.groupBy(
        "path", expr(f"offset - offset % {range_bytes}").alias("start")
    )
    reachable_ranges = scanned.join(
        by_range.agg(F.min("offset").alias("entry")), ["path", "start"]
    ).where("entry < stop")
    return reachable_ranges.repartition(n_tasks).mapInArrow(
        partial(_read_records, inflate=inflate), from_arrow_schema(RECORDS_SCHEMA)
    )


def describe_payloads(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``payload_bytes`` and a hex SHA-256 ``payload_digest``, and add ``refers_to``.

    Revisit records get the size, digest and page id of the response they reference, or nulls if it is not in
    ``records``. ``refers_to`` is null for all other records. Payloads are never shuffled.
    """
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    metadata = materialize(
        records.withColumns(payload_cols).drop("payload"), "payload-digests"
    )
    responses = (
        metadata.where("record_type = 'response' AND record_id IS NOT NULL")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            F.min(struct(col("page_id").alias("refers_to"), *payload_cols)).alias(
                "response"
            )
        )
        .select("refers_to_record", "response.*")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = metadata.where(is_revisit).drop(*payload_cols)
    resolved = look_up(
        revisits, materialize(responses, "responses"), "refers_to_record", "left"
    )
    return metadata.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_reachable_offsets(scanned: DataFrame, max_ranges_per_file: int) -> DataFrame:
    """Return ``(path, offset)`` for the start of each file and every exit reachable from it."""
    reachable = scanned.where("start = 0").selectExpr("path", "start AS offset")
    jumps = scanned.selectExpr("path", "inline(candidates)").drop("successor")
    with scratch_scope(scanned.sparkSession):
        # A chain enters a range only at the start of the file or at another range's exit.
        entry_points = reachable.union(jumps.select("path", "exit")).distinct()
        jumps = jumps.join(entry_points, ["path", "offset"], "semi")
        for _ in range(max(max_ranges_per_file - 1, 0).bit_length()):
            jumps = materialize(jumps, "warc-jumps")
            next_offsets = reachable.join(jumps, ["path", "offset"]).select(
                "path", "exit"
            )
            reachable = materialize(
                reachable.union(next_offsets).distinct(), "warc-reached"
            )
            next_jumps = jumps.selectExpr("path", "offset AS exit", "exit AS next_exit")
            jumps = jumps.join(next_jumps, ["path", "exit"]).selectExpr(
                "path", "offset", "next_exit AS exit"
            )
        return materialize(reachable, "warc-entries", outlive_scope=True)


def _follow_chains(
    offsets: np.ndarray, successors: np.ndarray, entry: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's exit and whether it is reachable from ``entry``, using pointer jumping within a range."""
    reachable = offsets == entry
    pointers = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return successors[pointers], reachable


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        with open_archive(row["path"]) as file:
            compressed = file.raw.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
            magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
            file.seek(row["start"])
            data = file.read(row["stop"] - row["start"] + len(magic) - 1)
            starts = (
                row["start"] + match.start()
                for match in re.finditer(re.escape(magic), data)
            )
            records = (
                (start, read_record_at(file, start, compressed, with_block=False))
                for start in starts
            )
            links = [(start, record.successor) for start, record in records if record]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        exits, _ = _follow_chains(offsets, successors, row["start"])
        candidates = list(zip(offsets, successors, exits))
        yield pa.RecordBatch.from_pylist(
            [row | {"compressed": compressed, "candidates": candidates}], _RANGES_SCHEMA
        )


def _read_records(
    batches: Iterator[pa.RecordBatch], inflate: bool
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        links = [
            (candidate["offset"], candidate["successor"])
            for candidate in row["candidates"]
        ]
        offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
        _, reachable = _follow_chains(offsets, successors, row["entry"])
        buffer = []
        buffered_bytes = 0
        next_offset = row["entry"]
        with open_archive(row["path"]) as file:
            for offset in offsets[reachable].tolist():
                record = read_record_at(
                    file, offset, row["compressed"], with_block=True
                )
                buffer.append(
                    {"path": row["path"], "offset": offset}
                    | _record_to_row(record, inflate)
                )
                buffered_bytes, next_offset = (
                    buffered_bytes + len(buffer[-1]["payload"]),
                    record.successor,
                )
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORDS_SCHEMA)
                    buffer, buffered_bytes = [], 0
        if next_offset < row["stop"]:
            buffer.append(
                {"path": row["path"], "offset": next_offset, "record_type": UNREADABLE}
            )
        yield pa.RecordBatch.from_pylist(buffer, RECORDS_SCHEMA)


def _record_to_row(record: Record, inflate: bool) -> dict:
    page_id = record.fields.get(PAGE_ID_FIELD.lower(), "")
    is_int64 = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return {
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "refers_to_record": record.fields.get("warc-refers-to"),
        "date": record.fields.get("warc-date"),
        "url": record.fields.get("warc-target-uri"),
        "page_id": int(page_id) if is_int64 else None,
        **extract_content(record, inflate)._asdict(),
    }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )
