"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

A table is a directory of numbered Parquet parts. A part is committed once its marker exists under ``_committed`` and
is immutable afterwards, so readers and a restarted writer always see complete parts. Each table has a single writer.
"""

import json
from bisect import bisect_right
from collections.abc import Callable, Container, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, when
from pyspark.sql.types import StructType

from wearline.functions.values import double_sql
from wearline.session import run_concurrently, create_small_dataframe
from wearline.sources import filesystem
from wearline.workspace import allocate_scratch_dir, scratch_scope

TOMBSTONE_COL = "_withdrawn"

_ROWS_PER_RANGE = 1_000_000
_MIN_RANGES = 8
_MAX_RANGES = 4096

# Each range processed separately adds a branch to the query plan, which every task has to load.
_MAX_BRANCHES = 256

_MAX_IN_LIST_KEYS = 1000


def build_scan_filter(keys: DataFrame, key: str) -> Column:
    """Build a predicate that matches all bigint ``keys``, for data skipping on files sorted by key.

    Uses an IN list for small key sets and min/max bounds otherwise. A join is still needed for an exact match.
    """
    key_values = [
        value for [value] in keys.select(key).distinct().take(_MAX_IN_LIST_KEYS + 1)
    ]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return expr(
            f"{key} IN ({', '.join(f'{value}L' for value in key_values) or 'null'})"
        )
    return col(key).between(*keys.agg(F.min(key), F.max(key)).first())


class MultipartTable:
    """An append-only table made up of all committed parts in one directory."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def parts(self, before: int | None = None) -> list[int]:
        return [
            part_id
            for part_id in filesystem.list_commit_ids(self.spark, self.folder)
            if before is None or part_id < before
        ]

    def write_part(self, df: DataFrame, part_id: int) -> None:
        """Write and commit ``df`` as the given part. Idempotent: an already committed part is left unchanged."""
        writer = df.select(*StructType.fromDDL(self.schema).names).write.mode(
            "overwrite"
        )
        if part_id in self.parts():
            # A replayed micro-batch must still be fully evaluated, or its stateful operators would not commit.
            writer.format("noop").save()
        else:
            writer.parquet(self._path(part_id))
            filesystem.commit(self.spark, self.folder, part_id)

    def read_parts(self, part_ids: Sequence[int]) -> DataFrame:
        """Read the given parts, including the ``part`` partition column."""
        schema = f"{self.schema}, part bigint"
        if not part_ids:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*map(self._path, part_ids))
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_parts(self.parts(before)).drop("part")

    def _path(self, part_id: int) -> str:
        return f"{self.folder}/part={part_id}"


class RangedTable:
    """A table range-partitioned by a bigint key, so an update rewrites only the affected ranges.

    Each part is one partitioned write. Its manifest lists the range boundaries and the directory that holds each
    range's current rows. A job can safely read the rows it is replacing.

    Ranges target ``range_rows`` rows, or more if that would create thousands of ranges. A range that doubles in size
    is split, so monotonically increasing keys do not skew the last range.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        range_rows: int = _ROWS_PER_RANGE,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key
        self.range_rows = range_rows

    def exists(self) -> bool:
        return bool(filesystem.list_commit_ids(self.spark, self.folder))

    def notes(self) -> dict:
        """Return the writer-supplied metadata in the current manifest."""
        return self._manifest()["notes"] if self.exists() else {}

    def read(self) -> DataFrame:
        return self._read_ranges(self._manifest()["ranges"])

    def map_ranges(self, step: Callable[..., DataFrame]) -> DataFrame:
        """Apply ``step``, which must process each key independently, and union the results in range order.

        It is called as ``step(df, one_task=...)``. ``one_task`` means the input fits one task and needs no shuffle.
        """
        manifest = self._manifest()
        df = self._read_ranges(manifest["ranges"])
        branches = self._branches(df, manifest["cuts"])
        if not branches:
            return step(df, one_task=False)
        results = [
            (step(self._read_some(manifest, range_ids), one_task=is_small), is_small)
            for range_ids, is_small in branches
        ]
        return _concat_partitions(results)

    def replace(self, df: DataFrame, keys: DataFrame, **notes: object) -> DataFrame:
        """Overwrite the table. Boundaries come from ``keys``, which has the keys of ``df`` and is cheaper to scan."""
        n_rows = keys.count()
        range_rows = max(self.range_rows, n_rows // _MAX_RANGES)
        boundaries = self._even_cuts(keys, max(n_rows // range_rows, _MIN_RANGES))
        return self._commit(
            df,
            {
                "cuts": boundaries,
                "range_rows": range_rows,
                "ranges": [],
                "notes": notes,
            },
        )

    def rewrite(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        **notes: object,
    ) -> DataFrame:
        """Rewrite the ranges covering ``keys`` by applying ``transform`` to their rows. Other ranges are unchanged."""
        manifest = self._manifest()
        ranges = self._with_range(keys, manifest["cuts"]).select("range").distinct()
        affected_ids = {range_id for [range_id] in ranges.collect()}
        existing_df = self._read_some(manifest, affected_ids)
        all_keys = existing_df.select(self.key).union(keys.select(self.key))
        updated_df, boundaries = run_concurrently(
            self.spark,
            lambda: transform(existing_df),
            lambda: self._refined_cuts(all_keys, manifest),
        )
        new_range_ids = [
            0,
            *(bisect_right(boundaries, start) for start in manifest["cuts"]),
        ]
        unchanged_ranges = [
            (new_range_ids[range_id], path)
            for range_id, path in manifest["ranges"]
            if range_id not in affected_ids
        ]
        return self._commit(
            updated_df,
            manifest
            | {
                "cuts": boundaries,
                "ranges": unchanged_ranges,
                "notes": manifest["notes"] | notes,
            },
        )

    def merge(self, changes: DataFrame, step: Callable[..., DataFrame]) -> DataFrame:
        """Rewrite the affected ranges with ``step(df, range_changes, one_task=...)``, called as in :meth:`map_ranges`."""

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            manifest = self._manifest()
            branches = self._branches(
                existing_df.select(self.key).union(changes.select(self.key)),
                manifest["cuts"],
            )
            if not branches:
                return step(existing_df, changes, one_task=False)
            ranged_df = self._with_range(changes, manifest["cuts"])
            staging_dir = allocate_scratch_dir(self.spark, "changes")
            ranged_df.hint("rebalance", "range").write.partitionBy("range").parquet(
                staging_dir
            )
            staged_changes = self.spark.read.schema(ranged_df.schema).parquet(
                staging_dir
            )
            results = []
            for range_ids, is_small in branches:
                range_changes = staged_changes.filter(
                    col("range").isin(range_ids)
                ).drop("range")
                results.append(
                    (
                        step(
                            self._read_some(manifest, range_ids),
                            range_changes,
                            one_task=is_small,
                        ),
                        is_small,
                    )
                )
            return _concat_partitions(results)

        with scratch_scope(self.spark):
            return self.rewrite(changes, apply_changes)

    def _branches(
        self, keys: DataFrame, boundaries: Sequence[float]
    ) -> list[tuple[list[int], bool]]:
        """Group the ranges covering ``keys`` into ordered ``(range_ids, is_small)`` query plan branches.

        A range small enough to sort in one task gets its own branch, while consecutive larger ranges share one.
        Returns an empty list if a single shuffle is cheaper, because there are few rows or too many ranges.
        """
        row_counts = dict(
            sorted(
                self._with_range(keys, boundaries).groupBy("range").count().collect()
            )
        )
        if (
            sum(row_counts.values()) <= self.range_rows
            or len(row_counts) > _MAX_BRANCHES
        ):
            return []
        branches = []
        for is_small, group in groupby(
            row_counts, lambda range_id: row_counts[range_id] <= 2 * self.range_rows
        ):
            branches += (
                [([range_id], True) for range_id in group]
                if is_small
                else [(list(group), False)]
            )
        return branches

    def _refined_cuts(self, keys: DataFrame, manifest: dict) -> list[float]:
        """Return the manifest's boundaries plus new ones splitting ranges where ``keys`` exceed twice the target size."""
        boundaries = manifest["cuts"]
        range_rows = manifest["range_rows"] * (1 + len(boundaries) // _MAX_RANGES)
        ranged_df = self._with_range(keys, boundaries)
        oversized_ranges = dict(
            ranged_df.groupBy("range")
            .count()
            .filter(col("count") > 2 * range_rows)
            .collect()
        )
        if not oversized_ranges:
            return boundaries
        oversized_df = ranged_df.filter(col("range").isin(*oversized_ranges))
        return sorted(
            {
                *boundaries,
                *self._even_cuts(
                    oversized_df, sum(oversized_ranges.values()) // range_rows
                ),
            }
        )

    def _even_cuts(self, keys: DataFrame, n_ranges: int) -> list[float]:
        """Return approximate quantiles that split ``keys`` into ranges of roughly equal size."""
        n_ranges = min(n_ranges, _MAX_RANGES)
        probabilities = [i / n_ranges for i in range(1, n_ranges)]
        return sorted(set(keys.approxQuantile(self.key, probabilities, 0.1 / n_ranges)))

    def _commit(self, df: DataFrame, manifest: dict) -> DataFrame:
        """Commit a new part. Each task writes one file per range it holds, so ``df`` should be clustered by key."""
        part_id = (
            max(filesystem.list_commit_ids(self.spark, self.folder), default=0) + 1
        )
        path = f"{self.folder}/part={part_id}"
        ranged_df = self._with_range(
            df.select(*StructType.fromDDL(self.schema).names), manifest["cuts"]
        )
        ranged_df.sortWithinPartitions("range", self.key).write.mode(
            "overwrite"
        ).partitionBy("range").parquet(path)
        range_ids = filesystem.list_entry_numbers(self.spark, path, "range=")
        written_ranges = [
            (range_id, f"part={part_id}/range={range_id}") for range_id in range_ids
        ]
        manifest = manifest | {"ranges": [*manifest["ranges"], *written_ranges]}
        filesystem.write_text(
            self.spark, f"{path}/_manifest.json", json.dumps(manifest)
        )
        filesystem.commit(self.spark, self.folder, part_id)
        return self._read_ranges(manifest["ranges"])

    def _manifest(self) -> dict:
        part_ids = filesystem.list_commit_ids(self.spark, self.folder)
        if not part_ids:
            raise FileNotFoundError(f"no table has been stored in {self.folder}")
        return json.loads(
            filesystem.read_text(
                self.spark, f"{self.folder}/part={part_ids[-1]}/_manifest.json"
            )
        )

    def _read_some(self, manifest: dict, range_ids: Container[int]) -> DataFrame:
        return self._read_ranges(
            [entry for entry in manifest["ranges"] if entry[0] in range_ids]
        )

    def _read_ranges(self, ranges: Sequence[tuple[int, str]]) -> DataFrame:
        paths = [f"{self.folder}/{path}" for _, path in ranges]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _with_range(self, df: DataFrame, boundaries: Sequence[float]) -> DataFrame:
        """Add ``range``, the number of boundaries less than or equal to the key.

        Each binary search step is a projection, which supports codegen, unlike a higher-order function.
        """
        boundary_array = expr(
            f"cast(array({', '.join(map(double_sql, boundaries))}) AS array<double>)"
        )
        ranged_df = df.withColumn("range", lit(0))
        range_col = col("range")
        for power in reversed(range(len(boundaries).bit_length())):
            reaches_boundary = get(boundary_array, range_col + (2**power - 1)) <= col(
                self.key
            )
            ranged_df = ranged_df.withColumn(
                "range", range_col + when(reaches_boundary, 2**power).otherwise(0)
            )
        return ranged_df


class KeyedTable:
    """A merge-on-read table with one current row per key, upserted in batches.

    An upsert writes only the changed rows; a read returns the latest row per key. Every ``compact_every`` upserts,
    the changes are compacted into a new snapshot if they have at least as many rows as the last one. This bounds
    read amplification and keeps the total size of all snapshots proportional to the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        compact_every: int = 20,
    ) -> None:
        storage_schema = f"{schema}, {TOMBSTONE_COL} boolean"
        self._changes = MultipartTable(spark, f"{folder}/changes", storage_schema)
        self._snapshots = MultipartTable(spark, f"{folder}/snapshots", storage_schema)
        self._key = key
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have at most one row per key. A row with ``TOMBSTONE_COL`` set deletes its key."""
        self._changes.write_part(self._stored_form(df), batch_id)
        snapshot_parts, change_parts = self._current_parts(batch_id + 1)
        compaction_due = change_parts and len(change_parts) % self._compact_every == 0
        if (
            compaction_due
            and self._changes.read_parts(change_parts).count()
            >= self._snapshots.read_parts(snapshot_parts).count()
        ):
            self._snapshots.write_part(
                self._stored_form(self.read(before=batch_id + 1)), batch_id
            )

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to batches earlier than ``before`` and to ``keys``."""
        snapshot_parts, change_parts = self._current_parts(before)
        df = self._changes.read_parts(change_parts)
        if snapshot_parts:
            df = df.unionByName(self._snapshots.read_parts(snapshot_parts))
        if keys is not None and (snapshot_parts or change_parts):
            df = df.filter(build_scan_filter(keys, self._key)).join(
                keys.select(self._key).distinct(), self._key, "semi"
            )
        if len(snapshot_parts) + len(change_parts) > 1:
            df = (
                df.groupBy(self._key)
                .agg(expr("max_by(struct(*), part) AS newest"))
                .select("newest.*")
            )
        return df.filter(f"NOT {TOMBSTONE_COL}").drop(TOMBSTONE_COL, "part")

    def _current_parts(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshot_parts = self._snapshots.parts(before)[-1:]
        return snapshot_parts, [
            part_id
            for part_id in self._changes.parts(before)
            if part_id > max(snapshot_parts, default=-1)
        ]

    def _stored_form(self, df: DataFrame) -> DataFrame:
        flagged_df = (
            df
            if TOMBSTONE_COL in df.columns
            else df.withColumn(TOMBSTONE_COL, lit(False))
        )
        return flagged_df.sortWithinPartitions(self._key)


def _concat_partitions(results: Sequence[tuple[DataFrame, bool]]) -> DataFrame:
    """Union ``(df, one_task)`` results, preserving partition order. ``one_task`` marks a single-task result."""
    if len(results) == 1:
        df, one_task = results[0]
        # A union of DataFrames that all report a single partition would itself run as a single task.
        return df.coalesce(2) if one_task else df
    middle = len(results) // 2
    return _concat_partitions(results[:middle]).union(
        _concat_partitions(results[middle:])
    )
