"""Incremental updates to trailing windows for out-of-order rows, without recomputing entire series."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, inline, lit, struct

from wearline.operators.series import (
    WindowColumns,
    get_first_rows_per_key,
    get_last_rows_per_key,
    with_trailing_window,
)
from wearline.operators.skew import join_engine_summary
from wearline.sources.stored import KeyedTable, MultipartTable, build_scan_filter
from wearline.workspace import materialize

IS_NEW_COLUMN = "_is_new"


class SeriesHistory:
    """The full history of each series, ordered by cycle and ``row_id``, for windows that look back ``reach`` rows.

    Each engine's last rows (its tail) are also stored separately and are enough to process in-order data. The full
    history, sorted by engine, is read only for engines with a late or duplicate row, in a single scan.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, row_id: str, reach: int
    ) -> None:
        self.rows = MultipartTable(spark, f"{folder}/history", schema)
        tail_schema = f"engine_id bigint, n_rows bigint, tail array<struct<{schema}>>"
        self._tails = KeyedTable(spark, f"{folder}/tails", tail_schema, "engine_id")
        self._row_id = row_id
        self._order = ["cycle", row_id]
        self._reach = reach

    def revise(
        self, batch: DataFrame, batch_id: int, columns: WindowColumns
    ) -> DataFrame:
        """Append the batch's new rows to the history and return all rows whose windows they affect.

        The result contains the new rows, flagged with ``IS_NEW_COLUMN``, and existing rows up to ``reach`` positions
        after a new row, all with ``columns`` recomputed.
        """
        new_df = batch.distinct()
        tails = self._tails.read(before=batch_id)
        existing_df = tails.select(inline("tail"))
        if self.rows.parts(before=batch_id):
            batch = materialize(new_df, "arrivals")
            tails = materialize(self._tails.read(before=batch_id, keys=batch), "tails")
            existing_df = self._neighbours(batch, tails, batch_id)
            new_df = batch.join(existing_df, self._row_id, "left_anti")
        self.rows.write_part(
            new_df.sortWithinPartitions("engine_id", *self._order), batch_id
        )
        new_df = self.rows.read_parts([batch_id]).drop("part")
        self._tails.upsert(self._extended(tails, new_df), batch_id)

        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                "_revised": F.max(IS_NEW_COLUMN).over(
                    window.rowsBetween(-self._reach, 0)
                ),
                **columns(window),
            }

        combined_df = new_df.withColumn(IS_NEW_COLUMN, lit(True)).unionByName(
            existing_df.withColumn(IS_NEW_COLUMN, lit(False))
        )
        return (
            with_trailing_window(
                combined_df, self._order, self._reach, build_window_columns
            )
            .filter("_revised")
            .drop("_revised")
        )

    def _extended(self, tails: DataFrame, new_df: DataFrame) -> DataFrame:
        tail_rows = get_last_rows_per_key(
            new_df.unionByName(tails.select(inline("tail"))), self._order, self._reach
        )
        row_counts = tails.drop("tail").unionByName(
            new_df.selectExpr("engine_id", "1L AS n_rows")
        )
        combined_df = tail_rows.selectExpr("engine_id", "struct(*) AS row").unionByName(
            row_counts, allowMissingColumns=True
        )
        return combined_df.groupBy("engine_id").agg(
            F.sum("n_rows").alias("n_rows"), collect_list("row").alias("tail")
        )

    def _neighbours(
        self, batch: DataFrame, tails: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return existing rows that may be within ``reach`` rows of an incoming row or be a duplicate of one."""
        row_id = self._row_id
        tail_rows = tails.select(inline("tail"))
        lower_bounds = batch.groupBy("engine_id").agg(
            F.min(struct(*self._order)).alias("_low"), F.min(row_id).alias("_low_id")
        )
        late_engines = tails.join(lower_bounds, "engine_id").filter(
            f"exists(tail, row -> struct(row.cycle, row.{row_id}) >= _low)"
        )
        late_engines = materialize(
            late_engines.selectExpr(
                "engine_id", "n_rows", "_low.cycle AS _low_cycle", "_low_id"
            ),
            "late",
        )
        if late_engines.isEmpty():
            return tail_rows
        history = self.rows.read(before=batch_id).filter(
            build_scan_filter(late_engines, "engine_id")
        )
        return materialize(
            self._around_late_rows(history, late_engines)
            .unionByName(tail_rows)
            .distinct(),
            "neighbours",
        )

    def _around_late_rows(
        self, history: DataFrame, late_engines: DataFrame
    ) -> DataFrame:
        """Return history rows of ``late_engines`` that may share a window with an incoming row. May contain duplicates.

        An incoming row cannot sort among an engine's rows below its minimum incoming cycle, nor among one cycle's
        rows below its minimum incoming ID. Only the two ends of such a segment are needed, so a hot key contributes
        a few rows per cycle instead of its full history. Every other row forms its own segment.
        """
        row_id = self._row_id
        affected_df = join_engine_summary(history, late_engines, row_id).filter(
            "_low_id IS NOT NULL"
        )
        segments = affected_df.selectExpr(
            *history.columns,
            "if(cycle < _low_cycle, null, cycle) AS _run",
            f"if(cycle < _low_cycle OR {row_id} < _low_id, null, {row_id}) AS _alone",
        ).selectExpr(
            "*",
            "explode(if(_run IS NOT NULL AND _alone IS NULL, array(0L, -1L), array(-1L))) AS _flip",
        )
        # Flipping all bits reverses the sort order, so a single ranking finds both ends of a segment.
        sort_exprs = [expr(f"{name} ^ _flip") for name in self._order]
        return get_first_rows_per_key(
            segments, sort_exprs, self._reach, ["engine_id", "_run", "_alone", "_flip"]
        ).select(*history.columns)
