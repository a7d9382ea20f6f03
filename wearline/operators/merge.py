"""Initial load, append and upsert operations for the labelled telemetry table.

Each needs at most one shuffle, range-partitioned by engine, to replace cycles, compute labels and cluster the result
for writing. Hot engines are salted across buckets, and the values that those buckets share are broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from wearline.operators.labels import select_usable_readings
from wearline.operators.series import HotEngines, get_last_rows_per_key
from wearline.operators.skew import get_hot_key_threshold, find_hot_keys
from wearline.schema import CHANNELS, READING_KEYS
from wearline.workspace import materialize

_MERGE_KEYS = ["engine_id", "cycle"]
_UNLABELLED_COLUMNS = ("origin", *READING_KEYS, *CHANNELS)

# Salt buckets per task's worth of hot rows. Hashing only distributes cycles evenly when there are many buckets.
_SALT_BUCKETS_PER_TASK = 16


def build_labelled_table(telemetry: DataFrame) -> DataFrame:
    """Build the labelled table for an initial load."""
    return _merge_and_relabel(_select_readings_with_origin(telemetry, "stored"))


def append_readings(table: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Append readings without replacing existing rows, and recompute all labels."""
    return _merge_and_relabel(
        table.select(*_UNLABELLED_COLUMNS).unionByName(
            _select_readings_with_origin(telemetry, "stored")
        )
    )


def merge_delivery(
    table: DataFrame, delivery: DataFrame, one_task: bool = False
) -> DataFrame:
    """Upsert ``delivery`` into ``table`` by engine and cycle, and recompute all labels.

    The last delivered reading of a cycle replaces all its stored readings, so the merge is idempotent.
    For small inputs, ``one_task`` replaces the shuffle with a single-partition sort.
    """
    incoming = _select_readings_with_origin(
        delivery.coalesce(1) if one_task else delivery, "update"
    )
    updates = get_last_rows_per_key(incoming, ["reading_id"], 1, _MERGE_KEYS)
    return _merge_and_relabel(
        table.select(*_UNLABELLED_COLUMNS),
        updates if one_task else materialize(updates, "winners"),
        one_task,
    )


def _merge_and_relabel(
    target: DataFrame, updates: DataFrame | None = None, one_task: bool = False
) -> DataFrame:
    readings = target.withColumn("_wins", lit(False))
    if updates is not None:
        readings = readings.unionByName(updates.withColumn("_wins", lit(True)))
    if one_task:
        partitioned = _with_constant_salt(readings).coalesce(1)
    else:
        partitioned = _salt_hot_keys(
            readings, by_cycle=updates is not None
        ).repartitionByRange("engine_id", "_lane")

    salted_window = Window.partitionBy("engine_id", "_lane").orderBy("cycle")
    unbounded_window = salted_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_update = (
        lit(False)
        if updates is None
        else F.max("_wins").over(salted_window.rangeBetween(0, 0))
    )
    windowed = partitioned.withColumns(
        {"_replaced": has_update, "_lane_max": F.max("cycle").over(unbounded_window)}
    )
    return windowed.filter("_wins OR NOT _replaced").selectExpr(
        *_UNLABELLED_COLUMNS,
        "coalesce(_hot_max, _lane_max) AS max_cycle",
        "max_cycle - cycle AS rul",
    )


def _salt_hot_keys(readings: DataFrame, by_cycle: bool) -> DataFrame:
    """Add the salt column ``_lane`` (0 for non-hot engines) and ``_hot_max``, each hot engine's maximum cycle.

    ``by_cycle`` salts by cycle to co-locate stored readings with the update that replaces them. If a cycle is itself
    too large for one task, its stored readings are dropped here when it has an update, or else salted by reading ID.
    """
    hot_engines = HotEngines.of(readings)
    if not hot_engines:
        return _with_constant_salt(readings)
    hot_max_cycles = (
        readings.filter(hot_engines.includes())
        .groupBy("engine_id")
        .agg(F.max("cycle").alias("_hot_max"))
    )
    joined = readings.join(broadcast(hot_max_cycles), "engine_id", "left")
    salt_key = "reading_id"
    if by_cycle:
        update_keys = readings.filter("_wins").selectExpr(
            *_MERGE_KEYS, "true AS _delivered"
        )
        hot_cycles = find_hot_keys(
            readings.filter(hot_engines.includes()), _MERGE_KEYS
        ).join(update_keys, _MERGE_KEYS, "left")
        joined = joined.join(broadcast(hot_cycles), _MERGE_KEYS, "left").filter(
            "_wins OR _delivered IS NULL"
        )
        salt_key = "if(n_rows IS NULL, cycle, reading_id)"
    n_buckets = (
        _SALT_BUCKETS_PER_TASK * hot_engines.n_rows // get_hot_key_threshold(readings)
    )
    salt_sql = (
        f"if(_hot_max IS NULL, 0, pmod(xxhash64({salt_key}), {n_buckets})) AS _lane"
    )
    return joined.selectExpr(*readings.columns, salt_sql, "_hot_max")


def _with_constant_salt(readings: DataFrame) -> DataFrame:
    return readings.selectExpr("*", "0 AS _lane", "bigint(null) AS _hot_max")


def _select_readings_with_origin(telemetry: DataFrame, origin: str) -> DataFrame:
    return select_usable_readings(telemetry, CHANNELS).select(
        lit(origin).alias("origin"), "*"
    )
