"""Builders for small test tables. All data, including malformed lines and request bodies, is synthetic."""

import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.models.settings import ForestSettings
from wearline.schema import CHANNELS, MODEL_FEATURES, TELEMETRY_SCHEMA
from wearline.sources.tables import SCHEMAS

START_TIME = datetime(2024, 1, 30, 22)
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
SMALL_FOREST = ForestSettings(trees=4, max_depth=4)


def make_arrow_table(records: Iterable[Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from records, filling omitted fields with null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def make_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str = TELEMETRY_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(records, schema), StructType.fromDDL(schema)
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every source table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def readings(
    cycles_by_engine: Mapping[int | None, Iterable[int | None]],
    seed: int = 1,
    gaps: float = 0.1,
) -> list[dict]:
    """Generate readings for the given cycles of each engine, in random load order.

    Channel values rise towards the last cycle. One channel is constant, one is always missing, and ``gaps`` is the
    fraction of values replaced with a missing value.
    """
    rng = random.Random(seed)
    keys = [
        (engine, cycle)
        for engine, cycles in cycles_by_engine.items()
        for cycle in cycles
    ]
    last_cycles = {
        engine: max(cycle or 0 for key_engine, cycle in keys if key_engine == engine)
        for engine in cycles_by_engine
    }
    rng.shuffle(keys)
    records = []
    for reading_id, (engine, cycle) in enumerate(keys, start=1):
        wear = ((cycle or 0) - last_cycles[engine]) / 20
        values = {name: round(500 + wear + rng.gauss(0, 0.5), 2) for name in CHANNELS}
        values |= {"op_setting_3": 100.1, "sensor_21": None}
        values |= {
            name: rng.choice(MISSING_VALUES) for name in CHANNELS if rng.random() < gaps
        }
        recorded_at = (
            None if reading_id % 17 == 0 else START_TIME + timedelta(hours=reading_id)
        )
        records.append(
            {
                "reading_id": reading_id,
                "engine_id": engine,
                "cycle": cycle,
                "recorded_at": recorded_at,
            }
            | values
        )
    return records


def make_small_fleet() -> list[dict]:
    """Generate run-to-failure readings for twenty engines."""
    return readings(
        {engine: range(1, 40 + 5 * engine) for engine in range(1, 21)}, gaps=0.03
    )


def line(engine: object, cycle: object, value: object = "1.5") -> str:
    """Build a raw telemetry line with every channel set to ``value``."""
    return " ".join(map(str, [engine, cycle, *[value] * len(CHANNELS)])) + "  "


def line_of(reading: Mapping) -> str:
    values = [reading[name] for name in CHANNELS]
    fields = [
        value if value is not None and math.isfinite(value) else "NaN"
        for value in values
    ]
    return " ".join(map(str, [reading["engine_id"], reading["cycle"], *fields]))


def write_text(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in lines).encode())


def make_entry(engine: object = 1, cycle: object = 2, **sensors: object) -> dict:
    return {"engine_id": engine, "cycle": cycle, "sensors": sensors}


def make_complete_entry(value: float, engine: int = 1) -> dict:
    return make_entry(engine, **dict.fromkeys(MODEL_FEATURES, value))


def body(*entries: object) -> str:
    return json.dumps({"engines": entries})


def make_forecasts(
    engines: Sequence[int | None], count: int, seed: int = 1
) -> list[dict]:
    """Generate forecasts at and near every band boundary, including failed calls and redelivered duplicates."""
    rng = random.Random(seed)
    rul_values = [
        *MISSING_VALUES,
        -5.0,
        0.0,
        0.5,
        29.5,
        30.0,
        30.5,
        50.0,
        69.5,
        70.0,
        70.5,
        100.0,
        150.0,
        400.0,
    ]
    forecasts = [
        {
            "forecast_id": forecast_id,
            "served_at": (
                None
                if forecast_id % 13 == 0
                else START_TIME + timedelta(hours=rng.randrange(100))
            ),
            "model_version": rng.choice(["v1", "V1", "", None]),
            "engine_id": rng.choice(engines),
            "cycle": rng.choice([None, 1, 3, 31, 50, 51, 61, 71, 101, 250]),
            "predicted_rul": rng.choice(rul_values),
        }
        for forecast_id in range(1, count + 1)
    ]
    return forecasts + rng.choices(forecasts, k=count // 5)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables covering every band boundary, a hot engine with a third of the rows, and each row edge case."""
    hot_engine = 2**40
    failed_engines = {
        lifetime: range(1, lifetime + 1)
        for lifetime in (1, 50, 51, 100, 101, 160, 161, 201)
    }
    failed_engines |= {
        hot_engine: [1, 2, 9, 60] * 20 + [30] * 400,
        -7: [-3, 0, 4, 4, None],
        None: [5, None],
        8: [None],
    }
    failed_engines[9] = [10**18 - 3, 10**18 - 1, 10**18 + 2]
    in_service = {
        1: [1, 2, 61] * 70,
        2: [3],
        3: [3],
        4: [1, 3],
        5: [1],
        6: range(250, 320),
        7: [1],
        8: [1],
        9: [50],
    }
    in_service |= {10: [1], 11: [300, 301], 99: [1, 2], -1: [1], None: [1], 12: [None]}
    labels = [
        "0 ",
        "30",
        "\t070\r",
        "999",
        "1001",
        "5",
        "",
        "-4",
        "7 8",
        "1000",
        "31",
        "3",
        "1234567890",
        "٣",
    ]
    malformed_lines = [
        "",
        " \t\r",
        "1 2 3",
        line("x", 1),
        line(1, "1.0"),
        line(1, 1, "nan"),
        line(1, 1) * 2,
    ]
    edge_case_lines = [
        line("+01", "002", "1e400"),
        line(1, 2, "NaN").replace(" ", "\t"),
        line(2, 7, ".5E-1") + "\r",
    ]
    valid_lines = [
        line(engine, cycle)
        for engine in (2, 6, 7, 99)
        for cycle in range(1, 30 * engine % 170)
    ]
    line_records = [
        {"line_id": 3 * i, "file_name": f"file_{i % 3}.txt", "line": content}
        for i, content in enumerate(
            malformed_lines + valid_lines + edge_case_lines + malformed_lines
        )
    ]
    bodies = [
        body(
            make_complete_entry(500.5),
            make_entry(sensor_2=None, s2=1, SENSOR_3=2, sensor_4=3),
            make_entry(),
        ),
        body(),
        body(make_entry(), make_entry(engine="1")),
        body(make_entry(sensor_2="high")),
        '{"engines": [',
        None,
    ]
    vectors = [
        [1.0] * 22,
        [2.5] * 21,
        [1.0] * 23,
        [],
        None,
        *([1.0] * 21 + [missing] for missing in MISSING_VALUES),
    ]
    vector_requests = [
        (unit, values) for unit in (None, -3, 40, 100, 250) for values in vectors
    ]
    return {
        "train_telemetry": readings(failed_engines),
        "test_telemetry": readings(in_service, seed=2),
        "telemetry_updates": readings(
            {hot_engine: [2, 2, 70], 50: [10, 10, 51], 51: [3], 3: [7, 8], None: [1]},
            seed=3,
        ),
        "train_lines": line_records,
        "test_lines": line_records,
        "rul_lines": [
            {"line_no": line_no, "line": label}
            for line_no, label in enumerate(labels, start=1)
        ],
        "fleet_requests": [
            {"request_id": request_id, "body": content}
            for request_id, content in enumerate(bodies)
        ]
        * 2,
        "vector_requests": [
            {"request_id": request_id, "unit_number": unit, "features": values}
            for request_id, (unit, values) in enumerate(vector_requests)
        ]
        * 2,
        "forecast_log": make_forecasts(
            [*failed_engines, *in_service, *[101] * 12], 900
        ),
    }
