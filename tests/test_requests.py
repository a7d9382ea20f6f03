"""Test the request parser against Python's JSON parser. The malformed bodies are synthetic."""

import json
import random
from collections import Counter

import pytest

from tests.samples import make_df, readings
from tests.support import assert_same_rows
from wearline.operators.features import build_latest_features
from wearline.plans.serving import write_scoring_requests
from wearline.schema import FLEET_REQUESTS_SCHEMA, MODEL_FEATURES
from wearline.sources.requests import (
    compute_feature_coverage,
    parse_bodies,
    get_rejected_requests,
    explode_request_entries,
)

INTEGERS = ["1", "-0", "-12", "9223372036854775807", "-9223372036854775808"]
NUMBERS = [
    *INTEGERS,
    "null",
    "587.4",
    "-1.5E+2",
    "1e-400",
    "1e400",
    "9223372036854775808",
    "1.0",
    "1e2",
]
OTHER_VALUES = [
    *[
        '"1"',
        '"1.5"',
        '""',
        '"NaN"',
        '"Infinity"',
        '"null"',
        '"\\u0031"',
        '" 1"',
        '"a\\"1"',
        '"\\\\"',
    ],
    *['"{}"', '"[]"', '"\\u007b}"', "true", "[]", "[1]", "{}", '{"sensor_2": "x"}'],
]
INVALID_JSON_VALUES = [
    "NaN",
    "Infinity",
    "01",
    "+1",
    "1.",
    ".5",
    "'a'",
    '"\t"',
    '"\\x"',
    "/**/1",
    "tru",
]
SENSOR_NAMES = [
    "sensor_2",
    "sensor_4",
    "op_setting_1",
    "sensor\\u005f7",
    "s2",
    "SENSOR_2",
    "sensor_2 ",
    "",
    "1",
    "é",
]


def generate_edge_case_bodies(count: int) -> list[str | None]:
    rng = random.Random(11)

    def sample_with_noise(values: list[str]) -> str:
        return rng.choice(
            rng.choices(
                [values, NUMBERS + OTHER_VALUES, INVALID_JSON_VALUES], [94, 5, 1]
            )[0]
        )

    def make_object(pairs: list[tuple[str, str]]) -> str:
        pairs = [
            (name.upper() if rng.random() < 0.01 else name, value)
            for name, value in pairs
        ]
        if pairs and rng.random() < 0.2:
            pairs.append((rng.choice(pairs)[0], rng.choice(NUMBERS + OTHER_VALUES)))
        if rng.random() < 0.2:
            pairs.append(
                (
                    rng.choice(["note", "end", "fault", "parts"]),
                    rng.choice(NUMBERS + OTHER_VALUES),
                )
            )
        rng.shuffle(pairs)
        return (
            "{"
            + rng.choice([",", ",\n "]).join(
                f'"{name}": {value}' for name, value in pairs
            )
            + "}"
        )

    def make_entry() -> str:
        sensors = make_object(
            [
                (name, sample_with_noise(NUMBERS))
                for name in rng.sample(SENSOR_NAMES, rng.randrange(4))
            ]
        )
        keys = [
            ("engine_id", sample_with_noise(INTEGERS)),
            ("cycle", sample_with_noise(INTEGERS)),
        ]
        return sample_with_noise(
            [make_object([*keys, ("sensors", sample_with_noise([sensors]))])]
        )

    def make_body() -> str:
        text = make_object(
            [
                (
                    "engines",
                    sample_with_noise(
                        [
                            f"[{', '.join(make_entry() for _ in range(rng.randrange(3)))}]"
                        ]
                    ),
                )
            ]
        )
        wrappers = [
            " {}\n",
            "[{}]",
            "{} x",
            "{},",
            "{0}{0}",
            "{0},{0}",
            "{}]}}",
            '{},{{"end":true}}]}}',
            "﻿{}",
        ]
        return rng.choice(wrappers).format(text) if rng.random() < 0.1 else text

    return [
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        "7",
        *(make_body() for _ in range(count)),
    ]


def parse_expected_entries(body: str | None) -> list[dict] | None:
    """Return the entries in a request body, or None if the body is invalid."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def is_valid(entry: object) -> bool:
        return (
            isinstance(entry, dict)
            and all(
                type(entry.get(key)) is int and -(2**63) <= entry[key] < 2**63
                for key in ("engine_id", "cycle")
            )
            and isinstance(entry.get("sensors"), dict)
            and all(
                type(entry["sensors"].get(name)) in (int, float, type(None))
                for name in MODEL_FEATURES
            )
        )

    try:
        payload = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None
    entries = payload.get("engines") if isinstance(payload, dict) else None
    return (
        entries if isinstance(entries, list) and all(map(is_valid, entries)) else None
    )


@pytest.fixture(scope="module")
def bodies():
    return generate_edge_case_bodies(6000)


@pytest.fixture(scope="module")
def requests(spark, bodies):
    return make_df(
        spark,
        [
            {"request_id": request_id, "body": body}
            for request_id, body in enumerate(bodies)
        ],
        FLEET_REQUESTS_SCHEMA,
    )


def test_rejects_only_invalid_bodies_and_preserves_raw_text(requests, bodies):
    expected = {
        (request_id, body)
        for request_id, body in enumerate(bodies)
        if parse_expected_entries(body) is None
    }
    rejected_df = get_rejected_requests(parse_bodies(requests)).select(
        "request_id", "body"
    )

    assert 1000 < len(expected) < 5000
    assert set(map(tuple, rejected_df.collect())) == expected


def test_entries_keep_last_value_for_duplicate_keys(requests, bodies):
    expected = [
        (request_id, entry_no, entry["engine_id"], entry["cycle"])
        + tuple(
            None if value is None else float(value)
            for value in map(entry["sensors"].get, MODEL_FEATURES)
        )
        for request_id, body in enumerate(bodies)
        for entry_no, entry in enumerate(parse_expected_entries(body) or [], start=1)
    ]
    assert_same_rows(
        explode_request_entries(parse_bodies(requests)).collect(), expected
    )


def test_coverage_counts_each_name_once_per_entry(requests, bodies):
    sensor_maps = [
        entry["sensors"]
        for body in bodies
        for entry in parse_expected_entries(body) or []
    ]
    sent_counts = Counter(name for sensors in sensor_maps for name in sensors)
    defaulted_counts = {
        name: sum(sensors.get(name) is None for sensors in sensor_maps)
        for name in MODEL_FEATURES
    }
    expected = [
        (name, name in defaulted_counts, sent_counts[name], defaulted_counts.get(name))
        for name in {*sent_counts, *defaulted_counts}
    ]
    assert_same_rows(compute_feature_coverage(requests).collect(), expected)


def test_scoring_requests_round_trip_latest_features(spark, tmp_path):
    keys_only_record = {"reading_id": 0, "engine_id": 2**40, "cycle": 1}
    telemetry_df = make_df(
        spark,
        [
            *readings({1: [1, 2, 3, 3, 3, 3, 3], 2: [5], None: [1]}, gaps=0.3),
            keys_only_record,
        ],
    )

    written_rows = write_scoring_requests(telemetry_df, str(tmp_path)).collect()

    requests_df = spark.read.text(str(tmp_path / "scoring_requests")).selectExpr(
        "0L AS request_id", "value AS body"
    )
    parsed_df = explode_request_entries(parse_bodies(requests_df)).drop(
        "request_id", "entry_no"
    )
    assert_same_rows(
        parsed_df.collect(),
        build_latest_features(telemetry_df).drop("reading_id").collect(),
    )
    assert len(written_rows) == 3
    assert all(
        row.n_sensors == len(parse_expected_entries(row.body)[0]["sensors"])
        for row in written_rows
    )
