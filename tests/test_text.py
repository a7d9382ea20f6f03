"""Test the text readers against a line-by-line reference parser. The malformed lines are synthetic."""

import math
import random
import re

from tests.samples import make_df, line, write_text
from tests.support import assert_same_rows
from wearline.schema import TEXT_LINES_SCHEMA
from wearline.sources.text import (
    parse_telemetry_lines,
    read_label_text,
    read_telemetry_text,
    get_rejected_lines,
    get_valid_readings,
)

KEY = re.compile(r"[+-]?[0-9]{1,18}")
NUMBER = re.compile(r"NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

EDGE_CASE_FIELDS = [
    *"+7 -0 007 5. .5 -.5e-3 1E+2 1e999 -1e999 1e-999 NaN . - 1e e5 1.2.3 --1 1- nan -NaN inf Infinity".split(),
    *"1d 1f 0x1p3 1,5 1_0 ٣ null".split(),
    *[
        "9" * 18,
        "9" * 19,
        "9" * 400,
        "0." + "3" * 40,
        "1 2",
        "1\x00",
        "\x1c1",
        "1\u0085",
        "1 ",
    ],
]
SEPARATORS = [" ", "  ", "\t", "\r", "\n", "\f", "\v"]


def generate_edge_case_lines(count: int) -> list[str]:
    rng = random.Random(7)
    lines = ["", " ", "\v\f\r", " ", "x" * 8000, "1 " * 4000]
    for _ in range(count):
        fields = ["12", "3", *["518.67"] * rng.choice([24] * 8 + [23, 25])]
        for _ in range(rng.randrange(3)):
            fields[rng.choice([0, 1, 2, 13, -1])] = rng.choice(EDGE_CASE_FIELDS)
        separator = rng.choice([" ", rng.choice(SEPARATORS)])
        lines.append(
            rng.choice(["", "", separator])
            + separator.join(fields)
            + rng.choice(["", *SEPARATORS])
        )
    return lines


def parse_expected_rows(lines: list[str]) -> tuple[list[tuple], list[tuple]]:
    valid_rows, rejected_rows = [], []
    for line_id, text in enumerate(lines):
        fields = re.findall(r"[^ \t\r\n\f\v]+", text)
        invalid_positions = [
            pos
            for pos, field in enumerate(fields, 1)
            if not (KEY if pos <= 2 else NUMBER).fullmatch(field)
        ]
        if len(fields) not in (0, 26):
            rejected_rows.append((line_id, text, len(fields), "field_count", None))
        elif invalid_positions:
            rejected_rows.append(
                (
                    line_id,
                    text,
                    26,
                    "bad_key" if invalid_positions[0] <= 2 else "bad_number",
                    invalid_positions[0],
                )
            )
        elif fields:
            values = [
                value if math.isfinite(value) else None
                for value in map(float, fields[2:])
            ]
            valid_rows.append((line_id, int(fields[0]), int(fields[1]), *values))
    return valid_rows, rejected_rows


def test_parsed_lines_match_reference_parser(spark):
    lines = generate_edge_case_lines(3000)
    parsed_df = parse_telemetry_lines(
        make_df(
            spark,
            [{"line_id": n, "line": t} for n, t in enumerate(lines)],
            TEXT_LINES_SCHEMA,
        )
    )
    expected_valid, expected_rejected = parse_expected_rows(lines)

    assert len(expected_valid) > 500 and len(expected_rejected) > 500
    assert sorted(map(tuple, get_valid_readings(parsed_df).collect())) == expected_valid
    rejected_df = get_rejected_lines(parsed_df).select(
        "line_id", "line", "n_fields", "reason", "bad_field"
    )
    assert_same_rows(rejected_df.collect(), expected_rejected)


def test_load_order_follows_file_name_and_line_number_across_splits(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    write_text(tmp_path / "b.txt", [line(1, cycle) for cycle in range(4, 120)])
    write_text(tmp_path / "a.txt", [line(1, 1), line(1, 2), line(1, 3)])
    write_text(tmp_path / "c.txt", [line(1, 120), "cut\rshort\r", line(1, 122)])
    write_text(tmp_path / "d.txt", [])

    parsed_df = read_telemetry_text(spark, str(tmp_path))

    valid_rows = get_valid_readings(parsed_df).select("reading_id", "cycle").collect()
    assert sorted(valid_rows) == [(n, n) for n in [*range(1, 121), 122]]
    [rejected_row] = get_rejected_lines(parsed_df).collect()
    assert rejected_row.file_name.endswith("c.txt")
    assert (rejected_row.line_no, rejected_row.line) == (2, "cut\rshort\r")


def test_invalid_label_line_does_not_shift_later_engine_ids(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    edge_cases = {
        2: "",
        3: "3 3",
        4: "-4",
        5: "\t005\r",
        6: "6.0",
        7: "1234567890",
        8: " \r",
    }
    write_text(
        tmp_path / "labels.txt",
        [edge_cases.get(engine_id, f"{engine_id} ") for engine_id in range(1, 101)],
    )

    labels = sorted(read_label_text(spark, str(tmp_path / "labels.txt")).collect())

    expected_errors = {
        2: "blank",
        3: "unreadable",
        4: "unreadable",
        6: "unreadable",
        7: "unreadable",
        8: "blank",
    }
    assert labels == [
        (n, None, expected_errors[n]) if n in expected_errors else (n, n, "ok")
        for n in range(1, 101)
    ]
