"""Fuzz test comparing the log line parser with a reference implementation on randomly corrupted lines.

All lines are synthetic.
"""

import math
import random
import re

from wearline.operators.log_lines import parse_lines
from wearline.operators.lookups import create_local_table

NULL_MARKERS = ("NaN", "nan", "NA")
FIELDS = [
    "7",
    "3.",
    "-2.50",
    "+.5",
    "1e5",
    "1E-07",
    "2e308",
    "9" * 14,
    "9" * 15 + ".99",
    "9" * 99 + "e99",
    *NULL_MARKERS,
]
NOISE_CHARS = " \t\r.eE+-0Nd,\u00a0"


def parse_number(field: str) -> float | None:
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field
    )
    return float(field) if is_decimal and math.isfinite(float(field)) else None


def reference_parse(line: str) -> tuple:
    fields = re.findall(r"[^ \t\r]+", line)
    numbers = [parse_number(field) for field in fields[:26]]
    error_checks = {
        "blank": not fields,
        "too_few_fields": len(fields) < 26,
        "extra_fields": any(field not in NULL_MARKERS for field in fields[26:]),
        "bad_key": any(key is None or abs(key) >= 1e15 for key in numbers[:2]),
        "bad_value": any(
            value is None and field not in NULL_MARKERS
            for value, field in zip(numbers, fields)
        ),
    }
    for error_code, has_error in error_checks.items():
        if has_error:
            return error_code, *[None] * 26
    return (
        "padded" if fields[26:] else "well_formed",
        *map(int, numbers[:2]),
        *numbers[2:],
    )


def make_corrupted_line(rng: random.Random) -> str:
    edge_case_rate = rng.choice([0, 0.05, 0.3])
    field_count = rng.choice([0, 25, *[26] * 8, 27])
    fields = [
        rng.choice(FIELDS) if rng.random() < edge_case_rate else "12.5"
        for _ in range(field_count)
    ]
    line = rng.choice([" ", "\t", "  "]).join(
        fields + rng.choices(NULL_MARKERS, k=rng.choice([0, 0, 1, 3]))
    )
    for _ in range(rng.choice([0, 1, 1, 2])):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(NOISE_CHARS) + line[pos + rng.randint(0, 1) :]
    return line


def test_parser_matches_reference_on_corrupted_lines(spark):
    rng = random.Random(0)
    lines = [make_corrupted_line(rng) for _ in range(5000)]
    expected = [reference_parse(line) for line in lines]
    assert len({row[0] for row in expected}) == 7
    parsed_df = parse_lines(
        create_local_table(
            spark, enumerate(lines), "line_no bigint, line_text string"
        ).repartition(2)
    )
    assert [row[2:] for row in sorted(parsed_df.collect())] == expected
