"""The telemetry log format: a unit, a cycle and 24 channels per line, delimited by whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    forall,
    lit,
    replace,
    size,
    split,
    transform,
    when,
)

from wearline.functions.numbers import parse_number
from wearline.schema import CHANNELS

KEY_FIELD_COUNT = 2
FIELD_COUNT = KEY_FIELD_COUNT + len(CHANNELS)
# Tokens that represent a missing value.
NULL_MARKERS = ("NaN", "nan", "NA")
# Keys are parsed as doubles, which represent integers exactly below this limit.
KEY_LIMIT = 1e15

WELL_FORMED = "well_formed"
PADDED = "padded"
BLANK = "blank"
PARSEABLE_STATUSES = (WELL_FORMED, PADDED)


def _build_line_pattern(value_pattern: str, padding: str = "") -> str:
    """Build a regex that matches only parseable lines, with keys too short to reach `KEY_LIMIT`."""
    key_pattern = r"[0-9]{1,7}+\.?+[0-9]{0,7}+"
    return rf"\A[ \t]*+{key_pattern}[ \t]++{key_pattern}(?:[ \t]++{value_pattern}){{{len(CHANNELS)}}}+{padding}[ \t\r]*+\z"


# Digit counts and exponent length are bounded so that matching numbers cannot overflow.
_DECIMAL_PATTERN = r"[+-]?+[0-9]{1,99}+\.?+[0-9]{0,99}+"
_NULL_MARKER_PATTERN = "|".join(NULL_MARKERS)
_VALUE_PATTERN = (
    rf"(?:{_DECIMAL_PATTERN}(?:[eE][+-]?+[0-9]{{1,2}}+)?+|{_NULL_MARKER_PATTERN})"
)


def fields(line: Column) -> Column:
    """Split a line into non-empty fields on spaces, tabs and carriage returns."""
    normalized = replace(replace(line, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    return array_remove(split(normalized, " "), "")


def _classify_fields(found: Column) -> Column:
    def is_null_marker(field: Column) -> Column:
        return field.isin(*NULL_MARKERS)

    def is_valid_key(field: Column) -> Column:
        return (F.abs(parse_number(field)) < KEY_LIMIT).eqNullSafe(True)

    def is_valid_value(field: Column) -> Column:
        return is_null_marker(field) | parse_number(field).isNotNull()

    n_fields = size(found)
    return (
        when(n_fields == 0, BLANK)
        .when(n_fields < FIELD_COUNT, "too_few_fields")
        .when(
            ~forall(F.slice(found, FIELD_COUNT + 1, n_fields), is_null_marker),
            "extra_fields",
        )
        .when(~forall(F.slice(found, 1, KEY_FIELD_COUNT), is_valid_key), "bad_key")
        .when(
            ~forall(F.slice(found, KEY_FIELD_COUNT + 1, len(CHANNELS)), is_valid_value),
            "bad_value",
        )
        .when(n_fields > FIELD_COUNT, PADDED)
        .otherwise(WELL_FORMED)
    )


def verdict(line: Column) -> Column:
    """Return `well_formed`, `padded` (only null markers follow the 26 fields), `blank`, or a rejection reason.

    Regexes classify most lines, cheapest first; only the remaining lines are split and validated field by field.
    """
    return (
        when(
            line.rlike(_build_line_pattern(_DECIMAL_PATTERN))
            | line.rlike(_build_line_pattern(_VALUE_PATTERN)),
            WELL_FORMED,
        )
        .when(
            line.rlike(
                _build_line_pattern(
                    _VALUE_PATTERN, padding=rf"(?:[ \t]++(?:{_NULL_MARKER_PATTERN}))++"
                )
            ),
            PADDED,
        )
        .otherwise(transform(array(fields(line)), _classify_fields)[0])
    )


def parse_leading_numbers(line: Column, n_fields: int = FIELD_COUNT) -> Column:
    """Parse the first `n_fields` fields of a parseable line as doubles; null markers become null or NaN."""
    return F.slice(fields(line), 1, n_fields).try_cast("array<double>")
