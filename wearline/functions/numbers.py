"""Numeric parsing for string columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# An ASCII decimal with optional sign and exponent. Possessive quantifiers prevent backtracking on long invalid input.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def parse_number(text: Column) -> Column:
    """Parse `text` as a finite double, ignoring surrounding spaces and tabs; return null if it is invalid.

    A plain cast would also accept `7.5d`, hexadecimal, `NaN` and `Infinity`.
    """
    number = text.try_cast("double")
    return when(
        text.rlike(rf"\A[ \t]*+{NUMBER_PATTERN}[ \t]*+\z") & (F.abs(number) < math.inf),
        number,
    )
