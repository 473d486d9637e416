"""Integer arithmetic and null-safe aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    substring_index,
    when,
)

# A serialized count: an optional minus sign, up to 15 digits and an optional fractional part.
_COUNT_PATTERN = r"^-?[0-9]{1,15}(\.[0-9]+)?\z"


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down even for negative values."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def widen_to_decimal(value: Column) -> Column:
    """Cast an integer to decimal to avoid overflow and rounding in squares and products."""
    return value.cast("decimal(38,0)")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(when(condition, value)))


def try_parse_count(text: Column) -> Column:
    """Parse a serialized count, truncating toward zero. Returns null if it is not a number."""
    return when(
        text.rlike(_COUNT_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )
