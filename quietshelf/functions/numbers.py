"""Parse numbers from raw strings and round values for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    regexp_extract,
    rint,
    when,
)
from pyspark.sql.types import DataType

# Spark's casts also accept 'NaN', 'inf', '4d' and hexadecimal, so validate strings before casting.
_DECIMAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER = r"\A *+[+-]?\d++ *+\z"
_INTEGER_PART = r"\A\s*+([+-]?\d++)(?:\.\d*+)?\s*+\z"


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double; null if it is malformed or not finite."""
    number = when(text.rlike(_DECIMAL), text).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse a signed integer as ``data_type``; null for fractions, malformed input or overflow."""
    return when(text.rlike(_INTEGER), text).try_cast(data_type)


def to_count(text: Column) -> Column:
    """Parse a count, truncating toward zero; 0 if it is null, malformed or overflows a long."""
    # Cast plain digits directly to long, since a double has only 53 bits of precision.
    digits = regexp_extract(text, _INTEGER_PART, 1)
    number = to_number(text)
    count = when(digits != "", digits.try_cast("long")).when(
        F.abs(number) < 2.0**63, number.try_cast("long")
    )
    return coalesce(count, lit(0))


def null_outside(value: Column, low: float, high: float) -> Column:
    """Replace values outside the inclusive range ``[low, high]`` with null."""
    return when(value.between(low, high), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the inclusive range ``[low, high]``."""
    return least(greatest(value, lit(float(low))), lit(float(high)))


def round_report(value: Column) -> Column:
    """Round a double to two decimals by applying half-even rounding to ``value * 100``."""
    return rint(value * 100) / 100


def stable_rounded_mean(column: str) -> Column:
    """Compute a column's mean to two decimals, independent of summation order.

    Means of two-decimal ratings often fall on a rounding tie, where floating-point error in a naive
    sum changes the result. Summing the high- and low-order parts separately avoids that error.
    """
    value = col(column).cast("double")
    high_part = rint(value * 2**20) / 2**20
    return round_report((F.sum(high_part) + F.sum(value - high_part)) / F.count(value))
