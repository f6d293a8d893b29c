"""Text normalization."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    encode,
    lit,
    lower,
    regexp_replace,
    try_validate_utf8,
    typeof,
    upper,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680)
        + (*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)


def strip(text: Column) -> Column:
    """Trim Unicode whitespace; the built-in ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column) -> Column:
    """Uppercase and keep only A-Z and 0-9 for case- and punctuation-insensitive matching."""
    return regexp_replace(upper(text), "[^A-Z0-9]+", "")


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords as a substring."""
    return reduce(or_, (text.contains(keyword) for keyword in keywords), lit(False))


def reread_as_utf8(text: Column) -> Column:
    """Repair mojibake caused by decoding UTF-8 as Latin-1; null for any other input."""
    is_candidate = text.rlike(r"\A[\x00-\x7F]*+[\x80-\xFF][\x00-\xFF]*+\z")
    return try_validate_utf8(
        encode(when(is_candidate, text), "ISO-8859-1").cast("string")
    )


def boolean_label(flag: Column) -> Column:
    """Return ``'True'`` for true, numeric 1 or case-insensitive ``'true'``, else ``'False'``."""
    text = lower(flag.cast("string"))
    is_numeric_one = (typeof(flag) != "string") & text.rlike(r"\A1(\.0+)?\z")
    return when((text == "true") | is_numeric_one, "True").otherwise("False")
