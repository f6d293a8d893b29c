"""ISBN normalization, edition keys and check digit validation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    instr,
    length,
    lit,
    nullif,
    substring,
    when,
)

from quietshelf import rules
from quietshelf.functions.text import squeeze

_NORMALIZED_ISBN = r"\A[0-9A-Z]{10}(?:[0-9A-Z]{3})?\z"
_ISBN10 = r"\A\d{9}[\dX]\z"
_ISBN13 = r"\A\d{13}\z"
_ISBN13_WITH_SHORT_FORM = r"\A978\d{10}\z"

# Edition key of the placeholder that exports use for an unknown ISBN.
PLACEHOLDER_EDITION = "000000000"


def normalize_isbn(raw: Column) -> Column:
    """Normalize an ISBN to uppercase alphanumerics; null unless 10 or 13 characters remain.

    Check digits are not validated.
    """
    normalized = squeeze(raw)
    # Fast path: nearly all values are already normalized, and matching is cheaper than replacing.
    return when(raw.rlike(_NORMALIZED_ISBN), raw).when(
        length(normalized).isin(*rules.ISBN_LENGTHS), normalized
    )


def preferred_isbn(isbn13: Column, isbn: Column) -> Column:
    """Return the normalized ``isbn13``, falling back to the normalized ``isbn``."""
    return coalesce(normalize_isbn(isbn13), normalize_isbn(isbn))


def _isbn_core_digits(isbn: Column) -> Column:
    return when(isbn.rlike(_ISBN10), substring(isbn, 1, 9)).when(
        isbn.rlike(_ISBN13_WITH_SHORT_FORM), substring(isbn, 4, 9)
    )


def edition_key(isbn: Column) -> Column:
    """Return the nine digits shared by the ISBN-10 and ISBN-13 forms of a normalized ISBN.

    Falls back to the full ISBN if it has only one form.
    """
    return coalesce(_isbn_core_digits(isbn), isbn)


def edition_digits(isbn: Column) -> Column:
    """Return the nine-digit edition key for record matching; null if missing or a placeholder."""
    return nullif(_isbn_core_digits(isbn), lit(PLACEHOLDER_EDITION))


def _weighted_digit_sum(number: Column, weights: Iterable[int]) -> Column:
    """Compute the weighted sum of a number's digits, applying ``weights`` from right to left."""
    return sum(
        call_function("div", number, lit(10**position)) % 10 * weight
        for position, weight in enumerate(weights)
    )


def isbn_digits(isbn: Column) -> Column:
    """Return the digits before the check digit of a normalized ISBN-10 or ISBN-13 as a long."""
    payload = substring(isbn, 1, length(isbn) - 1)
    return when(isbn.rlike(f"{_ISBN10}|{_ISBN13}"), payload).cast("long")


def isbn_class(raw: Column, isbn: Column, digits: Column) -> Column:
    """Classify a raw value by ISBN type or error, given its normalized ISBN and ``isbn_digits``."""
    check_digit = instr(lit("0123456789X"), substring(isbn, -1, 1)) - 1
    isbn10_checksum = _weighted_digit_sum(digits, range(2, 11)) + check_digit
    isbn13_checksum = _weighted_digit_sum(digits, (3, 1) * 6) + check_digit
    return (
        when(raw.isNull(), "missing")
        .when(isbn.isNull(), "bad_length")
        .when(digits.isNull(), "other")
        .when((length(isbn) == 10) & (isbn10_checksum % 11 == 0), "isbn10")
        .when((length(isbn) == 13) & (isbn13_checksum % 10 == 0), "isbn13")
        .otherwise("bad_check_digit")
    )
