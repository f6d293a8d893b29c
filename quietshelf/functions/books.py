"""Column expressions for book keys, names and dates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    substring,
    substring_index,
    transform,
    when,
    year,
)

from quietshelf import rules
from quietshelf.functions.control import first_match
from quietshelf.functions.text import contains_any, squeeze, strip

_MONTH_DAY_YEAR = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"


def book_key(isbn: Column, title: Column, authors: Column) -> Column:
    """Return the normalized ISBN, falling back to a title-author key if neither is blank."""
    fallback = concat_ws(
        "_",
        lit(rules.FALLBACK_KEY_PREFIX),
        substring(squeeze(title), 1, rules.FALLBACK_TITLE_LENGTH),
        substring(
            squeeze(substring_index(authors, ",", 1)), 1, rules.FALLBACK_AUTHOR_LENGTH
        ),
    )
    return coalesce(isbn, when((strip(title) != "") & (strip(authors) != ""), fallback))


def canonical_publisher(
    raw: Column, names: Iterable[tuple[str, str]] = rules.PUBLISHER_NAMES
) -> Column:
    """Return the canonical publisher for the first matching keyword, else the trimmed input."""
    upper = F.upper(raw)
    return first_match(
        ((upper.contains(keyword), name) for keyword, name in names),
        default=coalesce(strip(raw), lit(rules.UNKNOWN)),
    )


def is_uk_publisher(
    publisher: Column, keywords: Iterable[str] = rules.UK_PUBLISHER_KEYWORDS
) -> Column:
    """Check whether a canonical publisher name contains a UK publisher keyword."""
    return contains_any(F.upper(publisher), keywords)


def publication_year(date_text: Column) -> Column:
    """Extract the year from a month/day/year date; null for invalid dates and other formats."""
    iso_date = regexp_replace(date_text, _MONTH_DAY_YEAR, "$3-$1-$2")
    return year(when(date_text.rlike(_MONTH_DAY_YEAR), iso_date).try_cast("date"))


def parse_listed_year(year_text: Column) -> Column:
    """Parse a four-digit year; null for any other format and for the placeholder 0000."""
    return when(year_text.rlike(r"\A(?!0000)\d{4}\z"), year_text).cast("int")


def author_names(authors: Column) -> Column:
    """Split slash-separated authors into distinct, trimmed, non-empty names, preserving order."""
    return array_distinct(array_remove(transform(split(authors, "/"), strip), ""))


def title_stem(title: Column) -> Column:
    """Return the normalized title without its subtitle, or null if the result is empty."""
    return nullif(squeeze(substring_index(title, ":", 1)), lit(""))


def author_stem(authors: Column) -> Column:
    """Return the normalized text before the first slash or comma, or null if it is empty."""
    first_author = substring_index(substring_index(authors, "/", 1), ",", 1)
    return nullif(squeeze(first_author), lit(""))


def normalize_genre(tag: Column) -> Column:
    """Trim and lowercase a genre tag, returning null if it is blank."""
    return nullif(lower(strip(tag)), lit(""))
