"""Derive demographics from self-reported reader data."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring_index, upper, when

from quietshelf import rules
from quietshelf.functions.control import first_match
from quietshelf.functions.text import strip


def age_group(age: Column) -> Column:
    """Return the age group label for a cleaned age, or ``Unknown`` if it is null."""
    return first_match(
        ((age < end, label) for label, end in rules.AGE_GROUPS), rules.UNKNOWN
    )


def country(location: Column) -> Column:
    """Return the last comma-separated part of a location in uppercase, or ``Unknown`` if null."""
    return coalesce(
        upper(strip(substring_index(location, ",", -1))), lit(rules.UNKNOWN)
    )


def is_uk_user(country_name: Column) -> Column:
    """Check whether a cleaned country name is a known alias for the United Kingdom."""
    return country_name.isin(*rules.UK_COUNTRIES)


def classify_feedback(rating: Column) -> Column:
    """Classify a rating as ``explicit`` (> 0), ``implicit`` (0, unrated) or ``invalid`` (< 0)."""
    return (
        when(rating > 0, "explicit")
        .when(rating == 0, "implicit")
        .when(rating < 0, "invalid")
    )
