"""Clean the book catalog: assign keys, validate, standardize publishers and deduplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
)

from quietshelf import rules, schemas
from quietshelf.functions.books import book_key, canonical_publisher, is_uk_publisher
from quietshelf.functions.control import evaluate_once
from quietshelf.functions.isbn import preferred_isbn
from quietshelf.functions.numbers import null_outside, to_count, to_number
from quietshelf.operators.joins import salted_lookup
from quietshelf.operators.ranking import dedup_first
from quietshelf.operators.shaping import add_missing_columns, conform_columns

# Rejection reason codes.
NO_KEY = "no_key"
BAD_RATING = "bad_rating"
DUPLICATE = "duplicate"


def _is_column_absent(raw: DataFrame, column: str) -> Column:
    """Check whether the column is missing from a record's source export, as opposed to null.

    Records parsed from multiple files list their own file's missing columns in ``absent_columns``.
    """
    if "absent_columns" in raw.columns:
        return array_contains("absent_columns", column)
    return lit(column not in raw.columns)


def _standardize_publisher(records: DataFrame) -> DataFrame:
    standardized = records.withColumn(
        "publisher", canonical_publisher(col("publisher"))
    )
    return standardized.withColumn("is_uk_publisher", is_uk_publisher(col("publisher")))


def with_book_key(raw: DataFrame) -> DataFrame:
    """Normalize ``isbn`` and add ``book_key``, which is null if no key can be derived."""
    isbn = preferred_isbn(col("isbn13"), col("isbn"))
    key = book_key(col("isbn"), col("title"), col("authors"))
    records = add_missing_columns(raw, schemas.CATALOG_RECORD)
    return records.withColumn("isbn", isbn).withColumn("book_key", evaluate_once(key))


def validate_records(raw: DataFrame) -> DataFrame:
    """Add the cleaned book columns to every record and set ``reason`` on invalid ones.

    Rating validation is skipped for exports without a rating column. Exports without a count
    column get null counts rather than zeros.
    """
    rating = null_outside(col("goodreads_rating"), *rules.CATALOG_RATING_RANGE)
    reviews = when(
        ~_is_column_absent(raw, "ratings_count"), to_count(col("ratings_count"))
    )
    is_invalid_rating = isnull("goodreads_rating") & ~_is_column_absent(
        raw, "average_rating"
    )
    return (
        with_book_key(raw)
        .withColumn("goodreads_rating", to_number(col("average_rating")))
        .withColumn("goodreads_rating", evaluate_once(rating))
        .withColumn("page_count", to_number(col("num_pages")))
        .withColumns(
            {
                "goodreads_review_count": reviews,
                "page_count": null_outside(col("page_count"), *rules.PAGE_RANGE),
                "language": col("language_code"),
                "reason": when(isnull("book_key"), NO_KEY).when(
                    is_invalid_rating, BAD_RATING
                ),
            }
        )
        .transform(_standardize_publisher)
    )


def clean_books(raw: DataFrame) -> DataFrame:
    """Deduplicate valid records by book key, keeping the first in ``source_order``."""
    valid = validate_records(raw).filter(isnull("reason"))
    return conform_columns(
        dedup_first(valid, ["book_key"], ["source_order"]), schemas.BOOKS
    )


def get_rejected_records(raw: DataFrame) -> DataFrame:
    """Return rejected records with the reason and the retained record's source order, if any."""
    records = validate_records(raw).select(
        "source_order", "book_key", "reason", "title", "average_rating"
    )
    first_valid = (
        records.filter(isnull("reason"))
        .groupBy("book_key")
        .agg(F.min("source_order").alias("kept_source_order"))
    )
    return (
        salted_lookup(records, first_valid, "book_key", "left")
        .filter(~col("source_order").eqNullSafe(col("kept_source_order")))
        .withColumn("reason", coalesce("reason", lit(DUPLICATE)))
        .select(
            "source_order",
            "book_key",
            "reason",
            "kept_source_order",
            "title",
            "average_rating",
        )
    )


def count_publisher_spellings(raw: DataFrame) -> DataFrame:
    """Count records per raw publisher spelling, adding the canonical name and UK flag."""
    return (
        raw.groupBy("publisher")
        .agg(count("*").alias("row_count"))
        .withColumn("raw_publisher", col("publisher"))
        .transform(_standardize_publisher)
        .select("raw_publisher", "publisher", "is_uk_publisher", "row_count")
    )
