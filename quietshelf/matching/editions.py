"""Merge catalog and community book records into one record per edition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from quietshelf.functions.books import parse_listed_year, publication_year
from quietshelf.functions.control import evaluate_once
from quietshelf.functions.isbn import edition_digits, normalize_isbn
from quietshelf.functions.text import strip
from quietshelf.operators.shaping import drop_null_keys, stack

_TEXTS = ("title", "authors", "publisher")


def edition_records(catalog: DataFrame, community: DataFrame) -> DataFrame:
    """Union all raw records from both sources, including invalid ones, under a common schema.

    ``edition_key`` is the nine digits shared by ISBN-10 and ISBN-13, taken from ``isbn13`` with a
    fallback to ``isbn``, or null if neither has them. Text columns are trimmed, and null if blank.
    """
    catalog_records = catalog.select(
        lit("catalog_books").alias("source_name"),
        "source_order",
        "isbn",
        "isbn13",
        *_TEXTS,
        publication_year(col("publication_date")).alias("publication_year"),
    )
    community_records = community.select(
        lit("community_books").alias("source_name"),
        "source_order",
        "isbn",
        col("book_title").alias("title"),
        col("book_author").alias("authors"),
        "publisher",
        parse_listed_year(col("year_of_publication")).alias("publication_year"),
    )
    edition_keys = (
        edition_digits(normalize_isbn(col(name))) for name in ("isbn13", "isbn")
    )
    return (
        stack([catalog_records, community_records])
        .withColumn("edition_key", evaluate_once(coalesce(*edition_keys)))
        .withColumns({name: nullif(strip(col(name)), lit("")) for name in _TEXTS})
    )


def unify_editions(records: DataFrame) -> DataFrame:
    """Merge the output of ``edition_records`` into one row per edition, with counts per source.

    Each field takes its first non-null value, preferring catalog over community records and then
    the earliest within a source. Using ``min_by`` allows partial aggregation, so heavily duplicated
    editions are reduced before the shuffle.
    """
    is_community = col("source_name") == "community_books"

    def first_non_null(name: str) -> Column:
        precedence = when(isnotnull(name), struct(is_community, "source_order"))
        return min_by(name, precedence).alias(name)

    return (
        drop_null_keys(records, "edition_key")
        .groupBy("edition_key")
        .agg(
            *map(first_non_null, (*_TEXTS, "publication_year")),
            count_if(~is_community).alias("catalog_rows"),
            count_if(is_community).alias("community_rows"),
        )
    )
