"""Clean the reading community's books, ratings and readers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull

from quietshelf import rules, schemas
from quietshelf.functions.control import evaluate_once
from quietshelf.functions.isbn import normalize_isbn
from quietshelf.functions.numbers import null_outside, to_number
from quietshelf.functions.readers import age_group, country, is_uk_user
from quietshelf.functions.text import reread_as_utf8
from quietshelf.operators.joins import skew_safe_left_join
from quietshelf.operators.shaping import add_missing_columns, drop_null_keys


def with_clean_isbn(df: DataFrame) -> DataFrame:
    """Add ``isbn_clean``: the normalized ``isbn``, or null if it cannot be normalized."""
    return df.withColumn("isbn_clean", evaluate_once(normalize_isbn(col("isbn"))))


def filter_explicit_ratings(raw: DataFrame) -> DataFrame:
    """Drop invalid values and implicit feedback (0 means the book was logged but not rated)."""
    return raw.filter(col("book_rating") > 0)


def filter_logged_books(raw: DataFrame) -> DataFrame:
    """Keep explicit and implicit feedback with a non-null user ID, regardless of ISBN validity."""
    return drop_null_keys(raw, "user_id").filter(col("book_rating") >= 0)


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Return explicit ratings with a usable ISBN, keeping duplicates. Supports streaming input."""
    return drop_null_keys(with_clean_isbn(filter_explicit_ratings(raw)), "isbn_clean")


def clean_community_books(raw: DataFrame) -> DataFrame:
    """Return community book records with a usable ISBN, keeping duplicates."""
    return drop_null_keys(with_clean_isbn(raw), "isbn_clean").select(
        "source_order",
        "isbn_clean",
        "book_title",
        "book_author",
        "year_of_publication",
        "publisher",
    )


def clean_users(raw: DataFrame) -> DataFrame:
    """Set invalid ages to null and add the age group, country and UK flag, keeping all rows."""
    return (
        add_missing_columns(raw, schemas.SOURCES["readers"])
        .withColumn("age", to_number(col("age")))
        .withColumn("age", null_outside(col("age"), *rules.AGE_RANGE))
        .withColumns(
            {"age_group": age_group(col("age")), "country": country(col("location"))}
        )
        .withColumn("is_uk", is_uk_user(col("country")))
    )


def enrich_ratings(raw_ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return cleaned ratings joined to user demographics, one row per matching user record.

    Ratings without a matching user are kept with null demographics.
    """
    demographics = users.select("user_id", "age_group", "country", "is_uk")
    joined = skew_safe_left_join(
        filter_explicit_ratings(raw_ratings), demographics, "user_id"
    )
    return clean_ratings(joined).select(schemas.ENRICHED_RATINGS.names)


def repair_encoding(raw_books: DataFrame) -> DataFrame:
    """Repair UTF-8 titles and authors misdecoded as Latin-1, returning only the repaired rows."""
    repairs = raw_books.withColumns(
        {
            "title_fix": reread_as_utf8(col("book_title")),
            "author_fix": reread_as_utf8(col("book_author")),
        }
    )
    return repairs.select(
        "source_order",
        coalesce("title_fix", "book_title").alias("book_title"),
        coalesce("author_fix", "book_author").alias("book_author"),
        isnotnull("title_fix").alias("title_repaired"),
        isnotnull("author_fix").alias("author_repaired"),
    ).filter(col("title_repaired") | col("author_repaired"))
