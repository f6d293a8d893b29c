"""Data quality audits: cleaning row counts, constraint violations and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from quietshelf import rules
from quietshelf.analysis.ratings import book_totals, with_reader_trait
from quietshelf.cleaning import catalog
from quietshelf.cleaning.community import (
    clean_ratings,
    clean_users,
    filter_explicit_ratings,
    with_clean_isbn,
)
from quietshelf.functions.control import evaluate_once
from quietshelf.functions.isbn import isbn_class, isbn_digits
from quietshelf.functions.numbers import null_outside, to_number
from quietshelf.operators.joins import salted_lookup
from quietshelf.operators.shaping import drop_null_keys, stack
from quietshelf.quality.profiling import coverage_counts

# A check is a pair of aggregate expressions: (checked count, violation count).
Check = tuple[Column, Column]


def cleaning_funnel(raw_catalog: DataFrame, books: DataFrame) -> DataFrame:
    """Summarize catalog cleaning in one row: input rows, rows dropped per step and output rows."""
    reason = col("reason")
    input_counts = catalog.validate_records(raw_catalog).agg(
        count("*").alias("rows_in"),
        count("isbn").alias("with_isbn"),
        count_if(reason == catalog.NO_KEY).alias("removed_no_key"),
        count_if(reason == catalog.BAD_RATING).alias("removed_bad_rating"),
        count_if(reason.isNull()).alias("valid"),
        count_distinct(when(reason.isNull(), col("publisher"))).alias(
            "publisher_count"
        ),
    )
    output_counts = coverage_counts(
        books,
        {
            "rows_out": lit(True),
            "out_with_isbn": isnotnull("isbn"),
            "out_uk_books": col("is_uk_publisher"),
        },
    )
    counts = stack([input_counts, output_counts])
    rows_in = col("rows_in")
    rows_out = col("rows_out")
    return counts.agg(*(F.max(name).alias(name) for name in counts.columns)).select(
        rows_in,
        "with_isbn",
        (rows_in - col("with_isbn")).alias("without_isbn"),
        "removed_no_key",
        "removed_bad_rating",
        (col("valid") - rows_out).alias("removed_duplicate"),
        *output_counts.columns,
        "publisher_count",
        try_divide(100 * (rows_in - rows_out), rows_in).alias("percent_removed"),
    )


def row_check(condition: Column) -> Check:
    """Build a check that counts rows where ``condition`` is false as violations."""
    return count("*"), count_if(~condition)


def range_check(column: str, bounds: tuple[float, float]) -> Check:
    """Build a check that every non-null value is numeric and within ``bounds``."""
    valid_value = null_outside(to_number(col(column)), *bounds)
    return count(column), count(column) - count(valid_value)


def uniqueness_check(column: str) -> Check:
    """Build a check that non-null values are unique. Each extra occurrence is a violation."""
    return count(column), count(column) - count_distinct(column)


def check_constraints(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Run the named checks in a single pass and return one row per check."""
    results = [
        struct(
            lit(name).alias("check_name"),
            checked.alias("checked"),
            failed.alias("violations"),
        )
        for name, (checked, failed) in checks.items()
    ]
    return df.agg(array(results).alias("results")).select(inline("results"))


def constraint_report(
    raw_catalog: DataFrame, raw_ratings: DataFrame, raw_readers: DataFrame
) -> DataFrame:
    """Count violations of cleaning rules and of published tables' key and not-null constraints."""
    ratings = clean_ratings(raw_ratings)
    segments = with_reader_trait(raw_ratings, clean_users(raw_readers), "age_group")
    rating_count = col("rating_count")
    catalog_checks = {
        "isbn_format": row_check(isnotnull("isbn")),
        "rating_range": range_check("average_rating", rules.CATALOG_RATING_RANGE),
        "page_range": range_check("num_pages", rules.PAGE_RANGE),
        "book_key_unique": uniqueness_check("book_key"),
    }
    reader_checks = {
        "age_range": range_check("age", rules.AGE_RANGE),
        "user_id_required": row_check(isnotnull("user_id")),
        "user_id_unique": uniqueness_check("user_id"),
    }
    book_checks = {
        "book_support": row_check(isnotnull("reported_isbn")),
        "community_isbn_unique": uniqueness_check("reported_isbn"),
    }
    reported_isbn = when(rating_count >= rules.MIN_BOOK_VOTES, col("isbn"))
    suites = [
        (catalog.with_book_key(raw_catalog), catalog_checks),
        (
            catalog.clean_books(raw_catalog),
            {"title_required": row_check(isnotnull("title"))},
        ),
        (raw_readers, reader_checks),
        (book_totals(ratings).withColumn("reported_isbn", reported_isbn), book_checks),
        (
            book_totals(segments, "age_group"),
            {"segment_support": row_check(rating_count >= rules.MIN_GROUP_VOTES)},
        ),
    ]
    return stack(check_constraints(df, checks) for df, checks in suites)


def isbn_format_audit(isbn_columns: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, and values changed by normalization, per source column and ISBN class.

    Each input is a single-column DataFrame. Cleaning accepts any 10 or 13 alphanumeric
    characters, so this audit shows how many of those values are not valid ISBNs.
    """
    isbns = stack(
        df.toDF("isbn").withColumn("source_column", lit(name))
        for name, df in isbn_columns.items()
    )
    raw, cleaned = col("isbn"), col("isbn_clean")
    return (
        with_clean_isbn(isbns)
        .withColumn("digits", evaluate_once(isbn_digits(cleaned)))
        .groupBy(
            "source_column", isbn_class(raw, cleaned, col("digits")).alias("isbn_class")
        )
        .agg(
            count("*").alias("row_count"),
            count_if(cleaned != raw).alias("respelled_count"),
        )
    )


def rating_link_coverage(
    raw_ratings: DataFrame,
    books: DataFrame,
    community_books: DataFrame,
    readers: DataFrame,
) -> DataFrame:
    """Count cleaned ratings by whether they match the catalog, community books and readers."""

    def build_key_lookup(
        df: DataFrame, column: str, join_key: str, flag_col: str
    ) -> DataFrame:
        keys = drop_null_keys(df, column).select(col(column).alias(join_key))
        return keys.distinct().withColumn(flag_col, lit(True))

    flag_cols = ["in_catalog", "in_community_books", "known_reader"]
    known_readers = build_key_lookup(readers, "user_id", "user_id", "known_reader")
    return (
        salted_lookup(
            filter_explicit_ratings(raw_ratings), known_readers, "user_id", "left"
        )
        .transform(clean_ratings)
        .transform(book_totals, "known_reader")
        .join(build_key_lookup(books, "book_key", "isbn", "in_catalog"), "isbn", "left")
        .join(
            build_key_lookup(
                community_books, "isbn_clean", "isbn", "in_community_books"
            ),
            "isbn",
            "left",
        )
        .fillna(False, flag_cols)
        .groupBy(flag_cols)
        .agg(
            F.sum("rating_count").alias("rating_count"), count("*").alias("isbn_count")
        )
    )
