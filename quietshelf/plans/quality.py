"""Data profiling and data quality queries on the sources."""

from pyspark.sql import DataFrame, SparkSession

from quietshelf.analysis.ratings import community_ratings
from quietshelf.cleaning.catalog import get_rejected_records
from quietshelf.plans.datasets import Datasets
from quietshelf.quality import audits, numeric, profiling


def _numeric_tables(data: Datasets) -> dict[str, DataFrame]:
    return {
        "catalog_books": data.raw("catalog_books"),
        "readers": data.raw("readers"),
        "community_ratings": community_ratings(data.ratings),
    }


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw numeric columns and community rating aggregates, with exact quartiles."""
    return numeric.describe_numeric(_numeric_tables(Datasets(spark, data_dir)))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ``numeric_profile`` quartiles with sketches when exact ranking is too costly."""
    return numeric.estimate_quartiles(_numeric_tables(Datasets(spark, data_dir)))


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three records of each book source."""
    data = Datasets(spark, data_dir)
    source_names = ("catalog_books", "community_books")
    return profiling.preview_book_lists({name: data.raw(name) for name in source_names})


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw ratings per value, split into explicit, implicit and invalid feedback."""
    return profiling.rating_histogram(Datasets(spark, data_dir).raw_ratings)


def label_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readers per age group and master books per category, most frequent first."""
    data = Datasets(spark, data_dir)
    return profiling.value_frequencies(
        {"age_group": data.users, "book_category": data.master}
    )


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected catalog record with the rejection reason and the record kept instead."""
    return get_rejected_records(Datasets(spark, data_dir).read("catalog_books"))


def catalog_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the catalog cleaning funnel, with ISBN and publisher coverage, in one row."""
    data = Datasets(spark, data_dir)
    return audits.cleaning_funnel(data.read("catalog_books"), data.books)


def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of cleaning rules, key constraints and required fields."""
    data = Datasets(spark, data_dir)
    raw_catalog = data.read("catalog_books")
    return audits.constraint_report(raw_catalog, data.raw_ratings, data.raw("readers"))


def isbn_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, malformed, reformatted and missing ISBNs in each source."""
    data = Datasets(spark, data_dir)
    isbn_columns = (
        ("catalog_books", "isbn"),
        ("catalog_books", "isbn13"),
        ("community_books", "isbn"),
        ("reader_ratings", "isbn"),
    )
    return audits.isbn_format_audit(
        {
            f"{table}.{column}": data.raw(table).select(column)
            for table, column in isbn_columns
        }
    )


def rating_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that join to the catalog, the community books and the readers."""
    data = Datasets(spark, data_dir)
    return audits.rating_link_coverage(
        data.raw_ratings, data.books, data.community_books, data.users
    )
