"""Cluster records from both book sources into works, across editions and spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    struct,
)

from quietshelf import rules
from quietshelf.analysis.ratings import add_totals, book_totals, mean_rating
from quietshelf.functions.books import author_stem, title_stem
from quietshelf.functions.control import evaluate_once
from quietshelf.functions.isbn import edition_digits, normalize_isbn
from quietshelf.functions.scores import rescale_rating
from quietshelf.operators.components import cluster_by_keys
from quietshelf.operators.joins import lookup
from quietshelf.operators.shaping import min_support, stack

# 'catalog_books' sorts before 'community_books', so catalog records come first.
_RECORD_KEY = ("source_name", "source_order")


def book_records(raw_catalog: DataFrame, raw_community_books: DataFrame) -> DataFrame:
    """Union both sources, including invalid records, and derive ``editions`` from their ISBNs."""
    community = raw_community_books.withColumnsRenamed(
        {"book_title": "title", "book_author": "authors"}
    )
    records = stack(
        [
            raw_catalog.withColumn("source_name", lit("catalog_books")),
            community.withColumn("source_name", lit("community_books")),
        ]
    )
    isbn_cols = [name for name in ("isbn", "isbn13") if name in records.columns]
    editions = array([edition_digits(col(name)) for name in isbn_cols])
    return records.withColumns(
        {name: normalize_isbn(col(name)) for name in isbn_cols}
    ).select(
        *_RECORD_KEY,
        "title",
        "authors",
        array_distinct(array_compact(editions)).alias("editions")
    )


def _cluster_book_records(
    raw_catalog: DataFrame, raw_community_books: DataFrame
) -> DataFrame:
    match_key = concat(title_stem(col("title")), lit("/"), author_stem(col("authors")))
    records = book_records(raw_catalog, raw_community_books).withColumn(
        "name", match_key
    )
    return cluster_by_keys(
        records.drop("authors"), array_append("editions", col("name"))
    )


def work_clusters(raw_catalog: DataFrame, raw_community_books: DataFrame) -> DataFrame:
    """Assign each record to a work, identified by its first record, and add the work's size.

    Records are linked transitively by a shared edition or a matching title and author.
    """
    records = _cluster_book_records(raw_catalog, raw_community_books)
    first_record = F.min(struct(*_RECORD_KEY))
    works = records.groupBy("cluster").agg(
        first_record["source_name"].alias("work_source"),
        first_record["source_order"].alias("work_order"),
        count("*").alias("work_size"),
    )
    return lookup(records.select("cluster", *_RECORD_KEY), works, "cluster").drop(
        "cluster"
    )


def work_level_ratings(
    raw_catalog: DataFrame, raw_community_books: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Aggregate community ratings across editions for works with at least ``MIN_BOOK_VOTES``."""
    records = _cluster_book_records(raw_catalog, raw_community_books)
    first_record = F.min(struct(*_RECORD_KEY, "title"))
    works = records.groupBy("cluster").agg(
        first_record["source_name"].alias("work_source"),
        first_record["source_order"].alias("work_order"),
        first_record["title"].alias("title"),
    )
    edition_clusters = records.select(
        "cluster", explode("editions").alias("edition")
    ).distinct()
    work_totals = (
        book_totals(ratings)
        .withColumn("edition", evaluate_once(edition_digits(col("isbn"))))
        .filter(isnotnull("edition"))
        .transform(add_totals, "edition")
        .join(edition_clusters, "edition")
        .groupBy("cluster")
        .agg(
            count("*").alias("edition_count"),
            F.sum("rating_count").alias("rating_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    return (
        works.join(
            min_support(work_totals, "rating_count", rules.MIN_BOOK_VOTES), "cluster"
        )
        .withColumn("work_rating", rescale_rating(mean_rating()))
        .drop("cluster", "rating_sum")
    )
