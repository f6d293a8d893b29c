"""Build the master dataset: catalog books joined to community ratings, scored and classified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from quietshelf import schemas
from quietshelf.analysis.ratings import compute_edition_moments
from quietshelf.functions.isbn import edition_key
from quietshelf.functions.scores import book_category, engagement_score, rating_gap
from quietshelf.operators.ranking import sort_by


def select_community_metrics(community: DataFrame) -> DataFrame:
    """Select the community metrics to join onto books, keyed by ``linked_isbn``."""
    return community.select(
        col("isbn").alias("linked_isbn"),
        col("bc_rating_normalized").alias("bc_rating"),
        "bc_rating_count",
        "bc_rating_stddev",
    )


def join_community(
    books: DataFrame, community: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Left join community metrics onto books; unmatched books get nulls.

    The default join key is ``book_key``, which is the ISBN when present and never matches
    otherwise. Cleaned books are already partitioned by it, so the join needs no shuffle and
    books without an ISBN do not cause null-key skew.
    """
    join_key = col("book_key") if join_key is None else join_key
    return books.join(
        select_community_metrics(community), join_key == col("linked_isbn"), "left"
    )


def filter_master_scope(joined: DataFrame) -> DataFrame:
    """Keep books of commercial interest: those with a UK publisher or a community rating."""
    return joined.filter(col("is_uk_publisher") | isnotnull("linked_isbn"))


def score_books(joined: DataFrame) -> DataFrame:
    """Add the rating gap, category and engagement score columns."""
    community_rating = col("bc_rating")
    catalog_rating = col("goodreads_rating")
    review_count = col("goodreads_review_count")
    return joined.withColumns(
        {
            "rating_gap": rating_gap(community_rating, catalog_rating),
            "book_category": book_category(community_rating, review_count),
            "engagement_score": engagement_score(catalog_rating, review_count),
        }
    )


def master_dataset(
    books: DataFrame, community: DataFrame, join_key: Column | None = None
) -> DataFrame:
    """Return one scored row per in-scope book, unsorted; see ``sort_by_engagement``."""
    joined = join_community(books, community, join_key)
    return score_books(filter_master_scope(joined)).select(schemas.MASTER.names)


def sort_by_engagement(master: DataFrame) -> DataFrame:
    """Sort the master dataset for presentation, by engagement score descending."""
    return sort_by(master, "engagement_score", "book_key")


def build_edition_master(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build the master dataset, combining each edition's ISBN-10 and ISBN-13 ratings.

    The catalog prefers ISBN-13 while readers often log ISBN-10, so an exact-match join misses
    many ratings.
    """
    return master_dataset(
        books, compute_edition_moments(ratings), edition_key(col("book_key"))
    )


def find_category_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the books added, removed or recategorized between two master datasets."""

    def select_with_prefix(master: DataFrame, prefix: str) -> DataFrame:
        return master.select(
            "book_key",
            col("book_category").alias(f"{prefix}_category"),
            col("bc_rating").alias(f"{prefix}_bc_rating"),
            col("goodreads_review_count").alias(f"{prefix}_reviews"),
        )

    change_type = (
        when(isnull("old_category"), "entered")
        .when(isnull("new_category"), "left")
        .when(col("old_category") != col("new_category"), "recategorized")
    )
    columns = ("category", "bc_rating", "reviews")
    return (
        select_with_prefix(old, "old")
        .join(select_with_prefix(new, "new"), "book_key", "full")
        .select(
            "book_key",
            change_type.alias("change_type"),
            *(f"{prefix}_{column}" for column in columns for prefix in ("old", "new")),
        )
        .filter(isnotnull("change_type"))
    )
