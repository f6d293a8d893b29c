"""Build the dashboard extract and the feeds for its charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    least,
    lit,
    when,
    xxhash64,
)

from quietshelf import rules
from quietshelf.analysis.reports import headline_metrics
from quietshelf.functions.numbers import stable_rounded_mean
from quietshelf.functions.text import boolean_label
from quietshelf.operators.ranking import sort_by, top_k_per_group
from quietshelf.operators.shaping import display_columns, fill_defaults, metric_rows
from quietshelf.storage.scratch import materialize

# Master column -> extract column, in output order.
_EXTRACT_COLUMNS = {
    "book_key": "book_key",
    "isbn": "isbn",
    "title": "title",
    "authors": "authors",
    "goodreads_rating": "goodreads_rating",
    "goodreads_review_count": "goodreads_review_count",
    "bc_rating": "community_rating",
    "bc_rating_count": "community_rating_count",
    "bc_rating_stddev": "rating_std_dev",
    "rating_gap": "rating_gap",
    "book_category": "book_category",
    "engagement_score": "engagement_score",
    "publisher": "publisher",
    "is_uk_publisher": "is_uk_publisher",
    "page_count": "page_count",
    "language": "language",
}

# Dashboards drop rows with nulls from their charts, so fill these columns with defaults.
_DEFAULTS = {
    "community_rating": 0.0,
    "community_rating_count": 0,
    "rating_gap": 0.0,
    "book_category": rules.NO_CATEGORY,
}

_ACRONYMS = ("isbn", "uk")


def build_bi_extract(master: DataFrame) -> DataFrame:
    """Build the dashboard extract, filling nulls and flagging books with a community rating."""
    filled = fill_defaults(display_columns(master, _EXTRACT_COLUMNS), _DEFAULTS)
    return filled.withColumns(
        {
            "is_uk_publisher": boolean_label(col("is_uk_publisher")),
            "has_community_rating": col("community_rating") > 0,
            "rating_difference_abs": F.abs("rating_gap"),
        }
    )


def with_display_labels(df: DataFrame) -> DataFrame:
    """Rename columns for people: ``is_uk_publisher`` becomes ``Is UK Publisher``."""

    def format_label(name: str) -> str:
        words = name.split("_")
        return " ".join(
            word.upper() if word in _ACRONYMS else word.title() for word in words
        )

    return display_columns(df, {name: format_label(name) for name in df.columns})


def extract_summary(extract: DataFrame) -> DataFrame:
    """Compute seven summary metrics for the extract. Zero-filled ratings count as missing."""
    rating = when(col("has_community_rating"), col("community_rating"))
    metrics = headline_metrics(rating, col("is_uk_publisher") == "True") | {
        "Hidden Gems": count_if(col("book_category") == rules.HIDDEN_GEM),
        "Popular Favorites": count_if(col("book_category") == rules.POPULAR_FAVORITE),
    }
    return metric_rows(extract, metrics, "double")


def publisher_performance(extract: DataFrame) -> DataFrame:
    """Average rating, reviews and engagement per publisher; ``book_count`` skips null titles."""
    publishers = extract.groupBy("publisher").agg(
        stable_rounded_mean("goodreads_rating").alias("avg_rating"),
        stable_rounded_mean("goodreads_review_count").alias("avg_reviews"),
        stable_rounded_mean("engagement_score").alias("avg_engagement"),
        count("title").alias("book_count"),
    )
    return sort_by(publishers, "avg_engagement", "publisher")


def build_publisher_category_feed(extract: DataFrame) -> DataFrame:
    """Build the bar chart feed: book count and mean engagement per UK publisher and category."""
    return (
        extract.filter(col("is_uk_publisher") == "True")
        .groupBy("publisher", "book_category")
        .agg(
            count("*").alias("book_count"),
            avg("engagement_score").alias("avg_engagement"),
        )
    )


def build_rating_scatter_feed(extract: DataFrame) -> DataFrame:
    """Build the scatter plot feed: both ratings, review count and category for each book."""
    return extract.select(
        "book_key",
        "goodreads_rating",
        "community_rating",
        "goodreads_review_count",
        "book_category",
        "has_community_rating",
    )


def hidden_gems_feed(extract: DataFrame) -> DataFrame:
    """Build the table feed: all books in the Hidden Gem category, highest rated first."""
    gems = extract.filter(col("book_category") == rules.HIDDEN_GEM).select(
        "book_key", "title", "authors", "community_rating", "goodreads_review_count"
    )
    return sort_by(gems, "community_rating", "book_key")


def sample_scatter_points(
    extract: DataFrame, per_category: int = 200, seed: int = 0
) -> DataFrame:
    """Return a weighted, stratified sample of up to ``per_category`` rated books per category.

    ``sample_weight`` is the number of books each sampled row represents. Books are selected by a
    hash of their key, so the sample is deterministic.
    """
    points = extract.filter("has_community_rating").select(
        "book_key",
        "book_category",
        "goodreads_rating",
        "community_rating",
        "goodreads_review_count",
    )
    points = materialize(points, "scatter-points")
    category_size = count("*")
    weights = points.groupBy("book_category").agg(
        (category_size / least(category_size, lit(per_category))).alias("sample_weight")
    )
    hash_order = [xxhash64(lit(seed), "book_key"), "book_key"]
    sampled = top_k_per_group(
        points, ["book_category"], hash_order, per_category, "draw"
    )
    # Safe to broadcast: one row for each of the four categories.
    weighted = sampled.join(broadcast(weights), "book_category")
    return weighted.select(*points.columns, "sample_weight")
