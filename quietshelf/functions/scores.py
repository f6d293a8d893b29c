"""Column expressions for scoring and categorizing books."""

from pyspark.sql import Column
from pyspark.sql.functions import col, log10, when

from quietshelf import rules
from quietshelf.rules import GEM_RULE, GemRule


def rescale_rating(rating: Column) -> Column:
    """Convert a 10-point reader rating to the catalog's 5-point scale."""
    return rating / rules.RATING_SCALE_RATIO


def rating_gap(community_rating: Column, catalog_rating: Column) -> Column:
    """Return the community rating minus the catalog rating."""
    return community_rating - catalog_rating


def visibility(reviews: Column) -> Column:
    """Return the log-scaled catalog rating count, or null if the count is negative."""
    return log10(reviews + 1.0)


def engagement_score(catalog_rating: Column, reviews: Column) -> Column:
    """Return the catalog rating weighted by the book's visibility."""
    return catalog_rating * visibility(reviews)


def book_category(
    rating: Column,
    reviews: Column,
    rule: GemRule = GEM_RULE,
    low: float = rules.LOW_RATING,
) -> Column:
    """Classify a book by community rating and catalog review count; unrated books are average."""
    is_highly_rated = rating >= rule.min_rating
    return (
        when(is_highly_rated & (reviews < rule.max_reviews), rules.HIDDEN_GEM)
        .when(is_highly_rated & (reviews >= rule.max_reviews), rules.POPULAR_FAVORITE)
        .when(rating < low, rules.UNDERPERFORMER)
        .otherwise(rules.AVERAGE)
    )


def is_hidden_gem(rule: GemRule = GEM_RULE) -> Column:
    """Check whether a row with the master dataset's columns meets the hidden gem thresholds."""
    return (
        (col("bc_rating") >= rule.min_rating)
        & (col("goodreads_review_count") < rule.max_reviews)
        & (col("bc_rating_count") >= rule.min_votes)
    )
