"""Analytical queries by publication year, author, genre and reader demographics."""

from pyspark.sql import DataFrame, SparkSession

from quietshelf.analysis import demographics, estimates, patterns
from quietshelf.plans.datasets import Datasets


def publication_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and engagement by publication year across the full catalog."""
    data = Datasets(spark, data_dir)
    return patterns.compute_publication_year_trends(data.books, data.community)


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize books, ratings, reviews and hidden gems per author."""
    return patterns.build_author_profiles(Datasets(spark, data_dir).master)


def underrated_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors with high community ratings but no widely known books."""
    data = Datasets(spark, data_dir)
    return patterns.find_underrated_authors(data.books, data.ratings)


def genre_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings, engagement and hidden gems per genre."""
    data = Datasets(spark, data_dir)
    return patterns.summarize_genres(data.master, data.genres)


def demographic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between reader age and rating per country."""
    data = Datasets(spark, data_dir)
    return demographics.compute_demographic_correlation(data.ratings, data.users)


def genre_age_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each age group's relative preference for each genre, along with its ratings."""
    data = Datasets(spark, data_dir)
    return demographics.compute_genre_age_preferences(
        data.raw_ratings, data.users, data.genres
    )


def uk_reader_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings from UK and non-UK readers for each book."""
    data = Datasets(spark, data_dir)
    return demographics.compute_uk_rating_gap(data.raw_ratings, data.users, data.books)


def reader_behavior_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating volume and scores per age group for UK and non-UK readers."""
    data = Datasets(spark, data_dir)
    return demographics.summarize_reader_behavior(data.raw_ratings, data.users)


def approx_publisher_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reader count per publisher, to within five percent."""
    data = Datasets(spark, data_dir)
    return estimates.estimate_publisher_reach(data.books, data.raw_ratings)


def approx_most_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ISBNs that account for at least 0.01% of all ratings, with approximate counts."""
    return estimates.find_most_rated_books(Datasets(spark, data_dir).ratings)
