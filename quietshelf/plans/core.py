"""Queries for the cleaned datasets and the master dataset."""

from pyspark.sql import DataFrame, SparkSession

from quietshelf.analysis import master, ratings
from quietshelf.cleaning import catalog, community
from quietshelf.plans.datasets import Datasets


def catalog_book_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized ISBN and book key of every raw catalog record."""
    keyed_df = catalog.with_book_key(Datasets(spark, data_dir).read("catalog_books"))
    return keyed_df.select("source_order", "isbn", "book_key")


def standard_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw publisher spelling with its standardized name and UK flag, for review."""
    return catalog.count_publisher_spellings(
        Datasets(spark, data_dir).raw("catalog_books")
    )


def clean_community_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the community book records that have a usable ISBN."""
    return Datasets(spark, data_dir).community_books


def repair_community_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mojibake (UTF-8 decoded as Latin-1) in community titles and authors."""
    return community.repair_encoding(Datasets(spark, data_dir).raw("community_books"))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explicit ratings that have a usable ISBN."""
    return Datasets(spark, data_dir).ratings


def clean_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reader record with its validated age, age group, country and UK flag."""
    return Datasets(spark, data_dir).users


def enriched_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cleaned ratings with the reader's age group, country and UK flag."""
    data = Datasets(spark, data_dir)
    return community.enrich_ratings(data.raw_ratings, data.users)


def community_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, count, standard deviation and median per book with at least ten ratings."""
    return ratings.community_ratings(Datasets(spark, data_dir).ratings)


def demographic_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating mean and count per book and age group with at least five ratings."""
    return Datasets(spark, data_dir).demographics


def master_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each UK or community-rated book, sorted by descending engagement."""
    return master.sort_by_engagement(Datasets(spark, data_dir).master)


def master_isbn_bridged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master dataset, treating an edition's ISBN-10 and ISBN-13 as one book."""
    data = Datasets(spark, data_dir)
    return master.build_edition_master(data.books, data.ratings)
