"""Incremental refresh queries: batch merges and streaming jobs on the rating feed."""

from pyspark.sql import DataFrame, SparkSession

from quietshelf import schemas
from quietshelf.analysis.master import find_category_changes, master_dataset
from quietshelf.analysis.ratings import summarize_votes, count_votes
from quietshelf.cleaning.updates import deduplicate_feed_ratings, apply_book_updates
from quietshelf.jobs.refresh import CatalogStore, RatingStore, split_by_arrival_time
from quietshelf.operators.shaping import conform_columns
from quietshelf.plans.datasets import Datasets
from quietshelf.storage.scratch import materialize, new_folder
from quietshelf.streaming import discovery, ratings
from quietshelf.streaming.feed import read_feed


def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the cleaned catalog, upsert the catalog updates, and return the books."""
    data = Datasets(spark, data_dir)
    store = CatalogStore(spark, output_dir or new_folder(spark, "catalog"))
    store.start_from(data.books)
    store.merge(data.read("catalog_updates"))
    return store.books()


def community_ratings_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store historical rating statistics, merge the feed in two batches, and return the result."""
    data = Datasets(spark, data_dir)
    store = RatingStore(spark, output_dir or new_folder(spark, "ratings"))
    store.start_from(data.ratings)
    for batch in split_by_arrival_time(data.raw("rating_feed"), 2):
        store.merge(batch)
    return store.statistics()


def master_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the books whose category changes after applying the catalog updates and the feed."""
    data = Datasets(spark, data_dir)
    scoring_columns = ("book_key", "goodreads_review_count", "is_uk_publisher")
    books = materialize(data.books.select(*scoring_columns), "books")
    vote_counts = materialize(count_votes(data.ratings), "votes")
    updated_books = apply_book_updates(books, data.read("catalog_updates"))
    updated_counts = vote_counts.union(
        count_votes(deduplicate_feed_ratings(data.raw("rating_feed")))
    )
    return find_category_changes(
        master_dataset(
            conform_columns(books, schemas.BOOKS), summarize_votes(vote_counts)
        ),
        master_dataset(updated_books, summarize_votes(updated_counts)),
    )


def stream_clean_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest cleaned ratings from the feed exactly once and quarantine invalid events."""
    return ratings.RatingLanding(spark, output_dir).catch_up(read_feed(spark, data_dir))


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily counts of explicit, implicit and late ratings from the feed."""
    return ratings.DailyActivity(spark, output_dir).catch_up(read_feed(spark, data_dir))


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the latest rating per reader and book from the feed."""
    return ratings.LatestRatings(spark, output_dir).catch_up(read_feed(spark, data_dir))


def stream_demographic_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate the feed's ratings by book and age group."""
    job = ratings.DemographicRatings(Datasets(spark, data_dir).users, output_dir)
    return job.catch_up(read_feed(spark, data_dir))


def stream_hidden_gems(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the hidden gems from the historical ratings and the feed."""
    data = Datasets(spark, data_dir)
    job = discovery.HiddenGems(data.books, data.ratings, output_dir)
    return job.catch_up(read_feed(spark, data_dir))


def stream_trending_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find little-known books with high ratings in any seven-day window of the feed."""
    job = discovery.TrendingBooks(Datasets(spark, data_dir).books, output_dir)
    return job.catch_up(read_feed(spark, data_dir))
