"""Incrementally updated stores for books and rating statistics."""

import logging
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from quietshelf import schemas
from quietshelf.analysis.ratings import summarize_votes, count_votes
from quietshelf.cleaning import updates
from quietshelf.operators.shaping import conform_columns, drop_null_keys
from quietshelf.schemas import INT, LONG, TEXT, build_schema
from quietshelf.sources.keyed_table import KeyedTable
from quietshelf.storage.scratch import materialize, short_lived_tables

log = logging.getLogger(__name__)


class CatalogStore:
    """A books table upserted from catalog exports, with a quarantine for invalid updates."""

    def __init__(self, spark: SparkSession, folder: str):
        self._books = KeyedTable(
            spark, f"{folder}/books", updates.TRACKED_BOOKS, ["book_key"]
        )
        rejected_schema = build_schema(schemas.SOURCES["catalog_updates"], reason=TEXT)
        self._rejected = KeyedTable(
            spark, f"{folder}/rejected_updates", rejected_schema, ["update_id"]
        )

    def start_from(self, books_df: DataFrame) -> None:
        """Initialize the store from the cleaned catalog, unless it already exists."""
        self._books.start_from(updates.with_tracking_columns(books_df))

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of catalog updates. Merges are idempotent and order-independent."""
        validated_df = updates.validate_updates(
            batch_df.withColumn("delivered", struct("*"))
        )
        with short_lived_tables(batch_df.sparkSession):
            validated_df = materialize(validated_df, "updates")
            rejected_df = (
                drop_null_keys(validated_df, "reason")
                .select("delivered.*", "reason")
                .distinct()
            )
            rejected_count = self._rejected.upsert(
                conform_columns(rejected_df, self._rejected.schema)
            )
            existing_df = self._books.read(
                among=validated_df.select("book_key").distinct()
            )
            upserted_count = self._books.upsert(
                updates.select_upserts(existing_df, validated_df)
            )
        self._books.vacuum()
        self._rejected.vacuum()
        log.info(
            "merged %d books and quarantined %d updates", upserted_count, rejected_count
        )

    def books(self) -> DataFrame:
        """Return the current books, each with its last applied update and change type."""
        return self._books.read().drop("exported_at")

    def quarantine(self) -> DataFrame:
        """Return the rejected updates with their raw values and rejection reasons."""
        return self._rejected.read()


class RatingStore:
    """Per-book rating statistics, updated from feed events without rescanning the history.

    The state consists of vote counts per book and rating value, which keep the median exact, and
    a ledger of processed events. A merge writes the ledger and then the vote counts under the same
    version number, and only the second write commits that version. A failure between the two
    writes therefore has no visible effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        votes_schema = build_schema(isbn=TEXT, book_rating=INT, votes=LONG)
        self._votes = KeyedTable(
            spark, f"{folder}/votes", votes_schema, ["isbn", "book_rating"]
        )
        self._ledger = KeyedTable(
            spark, f"{folder}/events", build_schema(event_id=LONG), ["event_id"]
        )

    def start_from(self, ratings_df: DataFrame) -> None:
        """Initialize the store from the cleaned rating history, unless it already exists."""
        self._votes.start_from(count_votes(ratings_df))

    def merge(self, events_df: DataFrame) -> None:
        """Add a batch of events to the vote counts, skipping those already processed."""
        committed_version = self._votes.version()
        with short_lived_tables(events_df.sparkSession):
            ratings_df = materialize(
                updates.deduplicate_feed_ratings(events_df), "feed-ratings"
            )
            new_df = ratings_df.join(
                self._ledger.read(committed_version, among=ratings_df),
                "event_id",
                "anti",
            )
            new_df = materialize(new_df, "fresh-ratings")
            inserted_count = self._ledger.upsert(new_df, committed_version + 1)
            self._votes.add(count_votes(new_df), committed_version + 1)
        self._ledger.vacuum()
        self._votes.vacuum()
        log.info("merged %d new ratings", inserted_count)

    def statistics(self) -> DataFrame:
        """Return community rating statistics over the history and all merged events."""
        return summarize_votes(self._votes.read())


def split_by_arrival_time(events_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of feed events into ``num_batches`` equal-length arrival time windows."""
    arrival_micros = unix_micros("received_at")
    min_micros, max_micros = events_df.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_micros is None:
        return []
    interval = (max_micros - min_micros) // num_batches + 1
    bounds = [
        timestamp_micros(lit(min_micros + index * interval))
        for index in range(num_batches + 1)
    ]
    received_at = col("received_at")
    return [
        events_df.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(bounds)
    ]
