"""Streaming jobs that ingest and aggregate ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from quietshelf import schemas
from quietshelf.analysis.ratings import (
    book_totals,
    count_reader_traits,
    summarize_age_groups,
)
from quietshelf.cleaning.community import with_clean_isbn
from quietshelf.functions.times import MICROS_PER_DAY, utc_date
from quietshelf.operators.joins import salted_lookup
from quietshelf.operators.shaping import drop_null_keys
from quietshelf.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME, build_schema
from quietshelf.storage import filesystem
from quietshelf.storage.scratch import materialize
from quietshelf.streaming.feed import FeedJob, UpsertJob, rating_events


class RatingLanding(FeedJob):
    """Append each clean rating to a table exactly once, and quarantine invalid events.

    Both outputs are partitions of one file sink, so they are committed atomically.
    """

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        rating = col("book_rating")
        reason = (
            when(isnull("isbn_clean"), "bad_isbn")
            .when(rating.isNull(), "no_rating")
            .when(rating < 0, "negative_rating")
        )
        outcome = when(isnotnull("reason"), "quarantined").when(rating > 0, "clean")
        classified = (
            with_clean_isbn(events)
            .withColumn("reason", reason)
            .withColumn("outcome", outcome)
        )
        writer = drop_null_keys(classified, "outcome").writeStream.partitionBy(
            "outcome"
        )
        return writer.format("parquet").option("path", f"{self.folder}/events")

    def _landed(self, outcome: str) -> DataFrame:
        schema = build_schema(
            schemas.SOURCES["rating_feed"], isbn_clean=TEXT, reason=TEXT, outcome=TEXT
        )
        events = self.spark.read.schema(schema).parquet(
            filesystem.escape_glob(f"{self.folder}/events")
        )
        return events.filter(col("outcome") == outcome)

    def result(self) -> DataFrame:
        return self._landed("clean").select(
            "event_id",
            "user_id",
            "isbn_clean",
            "book_rating",
            "rated_at",
            "received_at",
        )

    def quarantine(self) -> DataFrame:
        """Return the raw quarantined events with their rejection reason."""
        return self._landed("quarantined").drop("isbn_clean", "outcome")


class DailyActivity(UpsertJob):
    """Aggregate ratings by UTC event date, and count those that arrived over a day late."""

    schema = build_schema(
        rating_day=DATE,
        event_count=LONG,
        explicit_count=LONG,
        implicit_count=LONG,
        avg_rating=DOUBLE,
        late_count=LONG,
    )
    keys = ("rating_day",)

    def _relevant(self, feed: DataFrame) -> DataFrame:
        return drop_null_keys(feed, "rated_at").drop("user_id", "isbn")

    def _changes(self, events: DataFrame) -> DataFrame:
        rating = col("book_rating")
        delay_micros = unix_micros("received_at") - unix_micros("rated_at")
        return events.groupBy(utc_date(col("rated_at")).alias("rating_day")).agg(
            count("*").alias("event_count"),
            count_if(rating > 0).alias("explicit_count"),
            count_if(rating == 0).alias("implicit_count"),
            avg(when(rating > 0, rating)).alias("avg_rating"),
            count_if(delay_micros > MICROS_PER_DAY).alias("late_count"),
        )


class LatestRatings(UpsertJob):
    """Maintain the latest rating per reader and book by event time, regardless of arrival order."""

    schema = build_schema(
        user_id=LONG,
        isbn=TEXT,
        event_id=LONG,
        book_rating=INT,
        rated_at=TIME,
        event_count=LONG,
    )
    keys = ("user_id", "isbn")

    def _relevant(self, feed: DataFrame) -> DataFrame:
        return rating_events(feed, "user_id", "rated_at")

    def _changes(self, events: DataFrame) -> DataFrame:
        latest = F.max(struct("rated_at", "event_id", "book_rating"))
        return (
            events.groupBy("user_id", col("isbn_clean").alias("isbn"))
            .agg(latest.alias("latest"), count("*").alias("event_count"))
            .select("user_id", "isbn", "latest.*", "event_count")
        )


class DemographicRatings(UpsertJob):
    """Aggregate streamed ratings by book and age group, using a static table of cleaned readers."""

    schema = build_schema(isbn=TEXT, age_group=TEXT, rating_count=LONG, rating_sum=LONG)
    keys = ("isbn", "age_group")

    def __init__(self, users: DataFrame, folder: str | None = None):
        super().__init__(users.sparkSession, folder)
        self._age_groups = materialize(
            count_reader_traits(users, "age_group"), "age-groups"
        )

    def _relevant(self, feed: DataFrame) -> DataFrame:
        return rating_events(feed, "user_id")

    def _store(self, changes: DataFrame, version: int) -> None:
        enriched = salted_lookup(self._joinable(changes), self._age_groups, "user_id")
        self.table.add(book_totals(enriched, "age_group"), version)

    def result(self) -> DataFrame:
        return summarize_age_groups(self.table.read())
