"""Streaming jobs that track books with few reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide, window

from quietshelf.analysis.ratings import book_totals, mean_rating
from quietshelf.functions.scores import is_hidden_gem, rescale_rating
from quietshelf.functions.times import utc_date
from quietshelf.rules import GEM_RULE, GemRule
from quietshelf.schemas import DATE, DOUBLE, FLAG, LONG, TEXT, build_schema
from quietshelf.sources.keyed_table import KeyedTable
from quietshelf.storage.scratch import materialize
from quietshelf.streaming.feed import UpsertJob, rating_events

# A weekly window uses a lower vote threshold than the full history.
TREND_RULE = GemRule(min_votes=5)


def _filter_low_review_books(books: DataFrame, rule: GemRule) -> DataFrame:
    return books.filter(col("goodreads_review_count") < rule.max_reviews)


class HiddenGems(UpsertJob):
    """Maintain the hidden gems from historical and streamed ratings, adding and removing books."""

    schema = build_schema(
        book_key=TEXT,
        title=TEXT,
        goodreads_review_count=LONG,
        bc_rating=DOUBLE,
        bc_rating_count=LONG,
        new_votes=LONG,
        was_gem=FLAG,
    )
    keys = ("book_key",)

    def __init__(
        self,
        books: DataFrame,
        history: DataFrame,
        folder: str | None = None,
        rule: GemRule = GEM_RULE,
    ):
        super().__init__(books.sparkSession, folder)
        self._rule = rule
        baseline = (
            _filter_low_review_books(books, rule)
            .select("book_key", "title", "goodreads_review_count")
            .join(
                book_totals(history).toDF("book_key", "old_votes", "old_sum"),
                "book_key",
                "left",
            )
            .fillna(0, ["old_votes", "old_sum"])
        )
        # Store the baseline with the job's state, so that a restart does not rescan the history.
        baseline_table = KeyedTable(
            self.spark, f"{self.folder}/baseline", baseline.schema, self.keys
        )
        baseline_table.start_from(baseline)
        self._baseline = baseline_table.read()
        initial_totals = self._baseline.withColumns(
            dict.fromkeys(("new_votes", "new_sum"), lit(0).cast("long"))
        )
        self.table.start_from(
            self._standing(initial_totals).filter(is_hidden_gem(rule))
        )

    def _standing(self, books: DataFrame) -> DataFrame:
        """Compute ``was_gem`` from historical votes, then the current rating from all votes."""

        def rating_columns(vote_count: Column, rating_sum: Column) -> dict[str, Column]:
            rating = rescale_rating(try_divide(rating_sum, vote_count))
            return {"bc_rating": rating, "bc_rating_count": vote_count}

        old_votes = col("old_votes")
        old_sum = col("old_sum")
        return (
            books.withColumns(rating_columns(old_votes, old_sum))
            .withColumn("was_gem", is_hidden_gem(self._rule))
            .withColumns(
                rating_columns(old_votes + col("new_votes"), old_sum + col("new_sum"))
            )
        )

    def _relevant(self, feed: DataFrame) -> DataFrame:
        return rating_events(feed)

    def _changes(self, events: DataFrame) -> DataFrame:
        return book_totals(events).toDF("book_key", "new_votes", "new_sum")

    def _store(self, changes: DataFrame, version: int) -> None:
        updated_books = self._standing(
            self._joinable(changes).join(self._baseline, "book_key")
        )
        # Vote counts only increase, so a book below the threshold has never been in the table.
        candidates = updated_books.filter(
            col("bc_rating_count") >= self._rule.min_votes
        )
        self.table.upsert(candidates, version, keep=is_hidden_gem(self._rule))


class TrendingBooks(UpsertJob):
    """Track books with few reviews but enough high ratings in a window of ``days`` UTC days."""

    schema = build_schema(
        period_start=DATE, book_key=TEXT, vote_count=LONG, period_rating=DOUBLE
    )
    keys = ("period_start", "book_key")

    def __init__(
        self,
        books: DataFrame,
        folder: str | None = None,
        rule: GemRule = TREND_RULE,
        days: int = 7,
    ):
        super().__init__(books.sparkSession, folder)
        self._rule = rule
        self._days = days
        self._watched = materialize(
            _filter_low_review_books(books, rule).select("book_key"), "watched-books"
        )

    def _relevant(self, feed: DataFrame) -> DataFrame:
        return rating_events(feed, "rated_at")

    def _changes(self, events: DataFrame) -> DataFrame:
        sliding_window = window("rated_at", f"{self._days} days", "1 day")
        return book_totals(events, sliding_window).select(
            utc_date(col("window.start")).alias("period_start"),
            col("isbn").alias("book_key"),
            col("rating_count").alias("vote_count"),
            rescale_rating(mean_rating()).alias("period_rating"),
        )

    def _store(self, changes: DataFrame, version: int) -> None:
        candidates = self._joinable(
            changes.filter(col("vote_count") >= self._rule.min_votes)
        )
        meets_min_rating = col("period_rating") >= self._rule.min_rating
        self.table.upsert(
            candidates.join(self._watched, "book_key", "semi"),
            version,
            keep=meets_min_rating,
        )
