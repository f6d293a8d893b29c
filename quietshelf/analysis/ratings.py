"""Aggregations over the rating log, the largest table.

All use partial aggregation before the shuffle to limit skew: a book or reader with a third of all
ratings shuffles one row per task instead of a third of the table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, stddev_samp, try_divide, when

from quietshelf import rules, schemas
from quietshelf.cleaning.community import (
    clean_ratings,
    filter_explicit_ratings,
    filter_logged_books,
)
from quietshelf.functions.control import evaluate_once
from quietshelf.functions.isbn import edition_key
from quietshelf.functions.scores import rescale_rating
from quietshelf.operators.joins import salted_lookup
from quietshelf.operators.shaping import min_support, drop_null_keys


def _isbn_key() -> Column:
    return col("isbn_clean").alias("isbn")


def _filter_and_normalize(statistics: DataFrame, min_count: int) -> DataFrame:
    filtered = min_support(statistics, "bc_rating_count", min_count)
    return filtered.withColumn(
        "bc_rating_normalized", rescale_rating(col("bc_rating_avg"))
    )


def mean_rating() -> Column:
    """Compute the mean rating (10-point scale) from ``rating_sum`` and ``rating_count``."""
    return col("rating_sum") / col("rating_count")


def add_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Re-aggregate ``rating_count`` and ``rating_sum`` by the given keys."""
    return totals.groupBy(*keys).agg(
        F.sum("rating_count").alias("rating_count"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def book_totals(ratings: DataFrame, *traits: Column | str) -> DataFrame:
    """Compute ``rating_count`` and ``rating_sum`` grouped by ISBN and any ``traits`` columns.

    If present, the ``copies`` column added by ``with_reader_trait`` is used as the row weight.
    """
    weight = col("copies") if "copies" in ratings.columns else lit(1)
    return ratings.groupBy(_isbn_key(), *traits).agg(
        F.sum(weight).alias("rating_count"),
        F.sum(weight * col("book_rating")).alias("rating_sum"),
    )


def compute_rating_moments(
    ratings: DataFrame, min_count: int = rules.MIN_BOOK_VOTES
) -> DataFrame:
    """Compute ``community_ratings`` without the median, which saves a shuffle."""
    statistics = ratings.groupBy(_isbn_key()).agg(
        avg("book_rating").alias("bc_rating_avg"),
        F.count("*").alias("bc_rating_count"),
        stddev_samp("book_rating").alias("bc_rating_stddev"),
    )
    return _filter_and_normalize(statistics, min_count)


def compute_edition_moments(
    ratings: DataFrame, min_count: int = rules.MIN_BOOK_VOTES
) -> DataFrame:
    """Run ``compute_rating_moments`` per edition, combining its ISBN-10 and ISBN-13 ratings.

    The output ``isbn`` column holds the edition key.
    """
    edition = evaluate_once(edition_key(col("isbn_clean")))
    return compute_rating_moments(ratings.withColumn("isbn_clean", edition), min_count)


def count_votes(ratings: DataFrame) -> DataFrame:
    """Build a rating histogram per ISBN: compact, mergeable and sufficient for every statistic."""
    return ratings.groupBy(_isbn_key(), "book_rating").agg(F.count("*").alias("votes"))


def summarize_votes(
    histogram: DataFrame, min_count: int = rules.MIN_BOOK_VOTES
) -> DataFrame:
    """Compute the mean, count, standard deviation and exact median per ISBN.

    ``histogram`` is the output of ``count_votes``, or a union of several such outputs.
    """
    rating = col("book_rating")
    votes = col("votes")
    count = col("bc_rating_count")
    mean = col("bc_rating_avg")
    cumulative_votes = col("seen")
    # Window partitions stay small: a book has one row per rating value, regardless of vote count.
    window = Window.partitionBy("isbn").orderBy(rating)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_totals = histogram.withColumns(
        {
            "seen": F.sum(votes).over(running_window),
            "bc_rating_count": F.sum(votes).over(full_window),
            "bc_rating_avg": F.sum(votes * rating).over(full_window)
            / F.sum(votes).over(full_window),
        }
    )
    variance = try_divide(F.sum(votes * F.pow(rating - mean, 2)), count - 1)
    median_low = F.min(when(2 * cumulative_votes >= count, rating.cast("double")))
    median_high = F.min(when(2 * cumulative_votes > count, rating.cast("double")))
    statistics = with_totals.groupBy("isbn", mean, count).agg(
        sqrt(variance).alias("bc_rating_stddev"),
        ((median_low + median_high) / 2).alias("bc_rating_median"),
    )
    return _filter_and_normalize(statistics, min_count).select(
        schemas.COMMUNITY_RATINGS.names
    )


def community_ratings(
    ratings: DataFrame, min_count: int = rules.MIN_BOOK_VOTES
) -> DataFrame:
    """Compute rating statistics for each ISBN with at least ``min_count`` clean ratings.

    Only ``bc_rating_normalized`` is on a 5-point scale.
    """
    return summarize_votes(count_votes(ratings), min_count)


def count_reader_traits(users: DataFrame, trait: str) -> DataFrame:
    """Count records (``copies``) per reader and value of the low-cardinality ``trait`` column."""
    readers = drop_null_keys(users, "user_id")
    return readers.groupBy("user_id", trait).agg(F.count("*").alias("copies"))


def with_reader_trait(
    raw_ratings: DataFrame, users: DataFrame, trait: str
) -> DataFrame:
    """Return clean ratings from known readers, enriched with the reader's ``trait`` column.

    Duplicate reader records are collapsed into a ``copies`` weight to avoid join fan-out.
    """
    # Clean ISBNs after the join so that hot-key detection does not have to read them.
    joined = salted_lookup(
        filter_explicit_ratings(raw_ratings),
        count_reader_traits(users, trait),
        "user_id",
    )
    return clean_ratings(joined)


def summarize_age_groups(
    totals: DataFrame, min_count: int = rules.MIN_GROUP_VOTES
) -> DataFrame:
    """Return the mean and count for each (ISBN, age group) total that meets ``min_count``."""
    filtered = min_support(totals, "rating_count", min_count)
    return filtered.withColumn("rating_avg", mean_rating()).select(
        schemas.DEMOGRAPHIC_RATINGS.names
    )


def demographic_ratings(
    enriched: DataFrame, min_count: int = rules.MIN_GROUP_VOTES
) -> DataFrame:
    """Compute the mean and count per ISBN and age group, excluding unknown readers (null group)."""
    totals = book_totals(drop_null_keys(enriched, "age_group"), "age_group")
    return summarize_age_groups(totals, min_count)


def summarize_reader_activity(raw_ratings: DataFrame) -> DataFrame:
    """Compute each reader's log entry count, explicit rating count and mean explicit rating."""
    explicit_rating = when(col("book_rating") > 0, col("book_rating"))
    return (
        filter_logged_books(raw_ratings)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("entry_count"),
            F.count(explicit_rating).alias("rating_count"),
            avg(explicit_rating).alias("avg_rating"),
        )
    )
