"""Apply incremental catalog updates and new ratings to existing data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, struct, when

from quietshelf import schemas
from quietshelf.cleaning.catalog import validate_records
from quietshelf.cleaning.community import clean_ratings
from quietshelf.operators.ranking import dedup_first
from quietshelf.operators.shaping import conform_columns, stack

NO_EXPORT_TIME = "no_export_time"

# Book schema plus change-tracking columns for the last applied update.
# update_id and exported_at are null for rows from the initial load.
TRACKED_BOOKS = schemas.build_schema(
    schemas.BOOKS,
    update_id=schemas.LONG,
    change_type=schemas.TEXT,
    exported_at=schemas.TIME,
)


def with_tracking_columns(books: DataFrame) -> DataFrame:
    """Add change-tracking columns to cleaned books, marking every row as unchanged."""
    return conform_columns(books.withColumn("change_type", lit("kept")), TRACKED_BOOKS)


def validate_updates(updates: DataFrame) -> DataFrame:
    """Clean updates as catalog records, setting ``reason`` if invalid or missing an export time."""
    missing_time = when(isnull("exported_at"), NO_EXPORT_TIME)
    return validate_records(updates).withColumn(
        "reason", coalesce("reason", missing_time)
    )


def _filter_valid_updates(validated_updates: DataFrame) -> DataFrame:
    return conform_columns(validated_updates.filter(isnull("reason")), TRACKED_BOOKS)


def _get_latest_records(df: DataFrame) -> DataFrame:
    return dedup_first(df, ["book_key"], [desc("exported_at"), desc("update_id")])


def select_upserts(target: DataFrame, validated_updates: DataFrame) -> DataFrame:
    """Return the latest valid update per book, if the book is new or the target row is older.

    Stale and duplicate updates therefore have no effect, regardless of how they are batched.
    """
    version = struct("exported_at", "update_id")
    target_versions = target.select(
        "book_key",
        version.alias("stored_stamp"),
        (col("change_type") != "inserted").alias("is_original"),
    )
    return (
        _get_latest_records(_filter_valid_updates(validated_updates))
        .join(target_versions, "book_key", "left")
        .filter(isnull("stored_stamp") | (version > col("stored_stamp")))
        .withColumn(
            "change_type", when(col("is_original"), "updated").otherwise("inserted")
        )
        .select(TRACKED_BOOKS.names)
    )


def apply_book_updates(books: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the cleaned books with all valid updates applied, without writing to storage."""
    candidates = stack(
        [with_tracking_columns(books), _filter_valid_updates(validate_updates(updates))]
    )
    return _get_latest_records(candidates).select(schemas.BOOKS.names)


def deduplicate_feed_ratings(events: DataFrame) -> DataFrame:
    """Return cleaned ratings from the feed, deduplicating redelivered events."""
    return (
        clean_ratings(events).select("event_id", "isbn_clean", "book_rating").distinct()
    )
