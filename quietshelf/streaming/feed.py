"""Read the rating feed as a stream and run jobs on it with exactly-once semantics."""

from abc import ABC, abstractmethod

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quietshelf import schemas
from quietshelf.cleaning.community import clean_ratings
from quietshelf.errors import MissingDataError
from quietshelf.operators.shaping import drop_null_keys
from quietshelf.session import streaming_defaults
from quietshelf.sources.keyed_table import KeyedTable
from quietshelf.sources.tables import table_path
from quietshelf.storage import filesystem
from quietshelf.storage.scratch import materialize, new_folder, short_lived_tables


def read_feed(
    spark: SparkSession, data_dir: str, batch_bytes: int = 16 << 30
) -> DataFrame:
    """Read ``rating_feed`` as a file stream, with about ``batch_bytes`` per micro-batch."""
    path = table_path(data_dir, "rating_feed")
    if not filesystem.exists(spark, path):
        raise MissingDataError(f"source 'rating_feed' not found at {path}")
    # A plain path must be a folder, whereas a glob pattern may also match a single file.
    folder, name = filesystem.escape_glob(path).rsplit("/", 1)
    # The default maxFileAge would skip a new file whose modification time is over a week old.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(schemas.SOURCES["rating_feed"]).options(**options)
    return reader.parquet(f"{folder}/{{{name}}}")


def rating_events(feed: DataFrame, *required_columns: str) -> DataFrame:
    """Return cleaned ratings with ``required_columns``, dropping rows where any of them is null."""
    ratings = clean_ratings(drop_null_keys(feed, *required_columns))
    return ratings.select("event_id", "isbn_clean", "book_rating", *required_columns)


def deduplicate_within_partitions(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id`` within each Arrow batch of a partition, without a shuffle.

    Streaming ``dropDuplicates`` does no map-side aggregation, so an event that a stuck producer
    keeps resending would otherwise become a hot key and overload one task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(
                batch.column("event_id").to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return events.mapInArrow(deduplicate_batches, events.schema)


class FeedJob(ABC):
    """Base class for streaming jobs that store their result and checkpoint in one folder.

    A job restarted on the same folder resumes from its checkpoint. There is no watermark, so
    duplicates are dropped however late they arrive and late events are still processed. This costs
    one state entry per event, partitioned evenly by ``event_id``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder(spark, "feed")

    def _relevant(self, feed: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs. Only these enter the deduplication state."""
        return feed

    @abstractmethod
    def _writer(self, events: DataFrame) -> DataStreamWriter:
        """Build the stream writer that applies deduplicated events to the stored result."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, feed: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        events = deduplicate_within_partitions(self._relevant(feed)).dropDuplicates(
            ["event_id"]
        )
        writer = self._writer(events).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with streaming_defaults(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        self.start(feed, availableNow=True).awaitTermination()
        return self.result()


class UpsertJob(FeedJob):
    """A streaming job that writes each micro-batch as a new version of a keyed table.

    Writes are idempotent: a batch that Spark replays after a failure overwrites its own version.
    """

    schema: StructType
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{self.folder}/table", self.schema, self.keys)

    def _changes(self, events: DataFrame) -> DataFrame:
        """Return the stream of rows changed by the events, usually a running aggregate."""
        return events

    def _store(self, changes: DataFrame, version: int) -> None:
        """Write one micro-batch of changes."""
        self.table.upsert(changes, version)

    def _joinable(self, changes: DataFrame) -> DataFrame:
        """Materialize a micro-batch as a table of known size in the job's own session.

        A stateful stream's session disables adaptive query execution, so a join there could
        neither split skewed partitions nor avoid shuffling the large side.
        """
        return materialize(changes, "micro-batch", self.spark)

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        def write_batch(changes: DataFrame, batch_id: int) -> None:
            with short_lived_tables(self.spark):
                # Version 0 is reserved for the table's initial contents.
                self._store(changes, batch_id + 1)
            self.table.vacuum()

        return (
            self._changes(events)
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
        )

    def result(self) -> DataFrame:
        return self.table.read()
