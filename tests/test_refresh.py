"""Tests that merge and streaming results are unaffected by batching, replays and restarts."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, least, lit

from quietshelf.cleaning.community import with_clean_isbn
from quietshelf.jobs.refresh import CatalogStore, RatingStore, split_by_arrival_time
from quietshelf.plans import refresh
from quietshelf.plans.datasets import Datasets
from quietshelf.sources.keyed_table import KeyedTable
from quietshelf.streaming.discovery import HiddenGems, TrendingBooks
from quietshelf.streaming.feed import read_feed, deduplicate_within_partitions
from quietshelf.streaming.ratings import RatingLanding
from tests.awkward import START, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    query_expected_result,
    collect_tuples,
    write_source,
)

STREAMING_QUERIES = [
    query for name, query in vars(refresh).items() if name.startswith("stream_")
]


def outage(*args, **kwargs):
    raise OSError("made-up outage")


def create_input_with_feed_dir(folder: Path, **tables) -> str:
    for name in ("catalog_books", "catalog_updates", "reader_ratings", "readers"):
        write_source(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def write_feed_batch(data_dir: str, name: str, events) -> None:
    write_source(
        Path(data_dir, "rating_feed.parquet", f"{name}.parquet"), "rating_feed", events
    )


def test_catalog_merges_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    data = Datasets(spark, awkward_dir)
    updates_df = data.read("catalog_updates")
    older_df = updates_df.filter("update_id < 45")
    newer_df = updates_df.filter("update_id >= 45")
    store = CatalogStore(spark, str(tmp_path))
    store.start_from(data.books)
    for batch_df in (newer_df, older_df.union(older_df), newer_df):
        store.merge(batch_df)

    assert_same_rows(
        collect_tuples(store.books()),
        query_expected_result(awkward_dir, "catalog_upsert").fetchall(),
    )
    is_invalid = "is_update AND (book_key IS NULL OR NOT has_valid_rating OR exported_at IS NULL)"
    rejected_ids = (
        query_expected_result(awkward_dir, "catalog_records")
        .filter(is_invalid)
        .df()
        .update_id.tolist()
    )
    rejected_df = updates_df.filter(col("update_id").isin(rejected_ids))
    assert_same_rows(
        collect_tuples(store.quarantine().drop("reason")), collect_tuples(rejected_df)
    )


def test_rating_merges_tolerate_replays_and_failures(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data = Datasets(spark, awkward_dir)
    first_df, second_df, third_df = split_by_arrival_time(data.raw("rating_feed"), 3)
    store = RatingStore(spark, str(tmp_path))
    store.start_from(data.ratings)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "add", outage)
        store.merge(second_df)
    expected_before = query_expected_result(awkward_dir, "community_ratings").fetchall()
    assert_same_rows(collect_tuples(store.statistics()), expected_before)

    for batch_df in (third_df, first_df, first_df.union(second_df), third_df):
        RatingStore(spark, str(tmp_path)).merge(batch_df)
    expected_after = query_expected_result(
        awkward_dir, "community_ratings_merge"
    ).fetchall()
    assert_same_rows(collect_tuples(store.statistics()), expected_after)


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=lambda query: query.__name__)
def test_streaming_jobs_resume_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, query
):
    tables = generate_edge_case_tables()
    events = random.Random(2).sample(tables["rating_feed"], len(tables["rating_feed"]))
    data_dir = create_input_with_feed_dir(tmp_path / "in", **tables)
    output_dir = tmp_path / "out"

    write_feed_batch(data_dir, "first", events[:500])
    query(spark, data_dir, str(output_dir))
    # Simulate a crash after the output is written but before the checkpoint is committed.
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    write_feed_batch(data_dir, "second", events[400:])
    os.utime(Path(data_dir, "rating_feed.parquet", "second.parquet"), (0, 0))

    expected = query_expected_result(awkward_dir, query.__name__).fetchall()
    assert_same_rows(collect_tuples(query(spark, data_dir, str(output_dir))), expected)


def test_duplicate_events_are_reduced_before_the_shuffle(spark):
    events_df = spark.range(90_000, numPartitions=3).select(
        least("id", lit(99)).alias("event_id")
    )
    event_ids = [
        row.event_id for row in deduplicate_within_partitions(events_df).collect()
    ]
    assert set(event_ids) == set(range(100)) and len(event_ids) < 120


def test_failed_batch_is_reprocessed_on_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", outage)
        refresh.stream_daily_activity(spark, awkward_dir, str(tmp_path))
    daily_df = refresh.stream_daily_activity(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        collect_tuples(daily_df),
        query_expected_result(awkward_dir, "stream_daily_activity").fetchall(),
    )


def test_books_are_removed_from_gems_and_trending_when_rating_drops(spark, tmp_path):
    isbn = "0000000011"
    book = {
        "source_order": 1,
        "isbn": isbn,
        "average_rating": "4",
        "ratings_count": "3",
    }
    data_dir = create_input_with_feed_dir(tmp_path, catalog_books=[book])
    data = Datasets(spark, data_dir)
    gems_job = HiddenGems(data.books, data.ratings)
    trends_job = TrendingBooks(data.books)

    def ingest_and_count(first_id, rating):
        events = [(first_id + n, n, isbn, rating, START, START) for n in range(20)]
        write_feed_batch(data_dir, str(rating), events)
        return [
            job.catch_up(read_feed(spark, data_dir)).count()
            for job in (gems_job, trends_job)
        ]

    assert ingest_and_count(0, rating=9) == [1, 7]
    assert ingest_and_count(100, rating=2) == [0, 0]


def test_invalid_events_are_quarantined_once(spark, awkward_dir):
    landing = RatingLanding(spark)
    landing.catch_up(read_feed(spark, awkward_dir))
    events_df = with_clean_isbn(
        Datasets(spark, awkward_dir).raw("rating_feed")
    ).distinct()
    invalid_df = events_df.filter(
        "isbn_clean IS NULL OR book_rating IS NULL OR book_rating < 0"
    )
    quarantine_df = landing.quarantine()
    assert_same_rows(
        collect_tuples(quarantine_df.drop("reason")),
        collect_tuples(invalid_df.drop("isbn_clean")),
    )
    reasons = {row.reason for row in quarantine_df.collect()}
    assert reasons == {"bad_isbn", "no_rating", "negative_rating"}
