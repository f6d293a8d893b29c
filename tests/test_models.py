"""Tests that validate models against reference solutions and held-out data."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from quietshelf.models.books import predict_community_rating
from quietshelf.models.linear import fit_linear
from quietshelf.models.segments import segment_readers
from quietshelf.plans.datasets import Datasets
from quietshelf.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    query_expected_result,
    make_df,
    collect_tuples,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, samples, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.01")


def least_squares(features, target):
    design_matrix = np.column_stack([np.ones(len(target)), features])
    return design_matrix @ np.linalg.lstsq(design_matrix, target, rcond=None)[0]


def known_ratings(data_dir):
    rows = query_expected_result(data_dir, "clean_ratings").fetchall()
    return [
        (reader, isbn, rating) for reader, _, rating, isbn in rows if reader is not None
    ]


def split_pairs(ratings):
    ratings_by_reader = defaultdict(lambda: defaultdict(list))
    for reader, isbn, rating in ratings:
        if rating <= 10:
            ratings_by_reader[reader][isbn].append(rating)
    train_pairs, test_pairs = [], []
    for reader, ratings_by_isbn in ratings_by_reader.items():
        for position, isbn in enumerate(sorted(ratings_by_isbn), start=1):
            pair = reader, isbn, sum(ratings_by_isbn[isbn]) / len(ratings_by_isbn[isbn])
            (train_pairs if position % 5 else test_pairs).append(pair)
    return train_pairs, test_pairs


def make_random_ratings(spark):
    """Generate unordered synthetic ratings for 3,000 readers with about 20 books each."""
    pairs_df = spark.range(60_000).select(
        (col("id") % 3000).alias("user_id"),
        pmod(xxhash64("id"), lit(3000)).cast("string").alias("isbn"),
    )
    rating = pmod(xxhash64("user_id", "isbn"), lit(10)) + 1.0
    return materialize(pairs_df.distinct().withColumn("actual_rating", rating), "pairs")


@pytest.mark.parametrize(
    "rows",
    [
        [(4.1, 1.3, 2.0)],
        [(4.1, 1.3, float(n)) for n in range(7)],
        [(4.1, n / 7, float(n * n)) for n in range(7)],
        [(n / 3, 1 - n / 7, float(n * n)) for n in range(7)],
    ],
    ids=["one row", "all constant", "one constant", "dependent"],
)
def test_linear_fit_matches_least_squares_for_degenerate_features(spark, rows):
    df = make_df(spark, "a double, b double, y double", rows)
    fitted = df.select(fit_linear(df.repartition(3), ["a", "b"], "y")).collect()
    values = np.array(rows)
    assert [row[0] for row in fitted] == pytest.approx(
        least_squares(values[:, :2], values[:, 2])
    )


def test_community_predictions_beat_linear_baseline_without_label_leakage(
    spark, samples
):
    data = Datasets(spark, str(samples / "sf0.1"))
    predictions_df = predict_community_rating(data.books, data.community)
    books_pdf = predictions_df.join(data.books, "book_key").toPandas()
    train, test = (
        books_pdf[books_pdf.data_split == split] for split in ("train", "test")
    )
    baseline = np.polyval(
        np.polyfit(train.goodreads_rating, train.bc_rating, 1), test.goodreads_rating
    )
    assert books_pdf.predicted_rating.between(0.5, 5).all()
    assert math.dist(test.predicted_rating, test.bc_rating) < 0.95 * math.dist(
        baseline, test.bc_rating
    )

    corrupted_label = when(col("isbn").rlike("[01]$"), 0.5).otherwise(
        col("bc_rating_normalized")
    )
    refit_df = predict_community_rating(
        data.books, data.community.withColumn("bc_rating_normalized", corrupted_label)
    )
    assert_same_rows(
        collect_tuples(refit_df.drop("bc_rating")),
        collect_tuples(predictions_df.drop("bc_rating")),
    )


def test_all_edge_case_books_get_predictions_unless_training_data_is_empty(
    spark, awkward_dir
):
    data = Datasets(spark, awkward_dir)
    predictions_pdf = predict_community_rating(data.books, data.community).toPandas()
    assert len(predictions_pdf) == data.books.count()
    assert predictions_pdf.predicted_rating.between(0.5, 5).all()

    untrained_df = predict_community_rating(data.books, data.community.limit(0)).drop(
        "book_key"
    )
    assert set(collect_tuples(untrained_df)) == {("unrated", None, None)}


def test_identical_readers_share_one_segment(spark):
    ratings_df = make_df(
        spark, "reader_ratings", [(reader, None, 7) for reader in range(9)] * 5
    )
    assert [row.segment for row in segment_readers(ratings_df).collect()] == [0] * 9
