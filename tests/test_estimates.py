"""Tests that sketches and samples stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, rand, when

from quietshelf.analysis.dashboard import sample_scatter_points
from quietshelf.analysis.estimates import (
    find_most_rated_books,
    estimate_publisher_reach,
)
from quietshelf.plans import quality
from quietshelf.plans.datasets import Datasets
from quietshelf.quality.numeric import QUARTILES, describe_numeric, estimate_quartiles
from tests.support import (
    assert_same_rows,
    query_expected_result,
    make_df,
    collect_tuples,
)


@pytest.fixture(params=["sample", "awkward"])
def data(request, spark, samples, awkward_dir):
    return Datasets(
        spark, awkward_dir if request.param == "awkward" else str(samples / "sf0.1")
    )


@pytest.fixture
def skewed_values(cluster_like):
    values = np.r_[np.random.default_rng(1).lognormal(size=40_000), np.ones(20_000)]
    df = make_df(
        cluster_like, "x double, junk string", [(x, "4d") for x in [*values, None]]
    )
    return values, {"table": df}, {"table": ("x", "junk")}


def test_exact_quartiles_match_numpy_across_partitions(skewed_values):
    values, *profile_args = skewed_values
    statistics = (
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert_same_rows(
        collect_tuples(describe_numeric(*profile_args)),
        [("table", "x", len(values), *statistics), ("table", "junk", 0, *[None] * 7)],
    )


def test_estimated_quartile_rank_error_is_within_one_percent(skewed_values):
    values, *profile_args = skewed_values
    estimates = estimate_quartiles(*profile_args).where("column_name = 'x'").first()
    for name, probability in QUARTILES.items():
        assert (values < estimates[name]).mean() <= probability + 0.01
        assert (values > estimates[name]).mean() <= 1.01 - probability


def test_approx_profile_has_exact_count_min_and_max(spark, awkward_dir):
    exact_cols = ("source_name", "column_name", "value_count", "min_value", "max_value")
    assert_same_rows(
        collect_tuples(
            quality.approx_numeric_profile(spark, awkward_dir).select(*exact_cols)
        ),
        query_expected_result(awkward_dir, "numeric_profile")
        .select(*exact_cols)
        .fetchall(),
    )


def test_publisher_reach_is_within_five_percent(data):
    ratings_df = data.raw("reader_ratings")
    valid_pdf = ratings_df.dropna().where("book_rating >= 0").toPandas()
    valid_pdf["isbn"] = valid_pdf.isbn.str.upper().str.replace(
        "[^A-Z0-9]", "", regex=True
    )
    readers = (
        valid_pdf.merge(data.books.toPandas(), on="isbn").groupby("publisher").user_id
    )

    reach_pdf = (
        estimate_publisher_reach(data.books, ratings_df)
        .toPandas()
        .set_index("publisher")
        .sort_index()
    )
    assert reach_pdf.entry_count.to_dict() == readers.size().to_dict()
    abs_error = (reach_pdf.reader_estimate - readers.nunique()).abs()
    assert (abs_error <= np.maximum(2, 0.05 * readers.nunique())).all()


def test_most_rated_books_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    # Half the rows follow a long-tailed popularity distribution; the rest have unique ISBNs.
    book_id = when(col("id") % 2 == 0, floor(F.pow(20_000, rand(1)))).otherwise(
        -col("id")
    )
    ids_df = spark.range(1_000_000, numPartitions=4)
    ratings_df = ids_df.select(book_id.cast("string").alias("isbn_clean"))
    counts = dict(
        collect_tuples(ratings_df.groupBy("isbn_clean").count().where("count >= 50"))
    )

    actual = collect_tuples(find_most_rated_books(ratings_df))
    assert {isbn for isbn, count in counts.items() if count >= 100} <= {
        row[0] for row in actual
    }
    for isbn, estimate, total in actual:
        assert abs(estimate - counts[isbn]) <= 50 and total == 1_000_000


def test_most_rated_book_counts_are_exact_within_sketch_capacity(spark, awkward_dir):
    counts = (
        query_expected_result(awkward_dir, "clean_ratings")
        .df()
        .isbn_clean.value_counts()
        .to_dict()
    )
    assert_same_rows(
        collect_tuples(find_most_rated_books(Datasets(spark, awkward_dir).ratings)),
        [(isbn, count, sum(counts.values())) for isbn, count in counts.items()],
    )


def test_scatter_sample_is_representative_weighted_and_deterministic(data):
    extract_df = data.extract
    sample_pdf = sample_scatter_points(extract_df).toPandas()
    rated_pdf = extract_df.where("has_community_rating").toPandas()
    for category, books in rated_pdf.groupby("book_category"):
        sampled = sample_pdf[sample_pdf.book_category == category]
        assert sampled.book_key.nunique() == len(sampled) == min(200, len(books))
        assert sampled.sample_weight.sum() == pytest.approx(len(books))
        for column in ("goodreads_rating", "community_rating"):
            assert (
                abs(sampled[column].mean() - books[column].mean())
                <= 0.35 * books[column].std()
            )
    resampled_pdf = sample_scatter_points(extract_df.repartition(5)).toPandas()
    assert set(resampled_pdf.book_key) == set(sample_pdf.book_key)
