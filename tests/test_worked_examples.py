"""Tests for aggregations and reports against hand-calculated results."""

import pytest

from quietshelf.plans import core, patterns, reports, stages
from tests.support import assert_same_rows, collect_tuples, write_tables

# Title -> (catalog rating, catalog review count, publisher, community ratings).
BOOKS = {
    "even": ("4.0", "99", "Plain Press", [8] * 5 + [10] * 5 + [0]),
    "ahead": ("3.9", "999", "Plain Press", [9] * 8 + [8] * 2),
    "nineteen": ("4.0", "499", "Plain Press", [8] * 19),
    "twenty": ("4.0", "499", "Plain Press", [8] * 20),
    "british": ("3.0", "9", "Faber", [10] * 9 + [0] * 3),
    "foreign": ("3.0", "9", "Plain Press", []),
    "two forms": ("3.0", "9", "Plain Press", [6] * 10),
}
ISBN = {title: f"{number:09d}1" for number, title in enumerate(BOOKS, start=1)}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    catalog = [
        {
            "source_order": order,
            "title": title,
            "isbn": ISBN[title],
            "publisher": publisher,
        }
        | {"average_rating": rating, "ratings_count": review_count}
        for order, (title, (rating, review_count, publisher, _)) in enumerate(
            BOOKS.items()
        )
    ]
    catalog[-1]["isbn13"] = "9780000000071"
    ratings = [
        (None, ISBN[title], rating)
        for title, (*_, book_ratings) in BOOKS.items()
        for rating in book_ratings
    ]
    input_dir = tmp_path_factory.mktemp("shop")
    return write_tables(input_dir, catalog_books=catalog, reader_ratings=ratings)


def test_community_ratings_require_ten_explicit_ratings(spark, shop):
    metrics = ["count", "avg", "median", "stddev", "normalized"]
    actual_df = core.community_ratings(spark, shop).select(
        "isbn", *(f"bc_rating_{metric}" for metric in metrics)
    )
    expected = [
        (ISBN["even"], 10, 9.0, 9.0, 1.054093, 4.5),
        (ISBN["ahead"], 10, 8.8, 9.0, 0.421637, 4.4),
        (ISBN["nineteen"], 19, 8.0, 8.0, 0.0, 4.0),
        (ISBN["twenty"], 20, 8.0, 8.0, 0.0, 4.0),
        (ISBN["two forms"], 10, 6.0, 6.0, 0.0, 3.0),
    ]
    assert_same_rows(collect_tuples(actual_df), expected, 1e-6)


def test_master_includes_uk_books_and_books_rated_under_preferred_isbn(spark, shop):
    columns = "title", "rating_gap", "book_category", "engagement_score"
    expected = [
        ("even", 0.5, "Hidden Gem", 8.0),
        ("ahead", 0.5, "Popular Favorite", 11.7),
        ("nineteen", 0.0, "Hidden Gem", 10.795880),
        ("twenty", 0.0, "Hidden Gem", 10.795880),
        ("british", None, "Average", 3.0),
    ]
    assert_same_rows(
        collect_tuples(core.master_dataset(spark, shop).select(*columns)),
        expected,
        1e-6,
    )


def test_rating_gap_must_exceed_half_point_in_double_precision(spark, shop):
    actual_df = reports.rating_gap_favorites(spark, shop)
    assert collect_tuples(actual_df.select("title", "favored_by")) == [
        ("ahead", "community")
    ]


def test_hidden_gems_require_twenty_ratings(spark, shop):
    assert collect_tuples(reports.hidden_gems(spark, shop).select("title")) == [
        ("twenty",)
    ]


def test_dashboard_export_uses_defaults_for_missing_community_rating(spark, shop):
    book = stages.dashboard_export(spark, shop).filter("title = 'british'").first()
    assert book.community_rating == book.community_rating_count == 0
    assert book.rating_gap == book.rating_difference_abs == 0
    assert book.rating_std_dev is None and book.has_community_rating is False


def test_age_groups_exclude_unmatched_readers_and_weight_books_equally(spark, tmp_path):
    isbn_a, isbn_b = ISBN["even"], ISBN["ahead"]
    ratings = [(1, isbn_a, 10), (2, isbn_a, 7), (3, isbn_a, 1)] * 5 + [
        (1, isbn_b, 6)
    ] * 15
    readers = [(1, None, "30"), (2, None, None)]
    input_dir = write_tables(tmp_path, readers=readers, reader_ratings=ratings)
    assert_same_rows(
        collect_tuples(core.demographic_ratings(spark, input_dir)),
        [
            (isbn_a, "26-35", 10.0, 5),
            (isbn_b, "26-35", 6.0, 15),
            (isbn_a, "Unknown", 7.0, 5),
        ],
    )
    preferences = collect_tuples(reports.age_group_preferences(spark, input_dir))
    assert preferences == [("26-35", 2, 8.0, 20), ("Unknown", 1, 7.0, 5)]


def test_correlation_is_numerically_stable_for_extreme_ratings(spark, tmp_path):
    readers = [
        (1, "peru", "20"),
        (2, "peru", "40"),
        (3, "chad", "20"),
        (4, "chad", "40"),
    ]
    user_ratings = [(1, 2**31 - 2), (2, 2**31 - 1), (3, 1), (3, 3), (4, 3), (4, 5)]
    ratings = [(user_id, ISBN["even"], rating) for user_id, rating in user_ratings]
    input_dir = write_tables(tmp_path, readers=readers, reader_ratings=ratings)
    actual_df = patterns.demographic_correlation(spark, input_dir).select(
        "country", "age_rating_corr"
    )
    assert_same_rows(collect_tuples(actual_df), [("PERU", 1.0), ("CHAD", 0.5**0.5)])
