"""Regression models that predict a book's visibility and community rating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    log,
    log10,
    substring,
    when,
)

from quietshelf import rules
from quietshelf.analysis.master import join_community
from quietshelf.analysis.reports import rated_books
from quietshelf.functions.books import publication_year
from quietshelf.functions.numbers import clamp
from quietshelf.functions.scores import visibility
from quietshelf.models.linear import fit_linear
from quietshelf.rules import GEM_RULE
from quietshelf.storage.scratch import materialize

# L2 regularisation prevents extreme coefficients on rare features when there are few rated books.
_RIDGE_PENALTY = 5.0

# A typical catalog rating, used to centre the rating feature and its quadratic term.
_TYPICAL_RATING = 4.0

# Publication years are clamped to this range, as more extreme values add no information.
_YEAR_RANGE = (1900, 2050)


def expected_visibility(
    master: DataFrame, min_rating: float = GEM_RULE.min_rating
) -> DataFrame:
    """Predict the visibility of highly rated books from their community rating and vote count.

    A ``shortfall`` of 10 means that the book has a tenth of the expected number of catalog ratings.
    """
    labeled_books = rated_books(master).filter(col("goodreads_review_count") >= 0)
    books = labeled_books.select(
        "book_key",
        "title",
        "bc_rating",
        visibility(col("goodreads_review_count")).alias("visibility"),
        log10("bc_rating_count").alias("log_votes"),
    )
    books = materialize(books, "rated-books")
    prediction = fit_linear(books, ["bc_rating", "log_votes"], "visibility")
    return (
        books.filter(col("bc_rating") >= min_rating)
        .withColumn("expected_visibility", lit(prediction).cast("double"))
        .withColumn(
            "shortfall", F.pow(10.0, col("expected_visibility") - col("visibility"))
        )
        .drop("log_votes")
    )


def _catalog_features() -> dict[str, Column]:
    """Build numeric book features, imputing nulls with 0 and adding missing-value indicators."""
    # The catalog uses 0 for unrated books, so treat it as missing rather than as a low rating.
    rating = when(
        col("goodreads_rating") > 0, col("goodreads_rating") - _TYPICAL_RATING
    )
    year = publication_year(col("publication_date"))
    nullable_features = {
        "rating": rating,
        "visibility": visibility(col("goodreads_review_count")),
        "length": log("page_count") - log(lit(300)),
        "year": when(year.isNotNull(), clamp(year, *_YEAR_RANGE) - 2000),
    }
    features = {"rating_curve": coalesce(rating * rating, lit(0.0))}
    for name, value in nullable_features.items():
        features[name] = coalesce(value, lit(0.0))
        features[f"no_{name}"] = value.isNull().cast("double")
    return features


def predict_community_rating(books: DataFrame, community: DataFrame) -> DataFrame:
    """Predict a community rating for every book using only its catalog features.

    Rated books whose ISBN ends in 0 or 1 are held out as the ``test`` split for evaluation.
    """
    data_split = (
        when(isnull("bc_rating"), "unrated")
        .when(substring("isbn", -1, 1).isin("0", "1"), "test")
        .otherwise("train")
    )
    features = _catalog_features()
    book_features = join_community(books, community).select(
        "book_key",
        data_split.alias("data_split"),
        "bc_rating",
        *(value.alias(name) for name, value in features.items()),
    )
    book_features = materialize(book_features, "book-features")
    training = book_features.filter(col("data_split") == "train")
    raw_prediction = fit_linear(training, list(features), "bc_rating", _RIDGE_PENALTY)
    low, high = (
        bound / rules.RATING_SCALE_RATIO for bound in rules.READER_RATING_RANGE
    )
    prediction = (
        lit(None) if raw_prediction is None else clamp(raw_prediction, low, high)
    )
    return book_features.withColumn("predicted_rating", prediction.cast("double")).drop(
        *features
    )
