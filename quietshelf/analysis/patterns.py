"""Aggregate book metrics by publication year, author and genre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, try_sum

from quietshelf.analysis.master import join_community, score_books
from quietshelf.analysis.ratings import book_totals
from quietshelf.cleaning.community import with_clean_isbn
from quietshelf.functions.books import author_names, normalize_genre, publication_year
from quietshelf.functions.control import evaluate_once
from quietshelf.functions.scores import is_hidden_gem, rescale_rating
from quietshelf.operators.joins import lookup
from quietshelf.operators.shaping import drop_null_keys
from quietshelf.rules import GEM_RULE, GemRule


def _metric_aggregates(*names: str) -> list[Column]:
    """Return aliased aggregate expressions over scored books for the named metrics."""
    aggregates = {
        "book_count": count("*"),
        "rated_count": count("bc_rating"),
        "gem_count": count_if(is_hidden_gem()),
        "total_reviews": try_sum("goodreads_review_count"),
        "avg_rating": avg("goodreads_rating"),
        "avg_bc_rating": avg("bc_rating"),
        "avg_engagement": avg("engagement_score"),
    }
    return [aggregates[name].alias(name) for name in names]


def explode_authors(books: DataFrame) -> DataFrame:
    """Explode to one row per book and ``author``; co-authored books count fully for each author."""
    return books.withColumn("author", explode(author_names(col("authors"))))


def clean_genres(tags: DataFrame) -> DataFrame:
    """Return distinct, non-null pairs of normalized ISBN and genre."""
    cleaned = with_clean_isbn(tags).withColumn(
        "genre", evaluate_once(normalize_genre(col("genre")))
    )
    pairs = cleaned.select(col("isbn_clean").alias("isbn"), "genre")
    return drop_null_keys(pairs, "isbn", "genre").distinct()


def compute_publication_year_trends(
    books: DataFrame, community: DataFrame
) -> DataFrame:
    """Aggregate the full catalog's ratings and engagement by year (null for invalid dates)."""
    year = publication_year(col("publication_date")).alias("publication_year")
    metrics = (
        "book_count",
        "rated_count",
        "avg_rating",
        "avg_bc_rating",
        "avg_engagement",
    )
    return (
        score_books(join_community(books, community))
        .groupBy(year)
        .agg(*_metric_aggregates(*metrics))
    )


def profile_authors(book_authors: DataFrame) -> DataFrame:
    """Aggregate book, rating, review and gem metrics by ``author`` from exploded master rows."""
    metrics = (
        "book_count",
        "avg_rating",
        "avg_bc_rating",
        "total_reviews",
        "gem_count",
    )
    return book_authors.groupBy("author").agg(*_metric_aggregates(*metrics))


def build_author_profiles(master: DataFrame) -> DataFrame:
    """Build one profile per author name, using the catalog's exact spelling."""
    return profile_authors(explode_authors(master))


def find_underrated_authors(
    books: DataFrame, ratings: DataFrame, rule: GemRule = GEM_RULE
) -> DataFrame:
    """Find authors who meet the hidden gem rule when ratings are pooled across all their books."""
    rating_totals = book_totals(ratings).withColumnRenamed("isbn", "book_key")
    return (
        explode_authors(books.join(rating_totals, "book_key", "left"))
        .groupBy("author")
        .agg(
            count("*").alias("book_count"),
            F.sum("rating_count").alias("vote_count"),
            rescale_rating(F.sum("rating_sum") / F.sum("rating_count")).alias(
                "pooled_rating"
            ),
            F.max("goodreads_review_count").alias("max_reviews"),
        )
        .filter(col("vote_count") >= rule.min_votes)
        .filter(col("pooled_rating") >= rule.min_rating)
        .filter(col("max_reviews") < rule.max_reviews)
    )


def summarize_genres(master: DataFrame, genres: DataFrame) -> DataFrame:
    """Aggregate ratings, engagement and hidden gems by genre. Expects ``clean_genres`` output."""
    counts = ("book_count", "rated_count", "gem_count")
    means = ("avg_rating", "avg_bc_rating", "avg_engagement")
    return (
        lookup(genres, master, "isbn")
        .groupBy("genre")
        .agg(*_metric_aggregates(*counts, *means))
    )
