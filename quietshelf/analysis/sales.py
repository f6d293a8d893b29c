"""Sales analysis: promotion candidates and their target audiences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    sqrt,
    struct,
)

from quietshelf import rules
from quietshelf.analysis.ratings import compute_edition_moments
from quietshelf.functions.isbn import edition_key
from quietshelf.functions.scores import is_hidden_gem, rescale_rating
from quietshelf.operators.ranking import dedup_first, sort_by, top_k_per_group
from quietshelf.rules import GEM_RULE, GemRule

# Z-score for a one-sided 95% confidence bound.
_Z_ONE_SIDED_95 = 1.645


def sweep_gem_thresholds(
    master: DataFrame,
    min_ratings: Sequence[float] = (3.5, 3.75, 4.0, 4.25, 4.5),
    max_reviews: Sequence[int] = (100, 500, 1000, 5000),
    min_votes: Sequence[int] = (10, 20, 50, 100),
) -> DataFrame:
    """Aggregate hidden gems per publisher for every combination of the three thresholds.

    Thresholds are exploded and filtered one at a time to limit row fan-out.
    """
    thresholds = {
        "min_rating": (min_ratings, col("bc_rating") >= col("min_rating")),
        "max_reviews": (
            max_reviews,
            col("goodreads_review_count") < col("max_reviews"),
        ),
        "min_votes": (min_votes, col("bc_rating_count") >= col("min_votes")),
    }
    gems = master
    for column, (values, condition) in thresholds.items():
        gems = gems.withColumn(column, explode(lit(list(values)))).filter(condition)
    return gems.groupBy(*thresholds, "publisher").agg(
        count("*").alias("gem_count"), avg("bc_rating").alias("avg_bc_rating")
    )


def rank_sales_priorities(master: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` books per publisher by positive rating gap (community minus catalog)."""
    order_by = [desc("rating_gap"), desc("engagement_score"), "book_key"]
    underrated = master.filter(col("rating_gap") > 0)
    return top_k_per_group(
        underrated, ["publisher"], order_by, k, "priority_rank"
    ).select(
        "publisher",
        "priority_rank",
        "book_key",
        "title",
        "authors",
        "book_category",
        "rating_gap",
        "engagement_score",
    )


def aggregate_engagement_gaps(master: DataFrame) -> DataFrame:
    """Aggregate engagement and rating gaps by publisher and category; null keys mark totals."""
    return master.cube("publisher", "book_category").agg(
        count("*").alias("book_count"),
        count("bc_rating").alias("rated_count"),
        count_if(col("rating_gap") > 0).alias("positive_gap_count"),
        avg("engagement_score").alias("avg_engagement"),
        avg("rating_gap").alias("avg_gap"),
    )


def find_gem_audiences(master: DataFrame, demographics: DataFrame) -> DataFrame:
    """Return the known age group with the highest average rating for each hidden gem.

    Ties are broken by highest vote count, then by youngest age group.
    """
    # Age group labels sort from youngest to oldest.
    sort_key = struct(-col("rating_avg"), -col("rating_count"), "age_group")
    known_groups = demographics.filter(col("age_group") != rules.UNKNOWN)
    return (
        master.filter(is_hidden_gem())
        .join(known_groups.withColumnRenamed("isbn", "book_key"), "book_key", "left")
        .groupBy("book_key", "title", "bc_rating")
        .agg(
            count("age_group").alias("group_count"),
            min_by("age_group", sort_key).alias("best_age_group"),
            min_by("rating_avg", sort_key).alias("group_rating"),
            min_by("rating_count", sort_key).alias("group_votes"),
        )
    )


def gem_confidence(master: DataFrame, rule: GemRule = GEM_RULE) -> DataFrame:
    """Rank hidden gems by the lower confidence bound of their rating, highest first.

    Among thousands of books, some meet the rating threshold by chance with only twenty votes.
    ``is_certain`` flags those whose lower bound, ``rating_floor``, also meets the threshold.
    """
    standard_error = rescale_rating(col("bc_rating_stddev")) / sqrt("bc_rating_count")
    gems = (
        master.filter(is_hidden_gem(rule))
        .withColumn("rating_floor", col("bc_rating") - _Z_ONE_SIDED_95 * standard_error)
        .select(
            "book_key",
            "title",
            "publisher",
            "bc_rating",
            "bc_rating_count",
            "rating_floor",
        )
        .withColumn("is_certain", col("rating_floor") >= rule.min_rating)
    )
    return sort_by(gems, "rating_floor", "book_key")


def find_uncatalogued_favorites(
    books: DataFrame,
    ratings: DataFrame,
    community_books: DataFrame,
    rule: GemRule = GEM_RULE,
) -> DataFrame:
    """Return highly rated editions with no ISBN-10 or ISBN-13 catalog match, highest rated first.

    These editions never appear in reports built on the master dataset. The ISBN, title and author
    come from the edition's first community listing, and are null if there is none.
    """
    highly_rated = (
        compute_edition_moments(ratings, rule.min_votes)
        .select("isbn", "bc_rating_normalized", "bc_rating_count")
        .toDF("edition", "bc_rating", "bc_rating_count")
        .filter(col("bc_rating") >= rule.min_rating)
    )
    catalog_editions = books.select(edition_key(col("book_key")).alias("edition"))
    listings = community_books.withColumn("edition", edition_key(col("isbn_clean")))
    favorites = (
        highly_rated.join(catalog_editions, "edition", "anti")
        .join(dedup_first(listings, ["edition"], ["source_order"]), "edition", "left")
        .select(*highly_rated.columns, "isbn_clean", "book_title", "book_author")
    )
    return sort_by(favorites, "bc_rating", "edition")
