"""Analyze reading and rating behavior by reader age and country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lit,
    median,
    nullif,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from quietshelf import rules
from quietshelf.analysis.ratings import (
    add_totals,
    book_totals,
    mean_rating,
    summarize_reader_activity,
    with_reader_trait,
)
from quietshelf.functions.numbers import clamp
from quietshelf.operators.joins import lookup, salted_lookup
from quietshelf.operators.shaping import min_support, drop_null_keys
from quietshelf.storage.scratch import materialize

# Correlations this close to zero are rounding noise.
_EPSILON = 1e-9


def join_reader_totals(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Join each reader record to its rating aggregates, dropping readers with no ratings.

    Pre-aggregating keeps the join as small as the reader table.
    """
    rating = col("book_rating")
    totals = ratings.groupBy("user_id").agg(
        F.count("*").alias("rating_count"),
        F.sum(rating).alias("rating_sum"),
        var_pop(rating).alias("rating_variance"),
        F.min(rating).alias("lowest_rating"),
        F.max(rating).alias("highest_rating"),
    )
    return lookup(users, totals, "user_id")


def _when_age_known(value: Column | str) -> Column:
    return when(isnotnull("age"), col(value) if isinstance(value, str) else value)


def _age_rating_correlation() -> Column:
    """Compute Pearson's r over individual ratings from per-reader totals and country means.

    Values are mean-centered before squaring to avoid catastrophic cancellation on large ratings.
    """
    count = col("rating_count")
    age_dev = col("age") - col("mean_age")
    rating_dev = mean_rating() - col("mean_aged_rating")
    rating_sum_sq = F.sum(
        _when_age_known(count * (rating_dev * rating_dev + col("rating_variance")))
    )
    sum_sq_product = F.sum(count * age_dev * age_dev) * rating_sum_sq
    both_vary = (F.min("age") < F.max("age")) & (
        F.min(_when_age_known("lowest_rating"))
        < F.max(_when_age_known("highest_rating"))
    )
    r = when(
        both_vary, try_divide(F.sum(count * age_dev * rating_dev), sqrt(sum_sq_product))
    )
    return when(F.abs(r) <= _EPSILON, 0.0).when(r.isNotNull(), clamp(r, -1, 1))


def compute_demographic_correlation(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the rating count, mean rating and age-rating correlation per country."""
    count = col("rating_count")
    known_age_count = F.sum(_when_age_known("rating_count"))
    readers = join_reader_totals(ratings, users.select("user_id", "country", "age"))
    readers = materialize(readers.drop("user_id"), "readers")
    country_means = readers.groupBy("country").agg(
        (F.sum(count * col("age")) / known_age_count).alias("mean_age"),
        (F.sum(_when_age_known("rating_sum")) / known_age_count).alias(
            "mean_aged_rating"
        ),
    )
    return (
        salted_lookup(readers, materialize(country_means, "country-means"), "country")
        .groupBy("country")
        .agg(
            F.sum(count).alias("rating_count"),
            (F.sum("rating_sum") / F.sum(count)).alias("avg_rating"),
            coalesce(known_age_count, lit(0)).alias("aged_count"),
            _age_rating_correlation().alias("age_rating_corr"),
        )
    )


def compute_genre_age_preferences(
    raw_ratings: DataFrame, users: DataFrame, genres: DataFrame
) -> DataFrame:
    """Aggregate ratings by genre and age group. ``lift`` > 1 means the group favors the genre."""
    by_book = book_totals(
        with_reader_trait(raw_ratings, users, "age_group"), "age_group"
    )
    genre_age_totals = add_totals(lookup(genres, by_book, "isbn"), "genre", "age_group")
    genre_age_totals = materialize(genre_age_totals, "genre-cells")

    # Safe to broadcast: one row for each of the six age groups.
    group_shares = (
        add_totals(genre_age_totals, "age_group")
        .agg(
            collect_list(struct("age_group", "rating_count")).alias("groups"),
            F.sum("rating_count").alias("all_ratings"),
        )
        .select(inline("groups"), "all_ratings")
        .select(
            "age_group", (col("rating_count") / col("all_ratings")).alias("group_share")
        )
    )
    share_in_genre = col("rating_count") / F.sum("rating_count").over(
        Window.partitionBy("genre")
    )
    with_lift = genre_age_totals.join(broadcast(group_shares), "age_group").select(
        "genre",
        "age_group",
        "rating_count",
        mean_rating().alias("avg_rating"),
        (share_in_genre / col("group_share")).alias("lift"),
    )
    return min_support(with_lift, "rating_count", rules.MIN_GROUP_VOTES)


def compute_uk_rating_gap(
    raw_ratings: DataFrame, users: DataFrame, books: DataFrame
) -> DataFrame:
    """Compare UK and non-UK mean ratings for each ISBN with enough ratings from both cohorts."""
    weight = col("copies")
    cohorts = {"uk": col("is_uk"), "other": ~col("is_uk")}
    counts = {cohort: F.sum(when(cond, weight)) for cohort, cond in cohorts.items()}
    weighted_rating = weight * col("book_rating")
    sums = {
        cohort: F.sum(when(cond, weighted_rating)) for cohort, cond in cohorts.items()
    }
    gaps = (
        with_reader_trait(raw_ratings, users, "is_uk")
        .groupBy(col("isbn_clean").alias("isbn"))
        .agg(
            *(counts[cohort].alias(f"{cohort}_count") for cohort in cohorts),
            *(
                (sums[cohort] / counts[cohort]).alias(f"{cohort}_rating")
                for cohort in cohorts
            ),
        )
        .transform(min_support, "uk_count", rules.MIN_GROUP_VOTES)
        .transform(min_support, "other_count", rules.MIN_GROUP_VOTES)
        .withColumn("uk_gap", col("uk_rating") - col("other_rating"))
    )
    details = books.select(
        col("book_key").alias("isbn"), "title", "publisher", "is_uk_publisher"
    )
    return gaps.join(details, "isbn", "left").select(
        *details.columns, *gaps.columns[1:]
    )


def summarize_reader_behavior(raw_ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize rating activity and mean rating by age group for UK and non-UK readers."""
    readers = (
        drop_null_keys(users, "user_id")
        .select("user_id", "age_group", "is_uk")
        .distinct()
    )
    total_entries = F.sum("entry_count")
    # An exact median is cheap here: it keeps one counter per distinct value, and n ratings
    # produce at most sqrt(2n) distinct per-reader counts.
    nonzero_rating_count = nullif(col("rating_count"), lit(0))
    return (
        readers.join(summarize_reader_activity(raw_ratings), "user_id", "left")
        .groupBy("age_group", "is_uk")
        .agg(
            F.count("*").alias("reader_count"),
            F.count(nonzero_rating_count).alias("rater_count"),
            coalesce(total_entries, lit(0)).alias("entry_count"),
            ((total_entries - F.sum("rating_count")) / total_entries).alias(
                "implicit_share"
            ),
            median(nonzero_rating_count).alias("median_ratings"),
            avg("avg_rating").alias("avg_reader_rating"),
        )
    )
