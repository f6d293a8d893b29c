"""Approximate aggregations over the full rating log, using sketches to avoid costly exact counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

from quietshelf.cleaning.community import filter_logged_books, with_clean_isbn

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is a six-sigma event.
_REGISTER_BITS = 14

# Pre-merge per-task sketches into this many groups so that no single task receives them all.
_MERGE_GROUPS = 256


def estimate_publisher_reach(books: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Compute the exact log entry count and approximate distinct reader count per publisher.

    The log is pre-aggregated to one HyperLogLog sketch per ISBN before joining the catalog.
    """
    per_book = (
        with_clean_isbn(filter_logged_books(raw_ratings))
        .groupBy(col("isbn_clean").alias("book_key"))
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("user_id", _REGISTER_BITS).alias("readers"),
        )
    )
    return (
        books.join(per_book, "book_key")
        .groupBy("publisher")
        .agg(
            F.sum("entries").alias("entry_count"),
            hll_sketch_estimate(hll_union_agg("readers")).alias("reader_estimate"),
        )
    )


def find_most_rated_books(
    ratings: DataFrame, share_denominator: int = 10_000
) -> DataFrame:
    """Find ISBNs with at least ``1 / share_denominator`` of all clean ratings, in a single pass.

    Only fixed-size frequent-item sketches are shuffled. They never undercount, and they overcount
    by less than half the threshold, so there are no false negatives and no ISBN below half the
    threshold is returned.
    """
    # A sketch that tracks k items has an error of at most 2.625 / k of the total.
    max_items_tracked = 8 * share_denominator
    sketches = ratings.groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS))).agg(
        expr(f"approx_top_k_accumulate(isbn_clean, {max_items_tracked})").alias(
            "sketch"
        ),
        count("*").alias("ratings"),
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("ratings").alias("total_ratings"),
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {2 * share_denominator})")
    estimates = merged.select(
        inline(top_items).alias("isbn", "count_estimate"), "total_ratings"
    )
    return estimates.filter(
        col("count_estimate") * share_denominator >= col("total_ratings")
    )
