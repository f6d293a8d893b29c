"""Table profiling: schemas, row and null counts, value frequencies and previews."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from quietshelf.functions.readers import classify_feedback
from quietshelf.operators.ranking import top_k, top_k_per_group
from quietshelf.operators.shaping import drop_null_keys, stack

_LOADER_COLUMNS = ("source_order", "absent_columns")

# Columns of each book source that the preview shows as isbn, title, authors and publisher.
_PREVIEW_COLUMNS = {
    "catalog_books": ("isbn", "title", "authors", "publisher"),
    "community_books": ("isbn", "book_title", "book_author", "publisher"),
}


def profile_shape(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and null count, computed in a single pass."""
    row_count = count("*")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            row_count.alias("row_count"),
            (row_count - count(name)).alias("missing_count"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(column_stats).alias("columns")).select(inline("columns"))


def profile_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_shape`` on each source, excluding the loader's metadata columns."""
    return stack(
        profile_shape(df.drop(*_LOADER_COLUMNS)).select(
            lit(name).alias("source_name"), "*"
        )
        for name, df in sources.items()
    )


def null_counts(profile: DataFrame) -> DataFrame:
    """Return null counts for the profiled columns that contain nulls."""
    return profile.filter(col("missing_count") > 0).drop("data_type", "row_count")


def coverage_counts(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Return a single row with the number of rows matching each named predicate."""
    return df.agg(
        *(count_if(predicate).alias(name) for name, predicate in predicates.items())
    )


def value_frequencies(tables_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Count the non-null values of each low-cardinality column and rank them by frequency."""

    def rank_values(column: str, df: DataFrame) -> DataFrame:
        entry = struct(-col("count"), col(column).alias("label"), "count")
        counts = (
            drop_null_keys(df, column).groupBy(column).count().agg(collect_list(entry))
        )
        ranked = counts.select(
            posexplode(sort_array(counts[0])).alias("place", "entry")
        )
        return ranked.select(
            lit(column).alias("column_name"),
            "entry.label",
            col("entry.count").alias("row_count"),
            (col("place") + 1).alias("label_rank"),
        )

    return stack(rank_values(column, df) for column, df in tables_by_column.items())


def rating_histogram(raw_ratings: DataFrame) -> DataFrame:
    """Count ratings per value, adding the feedback type and the total for that type.

    Rows are weighted by the ``votes`` column if it is present.
    """
    weight = col("votes") if "votes" in raw_ratings.columns else lit(1)
    return (
        drop_null_keys(raw_ratings, "book_rating")
        .groupBy("book_rating")
        .agg(F.sum(weight).alias("rating_count"))
        .withColumn("feedback", classify_feedback(col("book_rating")))
        .withColumn(
            "feedback_count", F.sum("rating_count").over(Window.partitionBy("feedback"))
        )
        .orderBy("book_rating")
    )


def preview_book_lists(
    sources: Mapping[str, DataFrame], num_rows: int = 3
) -> DataFrame:
    """Return the first ``num_rows`` raw records of ``catalog_books`` and ``community_books``."""
    output_cols = _PREVIEW_COLUMNS["catalog_books"]
    previews = stack(
        top_k(df, ["source_order"], num_rows)
        .select(lit(name), "source_order", *_PREVIEW_COLUMNS[name])
        .toDF("source_name", "source_order", *output_cols)
        for name, df in sources.items()
    )
    numbered = top_k_per_group(
        previews, ["source_name"], ["source_order"], num_rows, "row_no"
    )
    return numbered.select("source_name", "row_no", "source_order", *output_cols)
