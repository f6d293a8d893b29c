"""Cluster publisher name variants that the keyword rules do not merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, length, min_by, struct, when

from quietshelf.functions.spelling import one_edit_patterns
from quietshelf.functions.text import squeeze
from quietshelf.operators.components import cluster_by_keys
from quietshelf.operators.joins import shuffled_lookup

# Below this length, a one-letter difference is more likely a different publisher than a typo.
MIN_TYPO_LENGTH = 8


def publisher_spelling_clusters(books: DataFrame) -> DataFrame:
    """Cluster publisher case variants and typos, labelled by the most frequent spelling."""
    normalized_name = col("form")
    names = (
        books.groupBy("publisher")
        .agg(count("*").alias("book_count"))
        .withColumn("form", squeeze(col("publisher")))
    )
    match_keys = when(
        length(normalized_name) >= MIN_TYPO_LENGTH, one_edit_patterns(normalized_name)
    ).when(normalized_name != "", array(normalized_name))
    clustered = cluster_by_keys(names, match_keys)
    clusters = clustered.groupBy("cluster").agg(
        min_by("publisher", struct(-col("book_count"), "publisher")).alias(
            "cluster_name"
        ),
        count("*").alias("cluster_spellings"),
        F.sum("book_count").alias("cluster_books"),
    )
    return shuffled_lookup(clustered, clusters, "cluster").drop("cluster", "form")
