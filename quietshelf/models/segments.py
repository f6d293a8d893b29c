"""Segment active readers by entry count, share of implicit ratings and average rating."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop, when

from quietshelf.analysis.ratings import summarize_reader_activity
from quietshelf.operators.shaping import min_support
from quietshelf.storage.scratch import materialize


def _standardize_features(readers: DataFrame) -> Column:
    """Return the reader features as a vector of z-scores, with constant features set to 0."""
    features = [col("avg_rating"), col("implicit_share"), log("entry_count")]
    stats = readers.agg(
        *(array(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in features)
    ).first()
    z_scores = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return array_to_vector(array(z_scores))


def segment_readers(
    raw_ratings: DataFrame, num_segments: int = 5, min_ratings: int = 5, seed: int = 1
) -> DataFrame:
    """Return the features and k-means ``segment`` of readers with at least ``min_ratings``."""
    entry_count = col("entry_count")
    readers = min_support(
        summarize_reader_activity(raw_ratings), "rating_count", min_ratings
    ).select(
        "user_id",
        entry_count,
        ((entry_count - col("rating_count")) / entry_count).alias("implicit_share"),
        "avg_rating",
    )
    readers = materialize(readers, "active-readers")
    if readers.isEmpty():
        return readers.withColumn("segment", lit(0))

    reader_features = readers.withColumn("point", _standardize_features(readers))
    k_means = KMeans(
        featuresCol="point", predictionCol="segment", k=num_segments, seed=seed
    )
    # Centroid shifts below 0.01 standard deviations change almost no cluster assignments.
    return (
        k_means.setTol(0.01)
        .setMaxIter(100)
        .fit(reader_features)
        .transform(reader_features)
        .drop("point")
    )
