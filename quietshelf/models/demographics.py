"""Estimate the separate effects of age group and country on reader ratings."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, struct

from quietshelf.analysis.demographics import join_reader_totals
from quietshelf.analysis.ratings import add_totals, mean_rating
from quietshelf.functions.control import first_match
from quietshelf.storage.scratch import materialize


def _fit_age_effects(cells: DataFrame) -> dict[str, float]:
    """Fit age group effects by least squares, controlling for country fixed effects.

    Country is free text with unbounded cardinality, but the estimates depend only on differences
    between age groups within a country (the Frisch-Waugh theorem). These aggregate to one weight
    and one weighted difference for each pair of the six age groups.
    """
    cell = struct("age_group", "rating_count", "avg_rating")
    weight = col("one.rating_count") / col("ratings") * col("other.rating_count")
    contrasts = (
        cells.groupBy("country")
        .agg(collect_list(cell).alias("cells"), F.sum("rating_count").alias("ratings"))
        .withColumn("one", explode("cells"))
        .withColumn("other", explode("cells"))
        .filter(col("one.age_group") != col("other.age_group"))
        .groupBy("one.age_group", "other.age_group")
        .agg(
            F.sum(weight),
            F.sum(weight * (col("one.avg_rating") - col("other.avg_rating"))),
        )
        .collect()
    )

    groups = sorted({contrast[0] for contrast in contrasts})
    normal_matrix = np.zeros((len(groups), len(groups)))
    rhs = np.zeros(len(groups))
    for group_a, group_b, pair_weight, weighted_diff in contrasts:
        i = groups.index(group_a)
        j = groups.index(group_b)
        normal_matrix[i, i] += pair_weight
        normal_matrix[i, j] -= pair_weight
        rhs[i] += weighted_diff
    return dict(
        zip(groups, np.linalg.lstsq(normal_matrix, rhs, rcond=1e-14)[0].tolist())
    )


def demographic_rating_model(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return the mean rating and the additive model's fitted rating per age group and country."""
    cells = add_totals(join_reader_totals(ratings, users), "age_group", "country")
    cells = materialize(
        cells.withColumn("avg_rating", mean_rating()).drop("rating_sum"), "cells"
    )

    effects = _fit_age_effects(cells).items()
    age_effect = first_match(
        ((col("age_group") == g, effect) for g, effect in effects), 0.0
    )
    count = col("rating_count")
    country_window = Window.partitionBy("country")
    residual_sum = F.sum(count * (col("avg_rating") - age_effect)).over(country_window)
    return cells.withColumn(
        "fitted_rating", age_effect + residual_sum / F.sum(count).over(country_window)
    )
