"""Minimum-covariance-determinant estimates for many cohorts at once, in native expressions.

A concentration step keeps the points nearest to a cohort's estimate and estimates again, which
lowers the determinant (Rousseeuw and Van Driessen, "A fast algorithm for the minimum covariance
determinant estimator", 1999). Moments are summed by fine rings of distance, so a step is one
partial aggregation and no cohort is ever sorted or gathered. A floor under each variance keeps the
scatter invertible where most points agree.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, least, lit, log2

from quietshelf.operators.joins import lookup
from quietshelf.operators.ranking import dedup_first
from quietshelf.storage.scratch import materialize

_RINGS_PER_DOUBLING = 24

# A step that lowers the log determinant by less ends the search.
_TOLERANCE = 0.02


def _chi_square_cdf(value: float, freedom: int) -> float:
    shape, half = freedom / 2, value / 2
    logs = (
        (shape + k) * math.log(half) - half - math.lgamma(shape + k + 1)
        for k in range(1000)
    )
    return math.fsum(map(math.exp, logs))


def chi_square_quantile(share: float, freedom: int) -> float:
    """The squared distance within which this share of normal points lies, to three decimals."""
    thousandths = range(1, 500_000)
    found = bisect_left(
        thousandths, share, key=lambda k: _chi_square_cdf(k / 1000, freedom)
    )
    return (found + 1) / 1000


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def squared_distance(size: int) -> Column:
    """The squared Mahalanobis distance of ``point`` from ``centre`` under ``precision``."""
    offsets = [f"(point[{i}] - centre[{i}])" for i in range(size)]
    terms = (
        f"{1 + (i != j)} * precision[{i * size + j}] * {offsets[i]} * {offsets[j]}"
        for i, j in _upper_triangle_indices(size)
    )
    return F.abs(expr(" + ".join(terms)))


def _moment_terms(size: int) -> dict[str, str]:
    """What each point adds to the sums from which a mean and a covariance follow."""
    sums = {f"sum_{i}": f"point[{i}]" for i in range(size)}
    products = {
        f"product_{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _upper_triangle_indices(size)
    }
    return {"points": "1d"} | sums | products


def _sum_terms(terms: dict[str, str]) -> list[Column]:
    return [expr(f"sum({term}) AS {name}") for name, term in terms.items()]


def _invert_matrix(matrix: str, size: int) -> Column:
    """``precision`` and ``log_det`` of a flat positive definite matrix, by Gauss-Jordan steps."""
    row = f"(place DIV {size})"
    column = f"(place % {size})"
    pivot = f"m.precision[k * {size} + k]"
    across = f"m.precision[{row} * {size} + k] * m.precision[k * {size} + {column}]"
    return expr(f"""
        inline(array(aggregate(
            sequence(0, {size - 1}),
            struct({matrix} AS precision, 0d AS log_det),
            (m, k) -> struct(
                transform(m.precision, (cell, place) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN cell / {pivot}
                    WHEN {column} = k THEN -cell / {pivot}
                    ELSE cell - {across} / {pivot}
                END) AS precision,
                m.log_det + ln({pivot}) AS log_det
            )
        )))
    """)


def _estimate_parameters(floors: Sequence[float], inflation: float) -> list[Column]:
    """``centre``, ``precision`` and ``log_det`` from the totals of ``_moments``."""
    size = len(floors)
    centre = [f"(sum_{i} / points)" for i in range(size)]

    def scatter(i: int, j: int) -> str:
        covariance = (
            f"product_{min(i, j)}_{max(i, j)} / points - {centre[i]} * {centre[j]}"
        )
        return f"{inflation}d * ({covariance}) + {(i == j) * floors[i] ** 2}d"

    cells = ", ".join(scatter(i, j) for i in range(size) for j in range(size))
    return [
        expr(f"array({', '.join(centre)}) AS centre"),
        _invert_matrix(f"array({cells})", size),
    ]


def _starts(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Two estimates to begin from: the classical one, and a ball around the medians."""
    size = len(floors)
    # A median holds one counter per distinct value, which rounding keeps few.
    medians = array(*(expr(f"median(round(point[{i}], 2))") for i in range(size)))
    whole = points.groupBy("cohort").agg(
        medians.alias("medians"), *_sum_terms(_moment_terms(size))
    )
    ball = ", ".join(
        f"{(i == j) / floors[i] ** 2}d" for i in range(size) for j in range(size)
    )
    classical = "struct(0 AS start, centre, precision)"
    spherical = f"struct(1 AS start, medians AS centre, array({ball}) AS precision)"
    return whole.select(
        "cohort", "medians", *_estimate_parameters(floors, 1.0)
    ).selectExpr(
        "cohort",
        f"inline(array({classical}, {spherical}))",
        "double('infinity') AS log_det",
    )


def _concentration_step(
    points: DataFrame, floors: Sequence[float], support: float
) -> Callable[[DataFrame], DataFrame]:
    size = len(floors)
    moments = _moment_terms(len(floors))
    trial = ["cohort", "start", "before"]
    ring = floor(_RINGS_PER_DOUBLING * log2(1 + squared_distance(size))).alias("ring")
    ring_sums = _sum_terms(moments)

    whole = Window.partitionBy(*trial)
    further_in = F.sum("points").over(whole.orderBy("ring")) - col("points")
    room = support * F.sum("points").over(whole) - further_in
    # The ring in which the support runs out counts in part, so tied points are treated alike.
    part = least(room / col("points"), lit(1.0))
    sums = _sum_terms({name: f"part * {name}" for name in moments})
    # The nearest points of a normal cloud scatter less than all of it, by a known factor.
    inflation = support / _chi_square_cdf(chi_square_quantile(support, size), size + 2)
    estimate = _estimate_parameters(floors, inflation)

    def step(estimates: DataFrame) -> DataFrame:
        measured = lookup(
            points, estimates.withColumnRenamed("log_det", "before"), "cohort"
        )
        rings = measured.groupBy(*trial, ring).agg(*ring_sums).withColumn("part", part)
        return (
            rings.filter("part > 0")
            .groupBy(*trial)
            .agg(*sums)
            .select(*trial, *estimate)
        )

    return step


def fit_robust_covariance(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.6,
    max_steps: int = 20,
) -> DataFrame:
    """``centre``, ``precision`` (a flat matrix) and ``log_det`` for each ``cohort``.

    ``points`` has a non-null ``cohort`` and an array ``point`` of values of moderate size. The
    estimate rests on the tightest ``support`` share of a cohort. ``floors`` gives the least
    standard deviation of each coordinate.
    """
    concentrate = _concentration_step(points, floors, support)
    moving = materialize(_starts(points, floors), "starts")
    steps = []
    while len(steps) < max_steps:
        steps.append(materialize(concentrate(moving), "estimates"))
        moving = (
            steps[-1].filter(col("before") - col("log_det") > _TOLERANCE).drop("before")
        )
        if moving.isEmpty():
            break
    best = dedup_first(
        reduce(DataFrame.union, steps), ["cohort"], ["log_det", "centre"]
    )
    return best.select("cohort", "centre", "precision", "log_det")
