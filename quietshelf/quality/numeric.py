"""Summary statistics for numeric columns, with exact or approximate quartiles."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from quietshelf import schemas
from quietshelf.functions.numbers import to_number
from quietshelf.operators.ranking import running_total
from quietshelf.operators.shaping import drop_null_keys, stack

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Numeric columns per table, including those stored as strings.
NUMERIC_COLUMNS = {
    "catalog_books": ("average_rating", "num_pages", "ratings_count"),
    "readers": ("age",),
    "community_ratings": tuple(schemas.COMMUNITY_RATINGS.names[1:]),
}


class _StackedColumns:
    """Columns from several tables, unpivoted to long format so one job can profile them all."""

    def __init__(
        self, tables: Mapping[str, DataFrame], columns: Mapping[str, tuple[str, ...]]
    ):
        self._names: list[tuple[str, str]] = []
        long_dfs = []
        for source, df in tables.items():
            dtypes = dict(df.dtypes)
            numeric_cols = [
                (
                    to_number(col(name))
                    if dtypes[name] == "string"
                    else col(name).cast("double")
                )
                for name in columns[source]
            ]
            long_df = df.select(
                posexplode(array(numeric_cols)).alias("series", "value")
            )
            long_dfs.append(
                long_df.withColumn("series", col("series") + len(self._names))
            )
            self._names += [(source, name) for name in columns[source]]
        self.values = drop_null_keys(stack(long_dfs), "value")

    def label(self, stats: DataFrame) -> DataFrame:
        """Replace series IDs with source and column names, adding rows for empty columns."""
        name_structs = [struct(lit(source), lit(name)) for source, name in self._names]
        series_names = stats.sparkSession.range(1, numPartitions=1).select(
            posexplode(array(name_structs)).alias("series", "name")
        )
        return (
            series_names.select("series", "name.*")
            .toDF("series", "source_name", "column_name")
            .join(broadcast(stats), "series", "left")
            .fillna({"value_count": 0})
            .drop("series")
        )


def _quantile(probability: float) -> Column:
    """Compute a linearly interpolated quantile from the cumulative counts in ``seen``."""
    position = (col("value_count") - 1) * probability
    lower = F.min(when(col("seen") > floor(position), col("value")))
    upper = F.min(when(col("seen") > ceil(position), col("value")))
    return lower + (upper - lower) * (position - floor(position))


def describe_numeric(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, tuple[str, ...]] = NUMERIC_COLUMNS,
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each column.

    Null and non-numeric values are ignored. Spark's built-in ``percentile`` holds every distinct
    value of a column in one task, so this counts and ranks the values across the cluster instead.
    """
    stacked = _StackedColumns(tables, columns)
    value, freq = col("value"), col("count")
    cumulative_counts = running_total(
        stacked.values.groupBy("series", "value").count(),
        "series",
        "value",
        freq,
        "seen",
    )
    # One row per profiled column.
    totals = cumulative_counts.groupBy("series").agg(
        F.sum(freq).alias("value_count"),
        (F.sum(value * freq) / F.sum(freq)).alias("mean_value"),
    )
    sum_of_squares = F.sum(freq * F.pow(value - col("mean_value"), 2))
    return stacked.label(
        cumulative_counts.join(broadcast(totals), "series")
        .groupBy("series", "value_count", "mean_value")
        .agg(
            sqrt(try_divide(sum_of_squares, col("value_count") - 1)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def estimate_quartiles(
    tables: Mapping[str, DataFrame],
    columns: Mapping[str, tuple[str, ...]] = NUMERIC_COLUMNS,
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max without shuffling values."""
    stacked = _StackedColumns(tables, columns)
    quartiles = percentile_approx(
        "value", list(QUARTILES.values()), int(1 / relative_error)
    )
    return stacked.label(
        stacked.values.groupBy("series").agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("value").alias("max_value"),
        )
    )
