"""Sorting, top-k and running totals that avoid processing a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from quietshelf.storage.scratch import materialize


def sort_by(
    df: DataFrame, column: str, tiebreaker: str, ascending: bool = False
) -> DataFrame:
    """Sort with nulls last. The tiebreaker also spreads a skewed value across partitions."""
    direction = asc_nulls_last if ascending else desc_nulls_last
    return df.orderBy(direction(column), tiebreaker)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps its local top ``k``, avoiding a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row. ``dropDuplicates`` would keep an arbitrary one."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")


def running_total(
    df: DataFrame, key: str, order_by: str, weight: Column, output_column: str
) -> DataFrame:
    """Add the cumulative sum of ``weight``, ordered by ``order_by``, within each non-null ``key``.

    A window partitioned by the key alone would sort a whole group in one task. Instead, rows are
    range-partitioned evenly, summed within each partition, and offset by their group's total
    from preceding partitions. ``order_by`` must be unique within a key.
    """
    partitioned_df = materialize(
        df.repartitionByRange(key, order_by).withColumn("_slice", spark_partition_id()),
        "slices",
    )
    offset_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one: at most one offset per partition.
    offsets_df = (
        partitioned_df.groupBy(key, "_slice")
        .agg(F.sum(weight).alias("_total"))
        .select(key, "_slice", F.sum("_total").over(offset_window).alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    local_window = Window.partitionBy(key, "_slice").orderBy(order_by)
    local_sum = F.sum(weight).over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumn(output_column, local_sum)
        .join(broadcast(offsets_df), [key, "_slice"], "left")
        .select(
            *df.columns,
            (col(output_column) + coalesce("_carried", lit(0))).alias(output_column)
        )
    )
