"""Reusable DataFrame filters, projections and schema helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop the rows in which any of the keys is null."""
    for key in keys:
        df = df.filter(col(key).isNotNull())
    return df


def keep_in_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep the rows where ``column`` is non-null and between ``low`` and ``high``, inclusive."""
    return df.filter(col(column).between(low, high))


def min_support(groups: DataFrame, count_column: str, minimum: int) -> DataFrame:
    """Keep the groups whose sample size in ``count_column`` is at least ``minimum``."""
    return groups.filter(col(count_column) >= minimum)


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any columns of ``schema`` that are missing from ``df`` as typed nulls."""
    existing = set(df.columns)
    missing = {
        f.name: lit(None).cast(f.dataType) for f in schema if f.name not in existing
    }
    return df.withColumns(missing) if missing else df


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing ones with nulls."""
    columns = [col(field.name).cast(field.dataType) for field in schema]
    return add_missing_columns(df, schema).select(columns)


def display_columns(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Select and alias the columns in ``labels``, in mapping order, skipping missing ones."""
    existing = set(df.columns)
    return df.select(
        [col(name).alias(labels[name]) for name in labels if name in existing]
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with per-column defaults, ignoring columns that are missing from ``df``."""
    existing = set(df.columns)
    return df.fillna(
        {name: value for name, value in defaults.items() if name in existing}
    )


def stack(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def metric_rows(
    df: DataFrame, metrics: Mapping[str, Column], data_type: str
) -> DataFrame:
    """Compute named aggregates in one pass and unpivot them to ``metric`` and ``value`` columns."""
    metric_structs = [
        struct(lit(name).alias("metric"), aggregate.cast(data_type).alias("value"))
        for name, aggregate in metrics.items()
    ]
    return df.agg(array(metric_structs).alias("metrics")).select(inline("metrics"))
