"""Read Parquet tables with an explicit schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quietshelf import schemas
from quietshelf.errors import MissingDataError
from quietshelf.storage import filesystem

log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table, which is a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a source table; ``schema`` defaults to the table's entry in ``schemas.SOURCES``."""
    path = table_path(data_dir, name)
    if not filesystem.exists(spark, path):
        raise MissingDataError(f"source '{name}' not found at {path}")
    return spark.read.schema(schema or schemas.SOURCES[name]).parquet(
        filesystem.escape_glob(path)
    )


def stored_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a source table's physical columns; an explicit schema reads missing ones as null."""
    return spark.read.parquet(
        filesystem.escape_glob(table_path(data_dir, name))
    ).columns


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognises as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def scan_stage(
    spark: SparkSession, path: str, schema: StructType, required: bool = True
) -> DataFrame:
    """Read the output of an upstream job, treating a partially written dataset as missing.

    If the dataset is missing, raise ``MissingDataError`` when it is required; otherwise log a
    warning and return an empty DataFrame.
    """
    if filesystem.is_complete(spark, path):
        return spark.read.schema(schema).parquet(filesystem.escape_glob(path))
    if required:
        raise MissingDataError(
            f"no complete dataset at {path}; run the job that writes it first"
        )
    log.warning("no complete dataset at %s; treating it as empty", path)
    return empty_table(spark, schema)
