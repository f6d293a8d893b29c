"""Writers that overwrite existing output and return the number of rows written."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit

# Spark's defaults trim values and escape quotes with a backslash, which other tools misread.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _write(rows: DataFrame, path: str, file_format: str, **options) -> int:
    observation = Observation()
    observed_rows = rows.observe(observation, count(lit(1)).alias("rows"))
    observed_rows.write.save(path, format=file_format, mode="overwrite", **options)
    return observation.get["rows"]


def write_parquet(rows: DataFrame, path: str) -> int:
    """Write rows to a folder of Parquet files."""
    return _write(rows, path, "parquet")


def write_csv(rows: DataFrame, path: str) -> int:
    """Write rows to a folder of RFC 4180 CSV files with headers; file names follow row order."""
    return _write(rows, path, "csv", **CSV_OPTIONS)
