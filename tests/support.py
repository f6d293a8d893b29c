"""Helpers for building test data, comparing results and inspecting query execution."""

import csv
import math
from collections.abc import Callable, Iterable
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quietshelf import schemas
from quietshelf.plans import sql
from quietshelf.storage import scratch


def _to_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts; ``schema`` may be a DDL string or a source name."""
    if isinstance(schema, str):
        schema = schemas.SOURCES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_source(
    path: Path, name: str, rows: Iterable, without: Iterable[str] = ()
) -> None:
    """Write source rows to a single Parquet file, dropping the columns in ``without``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(schemas.SOURCES[name], rows).drop_columns(list(without)), path
    )


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write every source table to ``folder``; omitted sources are written as empty tables."""
    for name in schemas.SOURCES:
        write_source(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def query_expected_result(
    data_dir: str | Path, query_name: str
) -> duckdb.DuckDBPyRelation:
    """Return the result of a query's reference SQL, evaluated in DuckDB over ``data_dir``."""
    connection = duckdb.connect()
    for table in schemas.SOURCES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection.sql(sql.build_statement(query_name))


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def matches(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
        return left == right

    actual, expected = sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(matches, a, b))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def read_csv(folder: str | Path) -> list[dict[str, str]]:
    """Read CSV part files in filename order without Spark, as a downstream consumer would."""
    rows = []
    for part_path in sorted(Path(folder).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def executed_plan(df: DataFrame) -> str:
    """Return the final physical plan of a DataFrame that has already been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def final_plan(df: DataFrame) -> str:
    """Run a query and return its ``executed_plan``."""
    df.collect()
    return executed_plan(df)


def record_stored_plans(monkeypatch) -> list[tuple[str, str]]:
    """Record the label and final plan of each intermediate table materialized after this call."""
    original_store, plans = scratch._store, []

    def recording_store(df, label, *args):
        plans.append((label, final_plan(df)))
        return original_store(df, label, *args)

    monkeypatch.setattr(scratch, "_store", recording_store)
    return plans


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write bytes of its jobs."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )


def count_joined_rows(monkeypatch, module) -> list[int]:
    """Record the output row count of each subsequent ``tiled_join`` call in ``module``."""
    original_join, row_counts = module.tiled_join, []

    def counting_join(*args):
        row_counts.append((joined_df := original_join(*args)).count())
        return joined_df

    monkeypatch.setattr(module, "tiled_join", counting_join)
    return row_counts
