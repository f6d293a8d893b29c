"""Read and write datasets in a pipeline run's output directory."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quietshelf.jobs.outputs import Output
from quietshelf.sources.sinks import write_csv, write_parquet
from quietshelf.sources.tables import scan_stage
from quietshelf.storage import filesystem
from quietshelf.storage.scratch import new_folder

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        # Copy the context so the caller's scope also cleans up each thread's scratch tables.
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def to_markdown_table(df: DataFrame, max_rows: int) -> str:
    """Render the first ``max_rows`` rows as a Markdown table."""

    def format_cell(value: object) -> str:
        text = (
            ""
            if value is None
            else str(round(value, 4) if isinstance(value, float) else value)
        )
        return " ".join(text.replace("|", r"\|").split())

    rows = [df.columns, ["---"] * len(df.columns), *df.take(max_rows)]
    return "\n".join(f"| {' | '.join(map(format_cell, row))} |" for row in rows)


class Workspace:
    """Saves and loads outputs under a root directory, by default a new one on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_folder(spark, "run")

    def path(self, relative_path: str) -> str:
        """Resolve a path relative to the workspace root."""
        return f"{self.root}/{relative_path}"

    def save(self, results: dict[Output, DataFrame]) -> dict[str, int]:
        """Write results, overwriting existing outputs, and return row counts by output name."""

        def write(output: Output) -> int:
            if output.schema is None:
                return write_csv(results[output], self.path(output.folder))
            df = results[output].select(output.schema.names)
            return write_parquet(df, self.path(output.folder))

        row_counts = run_concurrently(self.spark, write, results)
        for output, count in row_counts.items():
            log.info("saved %d rows to %s", count, self.path(output.folder))
        return {output.name: count for output, count in row_counts.items()}

    def holds(self, output: Output) -> bool:
        """Return whether an output exists and was fully written."""
        return filesystem.is_complete(self.spark, self.path(output.folder))

    def load(self, output: Output, required: bool = True) -> DataFrame:
        """Read a Parquet output, returning an empty DataFrame if it is optional and missing."""
        return scan_stage(self.spark, self.path(output.folder), output.schema, required)

    def report(self, **findings: DataFrame) -> None:
        """Write small diagnostic tables under ``diagnostics/`` and log a preview of each."""

        def write(name: str) -> int:
            return write_parquet(findings[name], self.path(f"diagnostics/{name}"))

        for name, count in run_concurrently(self.spark, write, findings).items():
            if log.isEnabledFor(logging.INFO):
                log.info(
                    "%s (%d rows)\n%s",
                    name,
                    count,
                    to_markdown_table(self.finding(name), 30),
                )

    def finding(self, name: str) -> DataFrame:
        """Read a diagnostic table written by ``report``."""
        return self.spark.read.parquet(
            filesystem.escape_glob(self.path(f"diagnostics/{name}"))
        )
