"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quietshelf.errors import QuietshelfError
from quietshelf.storage import filesystem

_short_lived_folders: ContextVar[list[str]] = ContextVar("short_lived_folders")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise QuietshelfError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quietshelf-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path on shared storage, without creating the folder."""
    return f"{_shared_folder(spark)}/quietshelf-{label}-{uuid4().hex}"


def _make_folder(spark: SparkSession, label: str, owner: list[str]) -> str:
    folder = new_folder(spark, label)
    filesystem.make_temporary_folder(spark, folder)
    owner.append(folder)
    return folder


def working_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage with the same lifetime as a scratch table."""
    return _make_folder(spark, label, _short_lived_folders.get([]))


def _store(
    rows: DataFrame, label: str, spark: SparkSession, owner: list[str]
) -> DataFrame:
    folder = _make_folder(spark, label, owner)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(filesystem.escape_glob(folder))


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write rows to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, so losing an executor recomputes one step instead of the whole job.
    Unlike a cache, the table also has a known size, which Spark uses to plan broadcast joins.
    It is deleted when the enclosing ``short_lived_tables`` block exits, or on application exit if
    there is none. If ``spark`` is given, the table is read in that session.
    """
    return _store(rows, label, spark or rows.sparkSession, _short_lived_folders.get([]))


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the scratch tables created in this block on exit, so that they do not accumulate.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    outer_folders = _short_lived_folders.get([])
    folders = []
    token = _short_lived_folders.set(folders)
    try:
        yield lambda rows, label: _store(rows, label, spark, outer_folders)
    finally:
        _short_lived_folders.reset(token)
        for folder in folders:
            filesystem.release_temporary_folder(spark, folder)
