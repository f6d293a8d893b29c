"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from quietshelf.session import set_if_unset, temporary_defaults
from quietshelf.storage.scratch import short_lived_tables

# Without this, Spark retains corpus-sized shuffle files until garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    With Spark's 64 MB default, each task holds several copies of that size outside the JVM heap.
    """
    set_if_unset(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def pack_other_columns(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns except ``exclude`` into a struct to avoid name collisions."""
    return F.struct(
        *(df[f"`{name.replace('`', '``')}`"] for name in df.drop(*exclude).columns)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names."""
    names = df.select(struct.alias("result")).schema["result"].dataType.names
    packed = df.select(
        pack_other_columns(df, *names).alias("row"), struct.alias("result")
    )
    return packed.select("row.*", "result.*")


@contextmanager
def working_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Wrap ``short_lived_tables`` so that shuffle files are also cleaned up after each step."""
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF), short_lived_tables(
        spark
    ) as materialize:
        yield materialize
