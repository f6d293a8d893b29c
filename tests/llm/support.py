"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quietshelf.llm import tables
from tests.support import make_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vé", "dor", "an", "ix", "po", "ße"]

# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"row result group order number bytes _slice count key id label version digest".split(),
    *"origin language point cohort centre bucket start original identity a.b".split(),
]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: list | dict) -> DataFrame:
    """Build a documents DataFrame from a list of texts (IDs start at 0) or a dict keyed by ID."""
    pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_documents_df(spark, pairs)


def make_documents_df(spark: SparkSession, pairs) -> DataFrame:
    """Build a documents DataFrame from (ID, text) pairs; IDs may be duplicated or null."""
    rows = [(doc_id, text, "xx", "web", len(text or "")) for doc_id, text in pairs]
    return make_df(spark, tables.SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and upper-cased ``output_columns`` to test name collisions."""
    names = [*CONFLICTING_COLUMNS, *map(str.upper, output_columns)]
    return df.select("*", *(lit("mine").alias(name) for name in names))


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    names = [name.lower() for name in result.columns]
    assert len(names) == len(set(names))
    rows = result.select([f"`{name}`" for name in CONFLICTING_COLUMNS]).collect()
    assert {value for row in rows for value in row} == {"mine"}


def write_corpus(folder: Path, **rows_by_table: list) -> str:
    """Write the corpus tables to an input folder; omitted tables are written empty."""
    for name, schema in tables.SCHEMAS.items():
        df = make_df(SparkSession.active(), schema, rows_by_table.get(name, ()))
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def run_reference_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in tables.SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection.sql(statement)
