"""Stage 4: publish the cleaned datasets as SQL tables and build the master dataset."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from quietshelf import schemas
from quietshelf.analysis.master import sort_by_engagement, master_dataset
from quietshelf.jobs import outputs
from quietshelf.jobs.outputs import Output
from quietshelf.jobs.workspace import Workspace
from quietshelf.operators.shaping import conform_columns, stack
from quietshelf.quality.profiling import coverage_counts, value_frequencies

# Expected primary key columns for each table.
_KEYS = {
    "books": ["book_key"],
    "community_ratings": ["isbn"],
    "users": ["user_id"],
    "demographic_ratings": ["isbn", "age_group"],
    "master": ["book_key"],
}

_QUERYABLE = outputs.TABLES | {"master": outputs.MASTER}

DECLARED_TABLES = {
    name: Output(name, f"declared/{name}", schema)
    for name, schema in schemas.DECLARED.items()
}


def publish_tables(workspace: Workspace, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite published tables and register them as temp views."""
    workspace.save({outputs.TABLES[name]: df for name, df in tables.items()})
    open_tables(workspace)


def open_tables(workspace: Workspace) -> None:
    """Register the workspace's published tables and master dataset as session temp views."""
    for name, output in _QUERYABLE.items():
        if workspace.holds(output):
            workspace.load(output).createOrReplaceTempView(name)
        else:
            workspace.spark.catalog.dropTempView(name)


def run_sql(workspace: Workspace, sql: str) -> DataFrame:
    """Run arbitrary SQL against the workspace's published tables."""
    open_tables(workspace)
    return workspace.spark.sql(sql)


def save_master(
    workspace: Workspace, books_df: DataFrame, community_df: DataFrame
) -> dict[str, int]:
    """Build and save the master dataset, sorted by descending engagement."""
    master_df = master_dataset(books_df, community_df)
    return workspace.save({outputs.MASTER: sort_by_engagement(master_df)})


def publish_and_score(workspace: Workspace) -> dict[str, int]:
    """Publish the cleaned datasets, then save the master dataset and report its diagnostics.

    The cleaned catalog is required. Any other missing dataset is published as an empty table.
    """
    cleaned_tables = {
        name: workspace.load(source, required=source is outputs.BOOKS)
        for name, source in outputs.TABLE_SOURCES.items()
    }
    publish_tables(workspace, cleaned_tables)
    books_df = workspace.load(outputs.TABLES["books"])
    community_df = workspace.load(outputs.TABLES["community_ratings"])
    row_counts = save_master(workspace, books_df, community_df)

    master_df = workspace.load(outputs.MASTER)
    master_df.createOrReplaceTempView("master")
    coverage_conditions = {
        "books": lit(True),
        "rated_books": isnotnull("bc_rating"),
        "uk_books": col("is_uk_publisher"),
    }
    display_columns = (
        "title",
        "authors",
        "goodreads_rating",
        "bc_rating",
        "engagement_score",
    )
    workspace.report(
        master_totals=coverage_counts(master_df, coverage_conditions),
        book_categories=value_frequencies({"book_category": master_df}),
        most_engaging_books=sort_by_engagement(master_df)
        .limit(10)
        .select(*display_columns),
    )
    return row_counts


def table_counts(workspace: Workspace) -> DataFrame:
    """Count rows and distinct keys per published table; a mismatch means null or duplicate keys."""
    return stack(
        workspace.load(output).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(*_KEYS[name]).alias("key_count"),
        )
        for name, output in _QUERYABLE.items()
    )


def conform_table(df: DataFrame, schema: StructType, loaded_at: datetime) -> DataFrame:
    """Conform ``df`` to ``schema``, adding the load timestamp and, if declared, a unique ``id``."""
    metadata_columns = {
        "created_at": lit(loaded_at),
        "id": monotonically_increasing_id(),
    }
    return conform_columns(df.withColumns(metadata_columns), schema)


def store_declared_tables(
    workspace: Workspace,
    tables: Mapping[str, DataFrame],
    loaded_at: datetime | None = None,
) -> dict[str, int]:
    """Save tables with their declared warehouse schemas and a shared load timestamp."""
    loaded_at = loaded_at or datetime.now(UTC)
    return workspace.save(
        {
            DECLARED_TABLES[name]: conform_table(df, schemas.DECLARED[name], loaded_at)
            for name, df in tables.items()
        }
    )
