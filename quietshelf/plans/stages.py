"""Pipeline stages exposed as queries. Each first saves the inputs that its stage requires."""

from pyspark.sql import DataFrame, SparkSession

from quietshelf.analysis.dashboard import build_bi_extract
from quietshelf.analysis.reports import executive_summary
from quietshelf.jobs import clean, explore, export, outputs, publish
from quietshelf.jobs.stages import run_stages, build_stages
from quietshelf.jobs.workspace import Workspace
from quietshelf.operators.shaping import stack
from quietshelf.plans.datasets import Datasets
from quietshelf.rules import TOP_RATED_GEM_RULE, GemRule

RATINGS_BY_LANGUAGE_AND_AGE = """
    SELECT language, age_group,
           count(*) AS book_count,
           sum(rating_count) AS total_ratings,
           sum(rating_avg * rating_count) / sum(rating_count) AS avg_rating
    FROM books JOIN demographic_ratings USING (isbn)
    GROUP BY language, age_group
"""


def explore_raw_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the four raw sources; return each column's type, row count and missing count."""
    workspace = Workspace(spark, output_dir)
    explore.explore_sources(Datasets(spark, data_dir), workspace)
    return workspace.load(outputs.SOURCE_PROFILE)


def clean_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and save the catalog; return the saved books."""
    workspace = Workspace(spark, output_dir)
    clean.save_clean_catalog(Datasets(spark, data_dir), workspace)
    return workspace.load(outputs.BOOKS)


def clean_community_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and save the community data; return the input, valid and saved row counts."""
    workspace = Workspace(spark, output_dir)
    clean.save_clean_community(Datasets(spark, data_dir), workspace)
    return workspace.finding("community_counts")


def publish_book_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four tables and the master dataset; return their row and key counts."""
    tables = Datasets(spark, data_dir).tables
    workspace = Workspace(spark, output_dir)
    workspace.save({outputs.TABLE_SOURCES[name]: df for name, df in tables.items()})
    publish.publish_and_score(workspace)
    return publish.table_counts(workspace)


def publish_without_community(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish when only the catalog has been cleaned; return the catalog-only master dataset."""
    workspace = Workspace(spark, output_dir)
    workspace.save({outputs.BOOKS: Datasets(spark, data_dir).books})
    publish.publish_and_score(workspace)
    return workspace.load(outputs.MASTER)


def conform_declared_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the four tables with their declared schemas; return the demographic ratings."""
    workspace = Workspace(spark, output_dir)
    publish.store_declared_tables(workspace, Datasets(spark, data_dir).tables)
    return workspace.load(publish.DECLARED_TABLES["demographic_ratings"])


def query_published_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the four tables and query them with SQL for ratings by language and age group."""
    workspace = Workspace(spark, output_dir)
    publish.publish_tables(workspace, Datasets(spark, data_dir).tables)
    return publish.run_sql(workspace, RATINGS_BY_LANGUAGE_AND_AGE)


def analysis_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five reports and the briefing; return the executive summary."""
    data = Datasets(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    demographic_table = outputs.TABLES["demographic_ratings"]
    workspace.save({outputs.MASTER: data.master, demographic_table: data.demographics})
    export.write_reports(workspace)
    return executive_summary(workspace.load(outputs.MASTER))


def dashboard_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's three CSV tables; return the extract with its internal column names."""
    workspace = Workspace(spark, output_dir)
    workspace.save({outputs.MASTER: Datasets(spark, data_dir).master})
    export.export_dashboard(workspace)
    return build_bi_extract(workspace.load(outputs.MASTER))


def run_all_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all six stages in one output directory; return each output with its stage and size."""
    return run_stages(spark, data_dir, output_dir).drop("written_by_run")


def run_with_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: GemRule = TOP_RATED_GEM_RULE,
) -> DataFrame:
    """Run all six stages with the given gem thresholds; return the saved findings."""
    workspace = Workspace(spark, output_dir)
    run_stages(spark, data_dir, workspace.root, stages=build_stages(rule))
    return stack(map(workspace.load, outputs.FINDINGS))
