"""Stages 5 and 6: build the reports and dashboard export from the saved master dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quietshelf.analysis import dashboard, reports
from quietshelf.analysis.findings import build_ranking_findings
from quietshelf.jobs import outputs
from quietshelf.jobs.workspace import Workspace, run_concurrently, to_markdown_table
from quietshelf.rules import GEM_RULE, GemRule
from quietshelf.storage import filesystem


def _write_briefing(workspace: Workspace, sections: dict[str, DataFrame]) -> None:
    """Write a Markdown briefing with the first ten rows of each section."""
    spark = workspace.spark
    tables = run_concurrently(
        spark, lambda heading: to_markdown_table(sections[heading], 10), sections
    )
    body = "\n".join(f"## {heading}\n\n{table}\n" for heading, table in tables.items())
    filesystem.write_text(
        spark, workspace.path(outputs.BRIEFING_FILE), f"# Briefing\n\n{body}"
    )


def _save_top_k_lists(workspace: Workspace, rankings: list[reports.TopKList]) -> None:
    """Save the top-k lists as findings and report them with titles and candidate counts."""
    workspace.save(
        {
            outputs.LEADING_BOOKS: build_ranking_findings(rankings).withColumn(
                "stage", lit(5)
            )
        }
    )
    counts_df = workspace.load(outputs.LEADING_BOOKS).filter(
        col("measure") == "book_count"
    )
    rating_gap = col("rating_gap").alias("rating_difference")
    display_columns = ("title", "authors", "goodreads_rating", "bc_rating", rating_gap)
    workspace.report(
        list_candidates=counts_df.select(
            "finding", col("value").cast("long").alias("book_count")
        ),
        **{
            ranking.name: ranking.leaders().select(*display_columns)
            for ranking in rankings
        },
    )


def write_reports(workspace: Workspace, rule: GemRule = GEM_RULE) -> dict[str, int]:
    """Write the five CSV reports, a one-page briefing, and the top rating gaps and hidden gems.

    If the demographic table is missing, the age group report is written with no rows.
    """
    master_df = workspace.load(outputs.MASTER)
    demographics_df = workspace.load(
        outputs.TABLES["demographic_ratings"], required=False
    )
    summary_df = reports.executive_summary(master_df, rule)
    publishers_df = reports.uk_publisher_performance(master_df)
    gems_df = reports.hidden_gems(master_df, rule)
    row_counts = workspace.save(
        {
            outputs.UK_PUBLISHER_REPORT: publishers_df,
            outputs.COMPARISON_REPORT: reports.rating_comparison(master_df),
            outputs.GEM_REPORT: gems_df,
            outputs.AGE_GROUP_REPORT: reports.age_group_preferences(demographics_df),
            outputs.EXECUTIVE_SUMMARY: summary_df,
        }
    )
    top_gems_df = gems_df.select(
        "title", "authors", "bc_rating", "goodreads_review_count"
    )
    _write_briefing(
        workspace,
        {
            "Summary": summary_df,
            "Leading UK publishers": publishers_df,
            "Leading gems": top_gems_df,
        },
    )
    _save_top_k_lists(workspace, reports.build_opportunity_lists(master_df, rule))
    return row_counts


def export_dashboard(workspace: Workspace) -> dict[str, int]:
    """Write the BI extract, its summary and publisher metrics as CSV with display labels."""
    extract_df = dashboard.build_bi_extract(workspace.load(outputs.MASTER))
    exports = {
        outputs.EXTRACT: extract_df,
        outputs.EXTRACT_SUMMARY: dashboard.extract_summary(extract_df),
        outputs.EXTRACT_PUBLISHERS: dashboard.publisher_performance(extract_df),
    }
    return workspace.save(
        {output: dashboard.with_display_labels(df) for output, df in exports.items()}
    )
