"""Job output definitions and their paths within the output directory."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from quietshelf import schemas


@dataclass(frozen=True, eq=False)
class Output:
    """A job output: Parquet for downstream jobs if it has a schema, otherwise CSV for end users."""

    name: str
    folder: str
    schema: StructType | None = None


SOURCE_PROFILE = Output("explore_raw_data", "profile/columns", schemas.SOURCE_PROFILE)

BOOKS = Output("clean_catalog", "cleaned/books", schemas.BOOKS)
COMMUNITY_RATINGS = Output(
    "community_ratings", "cleaned/community_ratings", schemas.COMMUNITY_RATINGS
)
READERS = Output("clean_readers", "cleaned/readers", schemas.READERS)
DEMOGRAPHIC_RATINGS = Output(
    "demographic_ratings", "cleaned/demographic_ratings", schemas.DEMOGRAPHIC_RATINGS
)
ENRICHED_RATINGS = Output(
    "enriched_ratings", "cleaned/enriched_ratings", schemas.ENRICHED_RATINGS
)

# Maps each published table to the cleaned dataset it is loaded from.
TABLE_SOURCES = {
    "books": BOOKS,
    "community_ratings": COMMUNITY_RATINGS,
    "users": READERS,
    "demographic_ratings": DEMOGRAPHIC_RATINGS,
}
TABLES = {
    name: Output(name, f"tables/{name}", source.schema)
    for name, source in TABLE_SOURCES.items()
}
MASTER = Output("master_dataset", "tables/master", schemas.MASTER)

UK_PUBLISHER_REPORT = Output(
    "uk_publisher_performance", "reports/uk_publisher_performance"
)
COMPARISON_REPORT = Output("rating_comparison", "reports/rating_comparison")
GEM_REPORT = Output("hidden_gems", "reports/hidden_gems")
AGE_GROUP_REPORT = Output("age_group_preferences", "reports/age_group_preferences")
EXECUTIVE_SUMMARY = Output("analysis_reports", "reports/executive_summary")
BRIEFING_FILE = "reports/briefing.md"

EXTRACT = Output("dashboard_export", "dashboard/extract")
EXTRACT_SUMMARY = Output("extract_summary", "dashboard/summary")
EXTRACT_PUBLISHERS = Output("publisher_performance", "dashboard/publisher_performance")

BOOK_STATISTICS = Output(
    "book_statistics", "findings/book_statistics", schemas.FINDINGS
)
LEADING_BOOKS = Output("leading_books", "findings/leading_books", schemas.FINDINGS)
FINDINGS = (BOOK_STATISTICS, LEADING_BOOKS)

EDITIONS = Output("unified_book_list", "cleaned/editions", schemas.EDITIONS)
RECORDS_WITHOUT_EDITION = Output(
    "records_without_edition",
    "quarantine/records_without_edition",
    schemas.RECORDS_WITHOUT_EDITION,
)

SKIPPED_LINES = Output(
    "skipped_lines",
    "quarantine/lines",
    schemas.build_schema(schemas.SOURCES["file_lines"], reason=schemas.TEXT),
)
