"""Stages 2 and 3: clean the catalog and community data, and save the results."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from quietshelf import schemas
from quietshelf.analysis.findings import build_statistic_findings
from quietshelf.analysis.ratings import (
    demographic_ratings,
    summarize_votes,
    count_votes,
)
from quietshelf.cleaning import community
from quietshelf.cleaning.catalog import clean_books
from quietshelf.jobs import outputs
from quietshelf.jobs.workspace import Workspace
from quietshelf.operators.shaping import (
    add_missing_columns,
    metric_rows,
    drop_null_keys,
    stack,
)
from quietshelf.quality.audits import cleaning_funnel
from quietshelf.quality.numeric import describe_numeric
from quietshelf.quality.profiling import rating_histogram, value_frequencies
from quietshelf.sources.inputs import Inputs
from quietshelf.storage.scratch import materialize

log = logging.getLogger(__name__)


def save_clean_catalog(inputs: Inputs, workspace: Workspace) -> dict[str, int]:
    """Save one valid row per book, and report input, rejected and output row counts."""
    raw = inputs.read("catalog_books")
    row_counts = workspace.save({outputs.BOOKS: clean_books(raw)})
    workspace.report(catalog_funnel=cleaning_funnel(raw, workspace.load(outputs.BOOKS)))
    return row_counts


def _with_user_id(inputs: Inputs, name: str) -> DataFrame:
    df = inputs.read(name)
    if "user_id" not in df.columns:
        log.warning(
            "source '%s' has no user id, so the demographic ratings will be empty", name
        )
    return add_missing_columns(df, schemas.SOURCES[name])


def _community_counts(
    raw_books: DataFrame,
    all_votes: DataFrame,
    valid_votes: DataFrame,
    readers: DataFrame,
    row_counts: dict[str, int],
) -> DataFrame:
    total_count = F.count("*")
    explicit_count = F.sum(when(col("book_rating") > 0, col("votes")))
    saved_counts = {name: lit(count) for name, count in row_counts.items()}
    metric_specs = [
        (
            community.with_clean_isbn(raw_books),
            {"books_read": total_count, "books_valid": F.count("isbn_clean")},
        ),
        (
            all_votes,
            {"ratings_read": F.sum("votes"), "ratings_explicit": explicit_count},
        ),
        (
            valid_votes,
            {"ratings_valid": F.sum("votes"), "books_rated": count_distinct("isbn")},
        ),
        (
            readers,
            {
                "readers_read": total_count,
                "readers_uk": count_if("is_uk"),
                **saved_counts,
            },
        ),
    ]
    return stack(
        metric_rows(df, metrics, "long") for df, metrics in metric_specs
    ).fillna(0)


def save_clean_community(inputs: Inputs, workspace: Workspace) -> dict[str, int]:
    """Save the readers, the enriched ratings and both rating summaries, and report the counts."""
    raw_books = inputs.read("community_books")
    raw_ratings = _with_user_id(inputs, "reader_ratings")
    users = community.clean_users(_with_user_id(inputs, "readers"))

    # Materialize the vote counts once and reuse them for the statistics, histogram and totals.
    all_votes = materialize(
        count_votes(community.with_clean_isbn(raw_ratings)), "votes"
    )
    explicit_votes = community.filter_explicit_ratings(all_votes)
    valid_votes = drop_null_keys(explicit_votes, "isbn")
    row_counts = workspace.save(
        {
            outputs.COMMUNITY_RATINGS: summarize_votes(valid_votes),
            outputs.READERS: users,
            outputs.ENRICHED_RATINGS: community.enrich_ratings(raw_ratings, users),
        }
    )
    # Read back the saved output to avoid recomputing the join of ratings and readers.
    enriched = workspace.load(outputs.ENRICHED_RATINGS)
    row_counts |= workspace.save(
        {outputs.DEMOGRAPHIC_RATINGS: demographic_ratings(enriched)}
    )

    readers = workspace.load(outputs.READERS)
    per_book = workspace.load(outputs.COMMUNITY_RATINGS)
    workspace.report(
        community_counts=_community_counts(
            raw_books, all_votes, valid_votes, readers, row_counts
        ),
        explicit_ratings=rating_histogram(explicit_votes),
        book_statistics=describe_numeric({"community_ratings": per_book}),
        age_groups=value_frequencies({"age_group": readers}),
    )
    findings = build_statistic_findings(
        "book_statistics", workspace.finding("book_statistics")
    )
    workspace.save({outputs.BOOK_STATISTICS: findings.withColumn("stage", lit(3))})
    return row_counts
