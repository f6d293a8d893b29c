"""Merge the catalog and community book sources into a single editions table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from quietshelf.jobs import outputs
from quietshelf.jobs.workspace import Workspace
from quietshelf.matching.editions import edition_records, unify_editions


def save_unified_list(
    catalog_df: DataFrame, community_df: DataFrame, workspace: Workspace
) -> dict[str, int]:
    """Overwrite the editions table and quarantine records with a null edition key."""
    records_df = edition_records(catalog_df, community_df)
    return workspace.save(
        {
            outputs.EDITIONS: unify_editions(records_df),
            outputs.RECORDS_WITHOUT_EDITION: records_df.filter(isnull("edition_key")),
        }
    )
