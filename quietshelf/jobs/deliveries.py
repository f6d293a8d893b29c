"""Ingest delivered files and audit every skipped line."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quietshelf.analysis.ratings import compute_rating_moments
from quietshelf.cleaning.catalog import clean_books
from quietshelf.cleaning.community import clean_ratings
from quietshelf.jobs import outputs
from quietshelf.jobs.publish import save_master
from quietshelf.jobs.workspace import Workspace
from quietshelf.operators.shaping import stack
from quietshelf.sources.delimited import Delivery
from quietshelf.sources.inputs import LoadReport
from quietshelf.sources.layouts import CATALOG, RATINGS

log = logging.getLogger(__name__)


def save_file_audit(reports: Sequence[LoadReport], workspace: Workspace) -> None:
    """Quarantine the skipped lines and save the file audit as a finding."""
    audit, skipped_lines = map(stack, zip(*reports))
    quarantine = outputs.SKIPPED_LINES
    if skipped_count := workspace.save({quarantine: skipped_lines})[quarantine.name]:
        log.warning(
            "skipped %d lines; see %s", skipped_count, workspace.path(quarantine.folder)
        )
    workspace.report(file_audit=audit)


def audit_delivery(delivery: Delivery, workspace: Workspace) -> DataFrame:
    """Report rejected files, quarantine skipped lines, and return the per-file audit."""
    delivery.report_refused()
    save_file_audit([LoadReport(delivery.audit(), delivery.skipped_lines())], workspace)
    return workspace.finding("file_audit")


def save_delivered_catalog(delivery: Delivery, workspace: Workspace) -> DataFrame:
    """Clean the delivered catalog files and save them as a single books table."""
    workspace.save({outputs.BOOKS: clean_books(delivery.source(CATALOG))})
    return workspace.load(outputs.BOOKS)


def save_delivered_master(delivery: Delivery, workspace: Workspace) -> DataFrame:
    """Build and save the master dataset from the delivered catalog and rating files."""
    audit_delivery(delivery, workspace)
    community_ratings = compute_rating_moments(clean_ratings(delivery.source(RATINGS)))
    save_master(workspace, clean_books(delivery.source(CATALOG)), community_ratings)
    return workspace.load(outputs.MASTER)
