"""Stage 1: profile the raw sources before cleaning."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from quietshelf import schemas
from quietshelf.errors import MissingDataError, QuietshelfError
from quietshelf.jobs import outputs
from quietshelf.jobs.deliveries import save_file_audit
from quietshelf.jobs.workspace import Workspace, run_concurrently
from quietshelf.operators.shaping import add_missing_columns, stack
from quietshelf.quality import profiling
from quietshelf.quality.numeric import describe_numeric
from quietshelf.sources.inputs import Inputs
from quietshelf.storage.scratch import materialize

log = logging.getLogger(__name__)

RAW_SOURCES = ("catalog_books", "community_books", "reader_ratings", "readers")


def _build_findings(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build previews and distributions for the available sources."""

    def select_sources(*names: str) -> dict[str, DataFrame]:
        return {name: sources[name] for name in names if name in sources}

    findings = {}
    if book_sources := select_sources("catalog_books", "community_books"):
        findings["first_records"] = profiling.preview_book_lists(book_sources)
    if numeric_sources := select_sources("catalog_books", "readers"):
        findings["numeric_profile"] = describe_numeric(numeric_sources)
    if "reader_ratings" in sources:
        findings["rating_histogram"] = profiling.rating_histogram(
            sources["reader_ratings"]
        )
    return findings


def explore_sources(inputs: Inputs, workspace: Workspace) -> dict[str, int]:
    """Profile the four raw sources, logging and skipping any that cannot be read.

    For text file sources, also save a per-file audit and the skipped lines.
    """

    def try_profile(name: str) -> DataFrame | None:
        try:
            return materialize(
                profiling.profile_sources({name: inputs.read(name)}), "profile"
            )
        except (QuietshelfError, PySparkException, Py4JJavaError) as error:
            log.error("cannot read source '%s': %s", name, error)
            return None

    results = run_concurrently(inputs.spark, try_profile, RAW_SOURCES)
    profiles = {
        name: profile for name, profile in results.items() if profile is not None
    }
    if not profiles:
        raise MissingDataError(f"none of the sources in {inputs.folder} can be read")

    if inputs.load_reports:
        save_file_audit(inputs.load_reports, workspace)
    row_counts = workspace.save({outputs.SOURCE_PROFILE: stack(profiles.values())})
    readable_sources = {
        name: add_missing_columns(inputs.read(name), schemas.SOURCES[name])
        for name in profiles
    }
    null_counts_df = profiling.null_counts(workspace.load(outputs.SOURCE_PROFILE))
    workspace.report(missing_values=null_counts_df, **_build_findings(readable_sources))
    return row_counts
