"""The end-to-end pipeline, from raw sources to dashboard, as six resumable stages."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

from quietshelf.errors import StageFailedError
from quietshelf.jobs import clean, explore, export, outputs, publish
from quietshelf.jobs.outputs import Output
from quietshelf.jobs.workspace import Workspace
from quietshelf.rules import GEM_RULE, GemRule
from quietshelf.sources.inputs import Inputs
from quietshelf.storage import filesystem
from quietshelf.storage.scratch import short_lived_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. ``job`` saves the ``outputs`` and returns their row counts by name.

    ``settings`` captures the stage's configuration. Changing it invalidates this stage and all
    downstream stages, even if the inputs are unchanged.
    """

    number: int
    name: str
    job: Callable[[Inputs, Workspace], dict[str, int]]
    outputs: tuple[Output, ...]
    settings: str = ""


def build_stages(rule: GemRule) -> tuple[Stage, ...]:
    """Build the six stages. ``rule`` affects hidden gem lists and counts, not book categories."""
    return (
        Stage(1, "explore", explore.explore_sources, (outputs.SOURCE_PROFILE,)),
        Stage(2, "catalog", clean.save_clean_catalog, (outputs.BOOKS,)),
        Stage(
            3,
            "community",
            clean.save_clean_community,
            (
                outputs.COMMUNITY_RATINGS,
                outputs.READERS,
                outputs.DEMOGRAPHIC_RATINGS,
                outputs.ENRICHED_RATINGS,
                outputs.BOOK_STATISTICS,
            ),
        ),
        Stage(
            4,
            "publish",
            lambda _, workspace: publish.publish_and_score(workspace),
            (*outputs.TABLES.values(), outputs.MASTER),
        ),
        Stage(
            5,
            "reports",
            lambda _, workspace: export.write_reports(workspace, rule),
            (
                outputs.UK_PUBLISHER_REPORT,
                outputs.COMPARISON_REPORT,
                outputs.GEM_REPORT,
                outputs.AGE_GROUP_REPORT,
                outputs.EXECUTIVE_SUMMARY,
                outputs.LEADING_BOOKS,
            ),
            repr(rule),
        ),
        Stage(
            6,
            "dashboard",
            lambda _, workspace: export.export_dashboard(workspace),
            (outputs.EXTRACT, outputs.EXTRACT_SUMMARY, outputs.EXTRACT_PUBLISHERS),
        ),
    )


STAGES = build_stages(GEM_RULE)


class StageJournal:
    """Per-stage checkpoints stored with the outputs: run number, inputs, settings and result."""

    def __init__(self, workspace: Workspace, stages: Sequence[Stage], inputs: Inputs):
        self._workspace = workspace
        self._inputs = {"folder": inputs.folder, "fingerprint": inputs.fingerprint()}
        self._notes = {stage: self._read(stage) for stage in stages}
        self._run = max(checkpoint["run"] for checkpoint in self._notes.values()) + 1

    def _path(self, stage: Stage) -> str:
        return self._workspace.path(f"journal/{stage.number}-{stage.name}.json")

    def _read(self, stage: Stage) -> dict:
        spark = self._workspace.spark
        path = self._path(stage)
        if filesystem.exists(spark, path):
            try:
                return json.loads(filesystem.read_text(spark, path))
            except json.JSONDecodeError:
                log.warning("%s was cut short; its stage counts as unfinished", path)
        return {"run": 0, "saved": None}

    def note(self, stage: Stage, row_counts: dict[str, int] | None) -> None:
        """Checkpoint a stage as started (``row_counts`` is ``None``) or completed by this run."""
        dependencies = self._inputs | {"settings": stage.settings}
        self._notes[stage] = {"run": self._run, "saved": row_counts, **dependencies}
        text = json.dumps(self._notes[stage])
        filesystem.write_text(self._workspace.spark, self._path(stage), text)

    def remaining(self) -> list[Stage]:
        """Return all stages starting at the first that is unfinished, stale or missing outputs."""
        stages, upstream_run = list(self._notes), 0
        for index, (stage, checkpoint) in enumerate(self._notes.items()):
            is_current = (
                checkpoint["saved"] is not None and checkpoint["run"] >= upstream_run
            )
            if not (is_current and all(map(self._workspace.holds, stage.outputs))):
                return stages[index:]
            dependencies = checkpoint.get("fingerprint"), checkpoint.get("settings")
            if dependencies != (self._inputs["fingerprint"], stage.settings):
                log.warning(
                    "stage '%s' ran on other inputs or settings; redoing it", stage.name
                )
                return stages[index:]
            upstream_run = checkpoint["run"]
        return []

    def summary(self) -> DataFrame:
        """Return one row per output of each completed stage."""
        entries = [
            struct(
                lit(name).alias("output_name"),
                lit(stage.number).alias("stage"),
                lit(count).cast("long").alias("row_count"),
                lit(checkpoint["run"]).alias("written_by_run"),
            )
            for stage, checkpoint in self._notes.items()
            for name, count in (checkpoint["saved"] or {}).items()
        ]
        return self._workspace.spark.tvf.inline(array(entries))


def run_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    only: int | None = None,
    resume: bool = False,
    stages: Sequence[Stage] = STAGES,
) -> DataFrame:
    """Run all stages in order, or ``only`` one, and return a summary of the workspace's outputs.

    With ``resume``, skip stages that an earlier run completed with the same input files and
    settings. The first failure aborts the run with a ``StageFailedError``.
    """
    if only is not None and only not in {stage.number for stage in stages}:
        raise ValueError(f"there is no stage {only}")
    inputs = Inputs(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    journal = StageJournal(workspace, stages, inputs)
    pending = journal.remaining() if resume else stages
    planned = [stage for stage in pending if only in (None, stage.number)]

    with short_lived_tables(spark):
        for completed_count, stage in enumerate(planned):
            log.info("stage %d: %s", stage.number, stage.name)
            journal.note(stage, None)
            try:
                row_counts = stage.job(inputs, workspace)
            except Exception as error:
                raise StageFailedError(
                    stage.name, completed_count, len(planned)
                ) from error
            journal.note(stage, row_counts)
    log.info(
        "%d of %d stages finished in %s", len(planned), len(planned), workspace.root
    )
    return journal.summary()
