"""Tests for pipeline stage outputs, failure handling and resume behavior."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from quietshelf import cli, schemas
from quietshelf.errors import MissingDataError, StageFailedError
from quietshelf.jobs import outputs, publish
from quietshelf.jobs.stages import STAGES, run_stages
from quietshelf.jobs.workspace import Workspace
from quietshelf.plans import stages
from quietshelf.plans.datasets import Datasets
from quietshelf.rules import GemRule
from tests.support import (
    assert_same_rows,
    query_expected_result,
    read_csv,
    collect_tuples,
    write_source,
    write_tables,
)

SEPARATELY_TESTED_OUTPUTS = (*outputs.TABLES.values(), *outputs.FINDINGS)
RESULT_OUTPUTS = [
    output
    for stage in STAGES
    for output in stage.outputs
    if output not in SEPARATELY_TESTED_OUTPUTS
]


@pytest.fixture(scope="module")
def finished_run(spark, awkward_dir, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("run")
    run_stages(spark, awkward_dir, str(output_dir))
    return output_dir


@pytest.fixture
def run_copy(finished_run, tmp_path) -> Path:
    return shutil.copytree(finished_run, tmp_path / "run")


def as_written(value):
    """Convert a non-float value to its CSV text, where null and empty strings are identical."""
    if isinstance(value, float):
        return value
    return (
        ""
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


def make_stages_failing_at(stage_number):
    def fail(inputs, workspace):
        raise OSError("made-up outage")

    return [
        replace(stage, job=fail) if stage.number == stage_number else stage
        for stage in STAGES
    ]


def get_run_ids_by_stage(summary_df):
    return dict(collect_tuples(summary_df.select("stage", "written_by_run")))


@pytest.mark.parametrize("output", RESULT_OUTPUTS, ids=lambda output: output.name)
def test_stored_output_matches_expected_rows(spark, awkward_dir, finished_run, output):
    expected = query_expected_result(awkward_dir, output.name)
    if output.schema is not None:
        actual_df = Workspace(spark, str(finished_run)).load(output)
        assert_same_rows(collect_tuples(actual_df), expected.fetchall())
        return
    double_mask = [data_type == "DOUBLE" for data_type in expected.types]
    actual_rows = [
        [
            float(text) if is_double and text else text
            for text, is_double in zip(row.values(), double_mask)
        ]
        for row in read_csv(finished_run / output.folder)
    ]
    tolerance = 0.0101 if "publisher" in output.name else 1e-9
    assert_same_rows(
        actual_rows,
        [list(map(as_written, row)) for row in expected.fetchall()],
        tolerance,
    )


def test_reports_have_expected_sort_order_and_headers(finished_run):
    gems = read_csv(finished_run / outputs.GEM_REPORT.folder)
    ratings = [float(gem["bc_rating"]) for gem in gems]
    assert ratings == sorted(ratings, reverse=True)
    header = list(read_csv(finished_run / outputs.EXTRACT.folder)[0])
    assert header[:2] == ["Book Key", "ISBN"]
    assert {"Is UK Publisher", "Rating Std Dev"} < set(header)
    briefing = (finished_run / outputs.BRIEFING_FILE).read_text(encoding="utf-8")
    assert briefing.count("## ") == 3 and "| PENGUIN |" in briefing


def test_run_writes_diagnostics(finished_run):
    assert {path.name for path in (finished_run / "diagnostics").iterdir()} >= {
        "first_records",
        "numeric_profile",
        "rating_histogram",
        "catalog_funnel",
        "community_counts",
        "age_groups",
        "book_statistics",
        "master_totals",
        "book_categories",
        "most_engaging_books",
    }


def test_diagnostics_include_book_statistics_and_largest_rating_gaps(
    spark, awkward_dir, finished_run
):
    workspace = Workspace(spark, str(finished_run))
    profile = query_expected_result(awkward_dir, "numeric_profile").filter(
        "source_name = 'community_ratings'"
    )
    assert_same_rows(
        collect_tuples(workspace.finding("book_statistics")), profile.fetchall()
    )
    for name in ("community_favorites", "catalog_favorites"):
        expected = query_expected_result(awkward_dir, "report_top_lists").filter(
            f"list_name = '{name}'"
        )
        actual_df = workspace.finding(name).select("title", "rating_difference")
        assert_same_rows(
            collect_tuples(actual_df), expected.select("item_name, score").fetchall()
        )


def test_new_session_can_query_published_tables(spark, awkward_dir, finished_run):
    workspace = Workspace(spark.newSession(), str(finished_run))
    users_df = publish.run_sql(workspace, "SELECT * FROM users")
    assert_same_rows(
        collect_tuples(users_df),
        query_expected_result(awkward_dir, "clean_readers").fetchall(),
    )


def test_resume_skips_completed_stages_and_runs_remaining(spark, awkward_dir, run_copy):
    def get_cleaned_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in run_copy.glob("cleaned/*/*")}

    with pytest.raises(
        StageFailedError, match="'publish' failed; 3 of 6 stages finished"
    ):
        run_stages(spark, awkward_dir, str(run_copy), stages=make_stages_failing_at(4))
    original_mtimes = get_cleaned_file_mtimes()

    summary_df = run_stages(spark, awkward_dir, str(run_copy), resume=True)
    assert get_run_ids_by_stage(summary_df) == {1: 2, 2: 2, 3: 2, 4: 3, 5: 3, 6: 3}
    assert get_cleaned_file_mtimes() == original_mtimes
    expected = query_expected_result(awkward_dir, "run_all_stages").fetchall()
    assert_same_rows(collect_tuples(summary_df.drop("written_by_run")), expected)


def test_resume_reruns_stage_with_incomplete_output(spark, awkward_dir, run_copy):
    (run_copy / outputs.EXTRACT.folder / "_SUCCESS").unlink()
    summary_df = run_stages(spark, awkward_dir, str(run_copy), resume=True)
    assert get_run_ids_by_stage(summary_df) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2}


def test_resume_reruns_stale_downstream_stages(spark, awkward_dir, run_copy):
    run_stages(spark, awkward_dir, str(run_copy), only=4)
    summary_df = run_stages(spark, awkward_dir, str(run_copy), resume=True)
    assert get_run_ids_by_stage(summary_df) == {1: 1, 2: 1, 3: 1, 4: 2, 5: 3, 6: 3}


def test_resume_restarts_when_inputs_change(spark, samples, run_copy):
    with pytest.raises(StageFailedError, match="'explore' failed; 0 of 6"):
        run_stages(
            spark,
            f"{samples}/sf0.001",
            str(run_copy),
            resume=True,
            stages=make_stages_failing_at(1),
        )


def test_fingerprint_changes_when_input_file_changes(spark, tmp_path):
    inputs = Datasets(spark, write_tables(tmp_path))
    original_fingerprint = inputs.fingerprint()
    assert inputs.fingerprint() == original_fingerprint
    write_source(tmp_path / "readers.parquet", "readers", [(1, None, "30")])
    assert inputs.fingerprint() != original_fingerprint


def test_resume_reruns_affected_stages_when_gem_thresholds_change(
    spark, awkward_dir, run_copy
):
    threshold_args = ["--min-rating", "3", "--max-reviews", "5000", "--min-votes", "10"]
    summary_path = str(run_copy / "summary")
    command = ["run", awkward_dir, str(run_copy), "--resume", "--save", summary_path]
    assert cli.main(command + threshold_args) == 0
    assert get_run_ids_by_stage(spark.read.parquet(summary_path)) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 2,
        6: 2,
    }

    gems = read_csv(run_copy / outputs.GEM_REPORT.folder)
    master_pdf = query_expected_result(awkward_dir, "master_dataset").df()
    expected_keys = set(
        master_pdf.query("bc_rating >= 3 and goodreads_review_count < 5000").book_key
    )
    assert {gem["book_key"] for gem in gems} == expected_keys
    assert len(expected_keys) > len(query_expected_result(awkward_dir, "hidden_gems"))
    categories = {gem["book_key"]: gem["book_category"] for gem in gems}
    assert categories.items() <= set(zip(master_pdf.book_key, master_pdf.book_category))
    assert set(categories.values()) > {"Hidden Gem"}

    metric_rows = read_csv(run_copy / outputs.EXECUTIVE_SUMMARY.folder)
    metrics = {row["metric"]: row["value"] for row in metric_rows}
    assert float(metrics["Hidden Gems Identified"]) == len(expected_keys)
    findings_df = Workspace(spark, str(run_copy)).load(outputs.LEADING_BOOKS)
    gem_count_df = findings_df.filter(
        "finding = 'hidden_gems' AND item = 'all'"
    ).select("value")
    assert collect_tuples(gem_count_df) == [(len(expected_keys),)]


@pytest.mark.parametrize(
    "flags, rule",
    [
        ("", GemRule(4.25, 1000, 15)),
        ("--min-votes 0", GemRule(4.25, 1000, 0)),
        ("--min-rating 4 --max-reviews 500 --min-votes 20", GemRule()),
    ],
)
def test_cli_thresholds_override_query_defaults(
    spark, finished_run, monkeypatch, flags, rule
):
    captured_stages = []
    monkeypatch.setattr(
        stages, "run_stages", lambda *_, stages: captured_stages.extend(stages)
    )
    command = [
        "query",
        "run_with_findings",
        "unread",
        str(finished_run),
        *flags.split(),
    ]
    assert cli.main(command) == 0
    assert [stage.settings for stage in captured_stages if stage.settings] == [
        repr(rule)
    ]


def test_run_loads_all_valid_csv_lines_and_quarantines_invalid_lines(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    for name in ("catalog_books", "community_books", "readers"):
        write_source(input_dir / f"{name}.parquet", name, [])
    # Synthetic malformed input: two stray quotes and a line with an extra field.
    lines = [
        '1;"0000000022;9',
        *["2;0000000011;8"] * 5000,
        '3;0000000022";7',
        "4;5;6;7",
    ]
    (input_dir / "ratings.csv").write_text(
        "\n".join(["User-ID;ISBN;Book-Rating", *lines])
    )

    row_counts = dict(
        collect_tuples(
            stages.run_all_stages(spark, str(input_dir), output_dir).drop("stage")
        )
    )
    assert row_counts["enriched_ratings"] == 5002
    skipped_df = Workspace(spark, output_dir).load(outputs.SKIPPED_LINES)
    assert collect_tuples(skipped_df.select("line_bytes", "reason")) == [
        (b"4;5;6;7", "long_line")
    ]
    assert "skipped 1 lines of 'reader_ratings'" in caplog.text


@pytest.mark.parametrize("stage", [1, 2, 3, 4, 5, 6])
def test_stage_fails_when_input_is_missing(spark, tmp_path, stage):
    with pytest.raises(StageFailedError) as exc_info:
        run_stages(spark, str(tmp_path / "nothing"), str(tmp_path / "out"), only=stage)
    assert isinstance(exc_info.value.__cause__, MissingDataError)


def test_reports_tolerate_missing_demographic_table(
    spark, awkward_dir, run_copy, caplog
):
    (run_copy / outputs.TABLES["demographic_ratings"].folder / "_SUCCESS").unlink()
    run_stages(spark, awkward_dir, str(run_copy), only=5)
    assert "demographic_ratings" in caplog.text
    assert read_csv(run_copy / outputs.AGE_GROUP_REPORT.folder) == []
    assert read_csv(run_copy / outputs.GEM_REPORT.folder)


def test_publishes_empty_tables_when_community_data_is_missing(
    spark, awkward_dir, tmp_path, caplog
):
    stages.publish_without_community(spark, awkward_dir, str(tmp_path))
    assert caplog.text.count("treating it as empty") == 3
    for name in ("users", "community_ratings", "demographic_ratings"):
        assert spark.table(name).isEmpty()
        assert (
            spark.read.parquet(f"{tmp_path}/tables/{name}").schema
            == outputs.TABLES[name].schema
        )


def test_profiling_skips_missing_and_unreadable_sources(spark, tmp_path, caplog):
    write_source(tmp_path / "readers.parquet", "readers", [(1, None, "30")])
    # Simulate a corrupt Parquet file.
    (tmp_path / "catalog_books.parquet").write_bytes(b"not parquet at all")
    profile_df = stages.explore_raw_data(spark, str(tmp_path))
    assert {row.source_name for row in profile_df.collect()} == {"readers"}
    assert caplog.text.count("cannot read source") == 3


def test_demographics_are_empty_when_user_id_column_is_missing(spark, tmp_path, caplog):
    input_dir = write_tables(tmp_path, readers=[(1, "uk", "30")])
    ratings = [(1, "0000000011", 8)] * 10
    path = tmp_path / "reader_ratings.parquet"
    write_source(path, "reader_ratings", ratings, without=["user_id"])
    row_counts = dict(collect_tuples(stages.clean_community_data(spark, input_dir)))
    assert (row_counts["community_ratings"], row_counts["demographic_ratings"]) == (
        1,
        0,
    )
    assert "no user id" in caplog.text


def test_declared_tables_have_unique_ids_and_same_load_timestamp(
    spark, awkward_dir, tmp_path
):
    demographics_df = stages.conform_declared_tables(spark, awkward_dir, str(tmp_path))
    expected = query_expected_result(awkward_dir, "demographic_ratings").fetchall()
    assert_same_rows(collect_tuples(demographics_df.drop("id", "created_at")), expected)
    assert demographics_df.select("id").dropna().distinct().count() == len(expected)

    tables = {
        name: spark.read.parquet(f"{tmp_path}/declared/{name}")
        for name in schemas.DECLARED
    }
    assert {name: df.schema for name, df in tables.items()} == schemas.DECLARED
    assert len({row.created_at for df in tables.values() for row in df.collect()}) == 1
    assert tables["users"].count() == Datasets(spark, awkward_dir).users.count()
    assert {row.page_count for row in tables["books"].collect()} == {
        10,
        250,
        2000,
        None,
    }


def test_cli_runs_end_to_end_from_csv_to_sql(spark, tmp_path, capsys):
    input_dir = tmp_path / "raw"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    catalog_csv = "title,average_rating,isbn,ratings_count\nTide,3.5,0000000011,9\n"
    (input_dir / "books.csv").write_text(catalog_csv)
    (input_dir / "community_books.csv").write_text(
        '"ISBN";"Book-Title"\n"0000000011";"Tide"\n'
    )
    (input_dir / "ratings.csv").write_text(
        "User-ID;ISBN;Book-Rating\n" + "1;0000000011;9\n" * 20
    )
    (input_dir / "readers.csv").write_bytes(
        b"User-ID;Location;Age\n1;k\xf6ln, germany;30\n"
    )

    assert cli.main(["run", str(input_dir), output_dir]) == 0
    assert [
        gem["isbn"] for gem in read_csv(Path(output_dir, outputs.GEM_REPORT.folder))
    ] == ["0000000011"]
    assert cli.main(["sql", output_dir, "SELECT location FROM users"]) == 0
    assert "köln, germany" in capsys.readouterr().out

    gems_path = str(tmp_path / "gems")
    assert (
        cli.main(
            [
                "query",
                "hidden_gems",
                str(input_dir),
                "--save",
                gems_path,
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert [gem["title"] for gem in read_csv(gems_path)] == ["Tide"]


def test_cli_returns_nonzero_exit_code_on_failure(spark, tmp_path):
    assert cli.main(["run", str(tmp_path / "nothing"), str(tmp_path / "out")]) == 1
