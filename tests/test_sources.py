"""Tests for reading source files and tables and writing results."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from quietshelf import schemas
from quietshelf.cleaning.catalog import clean_books
from quietshelf.cleaning.community import clean_users
from quietshelf.errors import MissingColumnError, MissingDataError, QuietshelfError
from quietshelf.jobs import outputs
from quietshelf.jobs.workspace import Workspace
from quietshelf.plans import deliveries
from quietshelf.sources.delimited import read_lines
from quietshelf.sources.inputs import Inputs
from quietshelf.sources.keyed_table import KeyedTable
from quietshelf.sources.sinks import write_csv
from quietshelf.storage.scratch import materialize, new_folder, short_lived_tables
from tests.awkward import FILES, file_lines
from tests.support import (
    assert_same_rows,
    query_expected_result,
    make_df,
    read_csv,
    collect_tuples,
    write_source,
)


@pytest.fixture(scope="module")
def delivery_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery") / "week [1]"
    input_dir.mkdir()
    for (_, name), lines in FILES.items():
        (input_dir / name).write_bytes(b"".join(line + b"\r\n" for line in lines))
    return str(input_dir)


def test_directory_and_table_inputs_produce_same_lines(spark, delivery_dir):
    assert_same_rows(collect_tuples(read_lines(spark, delivery_dir)), file_lines())


def test_directory_and_table_inputs_produce_same_master(
    spark, delivery_dir, awkward_dir
):
    master_df = deliveries.raw_files_to_master(spark, delivery_dir)
    assert_same_rows(
        collect_tuples(master_df),
        query_expected_result(awkward_dir, "raw_files_to_master").fetchall(),
    )


def test_read_lines_preserves_order_across_partitions(cluster_like, tmp_path):
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    lines = [b"line %d" % number for number in range(1, 6001)]
    (tmp_path / "ratings-1.csv").write_bytes(b"\n".join(lines[:5000]))
    (tmp_path / "ratings-2 (late).csv.gz").write_bytes(
        gzip.compress(b"\n".join(lines[5000:]))
    )
    rows = read_lines(cluster_like, str(tmp_path)).orderBy("line_id").collect()
    assert [(row.line_id, row.line_bytes) for row in rows] == list(
        enumerate(lines, start=1)
    )
    assert rows[-1].file_name == "ratings-2 (late).csv.gz"


def test_read_tolerates_bom_and_malformed_lines(spark, tmp_path):
    # Synthetic malformed input: invalid UTF-8 and stray quotes.
    lines = [b"\xef\xbb\xbfisbn,title", b"01,Caf\xe9", b'02,"never closed', b'03,"a"b"']
    rows = [(n, "catalog", "catalog.csv", line) for n, line in enumerate(lines)]
    write_source(tmp_path / "file_lines.parquet", "file_lines", rows)
    catalog_df = deliveries.read_catalog_files(spark, str(tmp_path))
    assert sorted(row.isbn for row in catalog_df.collect()) == ["01", "02", "03"]


def test_read_handles_multiline_fields_and_stray_quotes(spark, tmp_path):
    expected_titles = {
        '"Two\nlines"': "Two\nlines",
        '5" disk': '5" disk',
        '"Море, ""ebb""\n\nand ""flow""\n"': 'Море, "ebb"\n\nand "flow"\n',
        '"never closed': '"never closed',
        "Plain": "Plain",
        '"Last\none"': "Last\none",
    }
    text = "title,isbn\n" + "".join(
        f"{field},{n}\n" for n, field in enumerate(expected_titles)
    )
    (tmp_path / "catalog.csv").write_bytes(text.encode())
    catalog_df = (
        Inputs(spark, str(tmp_path)).read("catalog_books").orderBy("source_order")
    )
    assert collect_tuples(catalog_df.select("isbn", "title")) == [
        (str(n), title) for n, title in enumerate(expected_titles.values())
    ]


@pytest.mark.parametrize("sound_lines", [0, 3, 5000])
def test_records_between_stray_quotes_are_not_merged(spark, tmp_path, sound_lines):
    # Synthetic malformed input.
    lines = ["title,isbn", '"Opens,1', *["Plain,2"] * sound_lines, 'Closes",3']
    (tmp_path / "catalog.csv").write_text("\n".join(lines))
    assert Inputs(spark, str(tmp_path)).read("catalog_books").count() == sound_lines + 2


def test_audit_reports_empty_files_and_nonstandard_file_names(spark, tmp_path, caplog):
    (tmp_path / "ratings_2.csv").touch()
    (tmp_path / "Ratings_3.CSV").write_text(
        "User-ID;ISBN;Book-Rating\n1;0000000011;9\n"
    )
    (tmp_path / "ratings_4.txt").write_text("User-ID;ISBN;Book-Rating\n")
    audit_df = deliveries.file_load_audit(spark, str(tmp_path))
    actual_df = audit_df.select(
        "file_name", "loaded_lines", "absent_columns", "refused"
    )
    assert sorted(collect_tuples(actual_df)) == [
        ("Ratings_3.CSV", 1, "", False),
        ("ratings_2.csv", 0, "Book-Rating,ISBN,User-ID", True),
    ]
    assert "refused ratings file ratings_2.csv" in caplog.text
    assert "ratings_4.txt: its name fits no kind" in caplog.text


def test_audit_quarantines_skipped_lines_and_logs_rejected_files(
    spark, awkward_dir, tmp_path, caplog
):
    audit_rows = deliveries.file_load_audit(spark, awkward_dir, str(tmp_path)).collect()
    skipped_lines = collect_tuples(
        Workspace(spark, str(tmp_path)).load(outputs.SKIPPED_LINES)
    )
    assert (
        len(skipped_lines)
        == sum(row.data_lines - row.loaded_lines for row in audit_rows)
        == 5
    )
    assert {line[:4] for line in skipped_lines} <= set(file_lines())
    assert sorted(
        record.message for record in caplog.records if record.levelname == "ERROR"
    ) == [
        "refused community_books file community_books-b.csv: no ISBN",
        "refused ratings file ratings-c.csv: no Book-Rating",
    ]


def test_missing_optional_columns_use_defaults(spark, tmp_path):
    missing_columns = set(schemas.CATALOG_RECORD.names) - {"isbn"}
    book = {"source_order": 1, "isbn": "0000000011"}
    write_source(
        tmp_path / "catalog_books.parquet",
        "catalog_books",
        [book],
        without=missing_columns,
    )
    write_source(
        tmp_path / "readers.parquet", "readers", [(1,)], without=["age", "location"]
    )
    inputs = Inputs(spark, str(tmp_path))
    assert collect_tuples(clean_books(inputs.read("catalog_books"))) == [
        ("0000000011", "0000000011", *[None] * 6, "Unknown", None, False)
    ]
    users_df = clean_users(inputs.read("readers"))
    assert collect_tuples(users_df) == [(1, None, None, "Unknown", "Unknown", False)]


def test_missing_sources_and_required_columns_raise_descriptive_errors(spark, tmp_path):
    write_source(
        tmp_path / "reader_ratings.parquet",
        "reader_ratings",
        [],
        without=["book_rating"],
    )
    (tmp_path / "community_books.csv").write_text("Book-Title\nTide\n")
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(MissingColumnError, match="reader_ratings.*book_rating"):
        inputs.read("reader_ratings")
    with pytest.raises(MissingColumnError, match="community_books.*ISBN"):
        inputs.read("community_books")
    for name in ("catalog_books", "book_genres"):
        with pytest.raises(MissingDataError, match=name):
            inputs.read(name)


def test_write_csv_preserves_special_characters_and_overwrites_output(spark, tmp_path):
    texts = ["a,b", 'say "hi"', " padded\t", "007", "Море", "\\", "#1"]
    texts += ["one\ntwo", "one\r\ntwo", "cr\r"]
    df = make_df(spark, "text string, number int", [(text, 1) for text in texts])
    assert write_csv(df.orderBy("text"), str(tmp_path / "out")) == len(texts)
    assert [row["text"] for row in read_csv(tmp_path / "out")] == sorted(texts)

    assert write_csv(df.filter("number = 0"), str(tmp_path / "out")) == 0
    assert [part.read_text() for part in tmp_path.glob("out/part-*")] == [
        "text,number\n"
    ]


def test_scratch_tables_use_checkpoint_dir_and_scoped_tables_are_cleaned_up(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3), "numbers"))
    with short_lived_tables(spark) as retain:
        scoped_file = get_first_input_file(materialize(spark.range(3), "numbers"))
        retained_file = get_first_input_file(retain(spark.range(3), "numbers"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_file.is_relative_to(urlparse(checkpoint_dir).path)
    assert (
        unscoped_file.exists() and retained_file.exists() and not scoped_file.exists()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(QuietshelfError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=context), "run")


class TestKeyedTable:
    SCHEMA = schemas.build_schema(key=schemas.TEXT, total=schemas.LONG)

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["key"], compact_after=2)
        table.start_from(self.rows(table, a=1, b=1))
        return table

    def rows(self, table, **totals):
        return make_df(table.spark, self.SCHEMA, totals.items())

    def test_compaction_preserves_upserts_and_deletes(self, table):
        table.upsert(self.rows(table, a=2, c=2))
        table.upsert(self.rows(table, b=0, c=3), keep=col("total") > 0)
        table.upsert(self.rows(table, d=4))
        assert len(list(Path(table.path).glob("snapshot-*"))) == 2
        assert dict(collect_tuples(table.read())) == {"a": 2, "c": 3, "d": 4}
        assert dict(collect_tuples(table.read(version=1))) == {"a": 2, "b": 1, "c": 2}

    def test_vacuum_removes_only_superseded_versions_written_by_same_instance(
        self, table
    ):
        reopened_table = KeyedTable(
            table.spark, table.path, self.SCHEMA, ["key"], compact_after=2
        )
        for total in range(5):
            reopened_table.upsert(self.rows(table, a=total))
            reopened_table.vacuum()
        remaining_dirs = {
            path.name.replace("000000000", "") for path in Path(table.path).iterdir()
        }
        assert remaining_dirs == {f"snapshot-{n}" for n in (0, 2, 4)} | {
            f"changes-{n}" for n in (2, 3, 4, 5)
        }
        assert dict(collect_tuples(table.read())) == {"a": 4, "b": 1}

    def test_add_is_idempotent_for_same_version(self, table):
        for _ in range(2):
            table.add(self.rows(table, a=5, c=5), version=1)
        assert dict(collect_tuples(table.read())) == {"a": 6, "b": 1, "c": 5}

    def test_failed_write_leaves_table_unchanged(self, table):
        failing_df = table.read().withColumn(
            "total", raise_error("disk full").cast("long")
        )
        with pytest.raises(PySparkException):
            table.upsert(failing_df)
        assert (table.version(), dict(collect_tuples(table.read()))) == (
            0,
            {"a": 1, "b": 1},
        )
