"""Read sources from an input folder of Parquet tables or delimited files."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, bit_xor, bool_and, xxhash64

from quietshelf import schemas
from quietshelf.errors import MissingColumnError
from quietshelf.sources.delimited import Delivery
from quietshelf.sources.layouts import CATALOG, LAYOUTS, Layout
from quietshelf.sources.lines import list_delivered_files, read_lines
from quietshelf.sources.tables import read_table, stored_columns, table_path
from quietshelf.storage import filesystem
from quietshelf.storage.scratch import short_lived_tables

log = logging.getLogger(__name__)

_LAYOUT_BY_SOURCE = {layout.source: layout for layout in LAYOUTS}


class LoadReport(NamedTuple):
    """The per-file audit and skipped lines from loading a source's delimited files."""

    audit: DataFrame
    skipped_lines: DataFrame


class Inputs:
    """Reader for a folder's sources. Prefers Parquet tables and falls back to delimited files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.load_reports: list[LoadReport] = []
        self._opened: dict[str, DataFrame] = {}

    def fingerprint(self) -> int:
        """Hash the paths, sizes and modification times of the four raw sources' files."""
        table_paths = [table_path(self.folder, source) for source in _LAYOUT_BY_SOURCE]
        paths = [path for path in table_paths if filesystem.exists(self.spark, path)]
        for file_names in list_delivered_files(self.spark, self.folder).values():
            paths += [f"{self.folder}/{name}" for name in file_names]
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([filesystem.escape_glob(path) for path in paths])
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files.agg(digest).first()[0] or 0

    def read(self, name: str) -> DataFrame:
        """Read a source with its declared types, omitting columns missing from the input.

        Raises ``MissingDataError`` if the source does not exist, and ``MissingColumnError`` if a
        required column is missing.
        """
        if name not in self._opened:
            layout = _LAYOUT_BY_SOURCE.get(name)
            if layout and not filesystem.exists(
                self.spark, table_path(self.folder, name)
            ):
                self._opened[name] = self._from_files(layout)
            else:
                self._opened[name] = self._from_table(name, layout)
        return self._opened[name]

    def _from_table(self, name: str, layout: Layout | None) -> DataFrame:
        df = read_table(self.spark, self.folder, name)
        actual_cols = {
            column.lower() for column in stored_columns(self.spark, self.folder, name)
        }
        required_cols = (
            [layout.columns[header] for header in layout.required] if layout else []
        )
        if missing_cols := [
            column for column in required_cols if column not in actual_cols
        ]:
            raise MissingColumnError(
                f"source '{name}' has no column {', '.join(missing_cols)}"
            )
        return df.drop(*(set(df.columns) - actual_cols))

    def _from_files(self, layout: Layout) -> DataFrame:
        """Materialize parsed records, as most jobs reread a source, and discard the raw lines."""
        with short_lived_tables(self.spark) as persist:
            lines = read_lines(self.spark, self.folder, [layout])
            delivery = Delivery(lines, [layout]).rejoined(layout)
            records = persist(self._records(delivery, layout), layout.source)
            skipped = persist(delivery.skipped_lines(), "skipped-lines")
            self.load_reports.append(
                LoadReport(persist(delivery.audit(), "audit"), skipped)
            )
        if count := skipped.count():
            log.warning(
                "skipped %d lines of '%s' that have too many fields",
                count,
                layout.source,
            )
        return records

    @staticmethod
    def _records(delivery: Delivery, layout: Layout) -> DataFrame:
        if delivery.report_refused():
            required = " and ".join(layout.required)
            raise MissingColumnError(
                f"every file of source '{layout.source}' needs {required}"
            )

        missing_flags = delivery.headers(layout).agg(
            *(
                bool_and(array_contains("absent_columns", header))
                for header in layout.columns
            )
        )
        missing = {
            name
            for name, flag in zip(layout.columns.values(), missing_flags.first())
            if flag
        }
        columns = [
            name for name in schemas.SOURCES[layout.source].names if name not in missing
        ]
        # Only the catalog rules distinguish a column missing from a file from a null value.
        metadata_cols = ["absent_columns"] if layout is CATALOG else []
        return delivery.source(layout).select(*columns, *metadata_cols)
