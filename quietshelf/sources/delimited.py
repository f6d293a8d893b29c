"""Parse batches of delimited files in which each file has its own header.

Parsing is parallelized by line rather than by file. Headers are found in one aggregation and
joined back to the lines, so a large file is spread across tasks instead of causing skew.
"""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    startswith,
    substr,
    transform,
    when,
)

from quietshelf import schemas
from quietshelf.functions.control import evaluate_once
from quietshelf.functions.fields import (
    decode_line,
    nullify_tokens,
    split_fields,
    unquote,
)
from quietshelf.functions.numbers import parse_integer
from quietshelf.functions.text import strip
from quietshelf.operators.joins import salted_lookup
from quietshelf.operators.shaping import drop_null_keys, stack
from quietshelf.sources.layouts import LAYOUTS, NULL_TOKENS, Layout
from quietshelf.sources.lines import read_lines, merge_multiline_records
from quietshelf.sources.tables import read_table, table_path
from quietshelf.storage import filesystem
from quietshelf.storage.scratch import materialize

log = logging.getLogger(__name__)


def _parse_fields(bytes_col: str, layout: Layout) -> Column:
    return split_fields(decode_line(col(bytes_col), layout.encoding), layout.separator)


class Delivery:
    """A batch of delimited input files, given as a DataFrame with the ``file_lines`` schema.

    Empty lines are ignored and the first non-empty line of each file is its header. Lines with
    more fields than the header are skipped; lines with fewer are padded with nulls.
    """

    def __init__(self, lines: DataFrame, layouts: Sequence[Layout] = LAYOUTS):
        self._layouts = layouts
        self._lines = lines.filter(
            col("file_kind").isin([layout.kind for layout in layouts])
        )
        non_empty_line_id = when(length("line_bytes") > 0, col("line_id"))
        file_stats = self._lines.groupBy("file_kind", "file_name").agg(
            F.min(non_empty_line_id).alias("header_id"),
            greatest(count(non_empty_line_id) - 1, lit(0)).alias("data_lines"),
        )
        files = materialize(file_stats, "files")
        candidates = self._lines.select("line_id", "line_bytes").toDF(
            "header_id", "header_bytes"
        )
        headers = files.join(
            candidates.join(files, "header_id", "semi"), "header_id", "left"
        )
        self._first_lines = materialize(headers, "headers")

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, layouts: Sequence[Layout] = LAYOUTS
    ) -> "Delivery":
        """Load the folder's ``file_lines`` table if it exists, otherwise its raw files."""
        if filesystem.exists(spark, table_path(folder, "file_lines")):
            return cls(read_table(spark, folder, "file_lines"), layouts)
        return cls(read_lines(spark, folder, layouts), layouts)

    def rejoined(self, layout: Layout) -> "Delivery":
        """Return this single-layout delivery with its multiline records merged."""
        field_counts = self.headers(layout).select("file_name", "width")
        lines = merge_multiline_records(self._lines, layout, field_counts)
        return self if lines is self._lines else Delivery(lines, [layout])

    def headers(self, layout: Layout) -> DataFrame:
        """Parse each file's header into its field count, column positions and missing columns."""
        names = transform(
            _parse_fields("header_bytes", layout), lambda f: strip(unquote(strip(f)))
        )
        without_bom = when(
            startswith("header_bytes", lit(b"\xef\xbb\xbf")),
            substr("header_bytes", lit(4)),
        ).otherwise(col("header_bytes"))
        expected_cols = lit(list(layout.columns))
        positions = transform(
            expected_cols, lambda name: array_position("names", name) - 1
        )
        missing_cols = sort_array(array_except(expected_cols, "names"))
        required_cols = lit(list(layout.required)).cast("array<string>")
        return (
            self._first_lines.filter(col("file_kind") == layout.kind)
            .withColumn("header_bytes", without_bom)
            .withColumn("names", coalesce(names, array()))
            .select(
                "file_name",
                "header_id",
                "data_lines",
                size("names").alias("width"),
                positions.alias("slots"),
                missing_cols.alias("absent_columns"),
                arrays_overlap(missing_cols, required_cols).alias("refused"),
            )
        )

    def _data_lines(self, layout: Layout) -> DataFrame:
        """Split data lines into fields. ``surplus`` is a line's field count minus the header's."""
        is_non_empty = length("line_bytes") > 0
        lines = self._lines.filter((col("file_kind") == layout.kind) & is_non_empty)
        return (
            salted_lookup(lines, self.headers(layout), "file_name")
            .filter(col("line_id") > col("header_id"))
            .withColumn("fields", evaluate_once(_parse_fields("line_bytes", layout)))
            .withColumn("surplus", size("fields") - col("width"))
        )

    def records(self, layout: Layout) -> DataFrame:
        """Parse accepted lines into typed rows with ``line_id`` and per-file ``absent_columns``."""
        columns = list(layout.columns.values())
        integer_cols = {
            field.name: parse_integer(col(field.name), field.dataType)
            for field in schemas.SOURCES[layout.source]
            if field.name in columns and field.dataType != schemas.TEXT
        }
        positions = {
            name: col("slots")[index].cast("int") for index, name in enumerate(columns)
        }
        return (
            self._data_lines(layout)
            .filter(~col("refused") & (col("surplus") <= 0))
            .withColumns(
                {name: get("fields", position) for name, position in positions.items()}
            )
            .withColumns({name: unquote(col(name)) for name in columns})
            .withColumns(
                {name: nullify_tokens(col(name), NULL_TOKENS) for name in columns}
            )
            .withColumns(integer_cols)
            .select("line_id", *columns, "absent_columns")
        )

    def source(self, layout: Layout) -> DataFrame:
        """Return the records ready for cleaning, with ``line_id`` renamed to ``source_order``."""
        return self.records(layout).withColumnRenamed("line_id", "source_order")

    @cached_property
    def _irregular_lines(self) -> DataFrame:
        """The few malformed or rejected lines, found in one pass for the audit and quarantine."""
        lines = stack(self._data_lines(layout) for layout in self._layouts)
        bad_lines = lines.filter(col("refused") | (col("surplus") != 0))
        return materialize(
            bad_lines.select(*self._lines.columns, "refused", "surplus"), "lines"
        )

    def skipped_lines(self) -> DataFrame:
        """Return the skipped lines with their original bytes and rejection reason."""
        reason = when(col("refused"), "refused_file").when(
            col("surplus") > 0, "long_line"
        )
        with_reason = self._irregular_lines.select(
            *self._lines.columns, reason.alias("reason")
        )
        return drop_null_keys(with_reason, "reason")

    def audit(self) -> DataFrame:
        """Report each file's loaded, skipped and padded line counts and its missing columns."""
        file_keys = ["file_kind", "file_name"]
        headers = stack(
            self.headers(layout).withColumn("file_kind", lit(layout.kind))
            for layout in self._layouts
        )
        malformed_counts = self._irregular_lines.groupBy(file_keys).agg(
            count_if(col("surplus") > 0).alias("long_lines"),
            count_if(col("surplus") < 0).alias("short_lines"),
        )
        loaded = when(col("refused"), 0).otherwise(
            col("data_lines") - col("long_lines")
        )
        return (
            headers.join(malformed_counts, file_keys, "left")
            .fillna(0)
            .select(
                *file_keys,
                "data_lines",
                loaded.alias("loaded_lines"),
                "long_lines",
                "short_lines",
                array_join("absent_columns", ",").alias("absent_columns"),
                "refused",
            )
        )

    def report_refused(self) -> int:
        """Log an error for each file missing a required column and return the file count."""
        rejected_count = 0
        for layout in filter(lambda layout: layout.required, self._layouts):
            for row in self.headers(layout).filter("refused").toLocalIterator():
                missing = ", ".join(
                    name for name in layout.required if name in row.absent_columns
                )
                log.error(
                    "refused %s file %s: no %s", layout.kind, row.file_name, missing
                )
                rejected_count += 1
        return rejected_count
