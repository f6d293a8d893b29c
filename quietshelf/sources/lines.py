"""Read text files into a table of numbered lines, even when a file is split across tasks."""

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    decode,
    encode,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    url_decode,
)

from quietshelf import schemas
from quietshelf.errors import MissingDataError
from quietshelf.functions.fields import (
    closes_quote,
    decode_line,
    has_unclosed_quote,
    split_fields,
)
from quietshelf.operators.joins import lookup
from quietshelf.operators.ranking import running_total
from quietshelf.operators.shaping import stack
from quietshelf.sources.layouts import LAYOUTS, Layout
from quietshelf.storage import filesystem
from quietshelf.storage.scratch import materialize

log = logging.getLogger(__name__)

# Quotes spanning more lines than this are treated as stray, and each line stays a separate record.
MAX_RECORD_LINES = 1000


def list_delivered_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Group a folder's file names by kind, and warn about files that match no layout."""
    names = filesystem.list_file_names(spark, folder)
    files_by_kind = {
        layout.kind: list(filter(layout.claims, names)) for layout in LAYOUTS
    }
    for name in sorted(set(names).difference(*files_by_kind.values())):
        if not name.startswith((".", "_")) and not name.endswith(".parquet"):
            log.warning(
                "ignoring %s/%s: its name fits no kind of delivered file", folder, name
            )
    return files_by_kind


def read_lines(
    spark: SparkSession, folder: str, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Read a folder's files as one row per line, numbered from 1 by file name and then position.

    An empty file gets a blank placeholder line with a negative ID, so that it is still tracked.
    """
    files_by_kind = list_delivered_files(spark, folder)
    files = [
        (layout.kind, name) for layout in layouts for name in files_by_kind[layout.kind]
    ]
    if not files:
        expected_sources = ", ".join(layout.source for layout in layouts)
        raise MissingDataError(
            f"{folder} holds no table and no delivered files for: {expected_sources}"
        )

    # Spark reports URI-encoded file names. Escape "+" so that it is not decoded as a space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    paths = {
        kind: [filesystem.escape_glob(f"{folder}/{name}") for name in names]
        for kind, names in files_by_kind.items()
    }
    scans = [
        spark.read.text(paths[kind]).select(
            lit(kind).alias("file_kind"),
            file_name.alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").cast("binary").alias("line_bytes"),
        )
        for kind in dict(files)
    ]

    # Each block is read sequentially by a single task, so its lines get consecutive positions.
    lines_with_position = stack(scans).withColumn(
        "position", monotonically_increasing_id()
    )
    lines = materialize(lines_with_position, "lines")
    block_keys = ["file_kind", "file_name", "block_start"]
    blocks = (
        lines.groupBy(block_keys)
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .withColumns({"delivery": lit(0), "block": struct(block_keys)})
    )
    offsets = running_total(
        blocks, "delivery", "block", col("lines"), "last_line"
    ).select(*block_keys, (col("last_line") - col("last_position")).alias("shift"))
    offsets = materialize(offsets, "blocks")
    numbered_lines = lines.join(offsets, block_keys).withColumn(
        "line_id", col("position") + col("shift")
    )

    placeholders = [
        {"line_id": -number, "file_kind": kind, "file_name": name, "line_bytes": b""}
        for number, (kind, name) in enumerate(files, start=1)
    ]
    empty_files = spark.createDataFrame(pa.Table.from_pylist(placeholders)).join(
        offsets, block_keys[:2], "anti"
    )
    return stack([numbered_lines, empty_files]).select(
        schemas.SOURCES["file_lines"].names
    )


def merge_multiline_records(
    lines: DataFrame, layout: Layout, widths: DataFrame
) -> DataFrame:
    """Reassemble records split by a quoted line break in one layout's ``read_lines`` output.

    A multiline record starts on a line with an odd quote count that opens a field, and ends on the
    next line with an odd quote count, which must close one. Two stray quotes look the same, so
    lines are not merged if any interior line, or every line, is already a complete record.
    ``widths`` gives the expected field count (``width``) for each ``file_name``.
    """
    if not layout.free_text:
        return lines
    text = decode_line(col("line_bytes"), layout.encoding)
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    unbalanced = lines.filter(quote_count % 2 == 1).select(
        "file_name",
        "line_id",
        has_unclosed_quote(text, layout.separator).alias("opens"),
        closes_quote(text, layout.separator).alias("closes"),
    )
    unbalanced = materialize(unbalanced, "unbalanced-lines")
    if unbalanced.filter("opens").isEmpty():
        return lines

    numbered = running_total(unbalanced, "file_name", "line_id", lit(1), "turn")
    starts = numbered.filter(col("opens") & ~col("closes")).select(
        "file_name", (col("turn") + 1).alias("turn"), col("line_id").alias("first_line")
    )
    spans = starts.join(numbered.filter("closes"), ["file_name", "turn"])
    fragments = spans.filter(
        col("line_id") - col("first_line") < MAX_RECORD_LINES
    ).select(
        "first_line",
        col("line_id").alias("last_line"),
        explode(sequence("first_line", "line_id")).alias("line_id"),
    )
    fragments = lines.join(materialize(fragments, "record-pieces"), "line_id")
    fragments = lookup(fragments, widths, "file_name")

    is_complete = size(split_fields(text, layout.separator)) == col("width")
    is_interior = ~col("line_id").isin(col("first_line"), col("last_line"))
    has_stray_quotes = bool_or(is_complete & is_interior) | bool_and(is_complete)
    # Latin-1 maps every byte to one character, so concatenating as text preserves any encoding.
    fragment = struct("line_id", decode("line_bytes", "ISO-8859-1").alias("text"))
    record = array_join(sort_array(collect_list(fragment))["text"], "\n")
    records = fragments.groupBy(
        "first_line", "last_line", "file_kind", "file_name"
    ).agg(
        encode(record, "ISO-8859-1").alias("line_bytes"),
        has_stray_quotes.alias("stray"),
    )
    records = materialize(records.filter(~col("stray")), "records")
    merged_line_ids = records.select(
        explode(sequence("first_line", "last_line")).alias("line_id")
    )
    merged_records = records.withColumnRenamed("first_line", "line_id").select(
        lines.columns
    )
    return lines.join(
        materialize(merged_line_ids, "merged-lines"), "line_id", "anti"
    ).unionByName(merged_records)
