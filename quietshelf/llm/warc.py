"""Write web pages as WARC archives, and read archives in parallel byte ranges.

A task cannot locate the first record in its range on its own, because a payload may embed whole
records. It therefore emits every candidate record offset, along with the offset at which that
candidate's chain of successors exits the range. Pointer jumping from the start of each file then
finds the valid chain in O(log n) iterations for n ranges, and only that chain is read.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    least,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha1,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quietshelf.errors import QuietshelfError
from quietshelf.functions.control import let
from quietshelf.llm.frames import working_tables
from quietshelf.operators.joins import lookup, repartition_across_tasks
from quietshelf.storage import filesystem
from quietshelf.storage.scratch import materialize

# Constants defined by the WARC 1.1 standard and RFC 4648.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BLANK_LINE = b"\r\n\r\n"

_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_HEADER = re.compile(_MAGIC.pattern + rb"((?:(?:[\w-]+:|[ \t])[^\r\n]*+\r\n)++)\r\n")
_FIELD = re.compile(rb"([\w-]+):((?:[^\r]++|\r\n[ \t])*+)\r\n")
_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r$")
_MAX_HEADER_BYTES = 1 << 20

_RECORDS = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)


class BrokenArchiveError(QuietshelfError):
    """Raised when an archive's chain of valid records ends before the end of the file."""


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC files."""

    def hex_to_base32(digest: Column) -> Column:
        chunks = (
            conv(substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        )
        digits = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
        return translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)

    return let(sha1(payload), hex_to_base32)


def _record_id(page_id: Column, digest: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's ID without a join."""
    name_hash = md5(concat_ws(" ", page_id.cast("string"), digest))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_headers(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block with its terminating blank line, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), lit(v).cast("string")) for name, v in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _format_record(captured_at: datetime) -> Column:
    html = col("html")
    digest = col("digest")
    original_id = col("original")
    is_revisit = original_id.isNotNull()
    http_head = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length(html),
        },
    )
    body = when(is_revisit, "").otherwise(html)
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id"), digest),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original_id, digest)),
        "Page-ID": col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_head) + octet_length(body),
    }
    return concat(_format_headers("WARC/1.1", fields), http_head, body)


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one uncompressed record per (``page_id``, ``url``, ``html``) row to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is stored as a response, and the others as revisit records that refer to it.
    ``page_id`` is written to the ``Page-ID`` header.

    Null HTML is written as an empty payload, and payloads are never split across records. A null
    URL is written as ``about:blank``, and line breaks in URLs are percent-encoded. Null IDs sort
    lowest. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    html = coalesce("html", lit(""))
    digest = payload_digest(html.cast("binary"))
    pages = pages.select("page_id", "url", html.alias("html"), digest.alias("digest"))
    with working_tables(pages.sparkSession):
        large_pages = pages.where(octet_length("html") >= min_revisit_bytes)
        digests = materialize(large_pages.select("page_id", "digest"), "payloads")
        originals = digests.groupBy("digest").agg(F.max("page_id").alias("original"))
        revisits = lookup(digests, originals, "digest").where(
            "NOT page_id <=> original"
        )
        join_key = concat_ws(" ", col("page_id").cast("string"), "digest").alias(
            "identity"
        )
        revisits = materialize(
            revisits.select(join_key, "original").distinct(), "revisits"
        )
        marked_pages = lookup(pages.select("*", join_key), revisits, "identity", "left")
        records = marked_pages.select(_format_record(captured_at or datetime.now(UTC)))
        records.write.text(path, lineSep=_BLANK_LINE.decode())


def _open_archive(uri: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _next_record_offset(header: re.Match | None) -> int | None:
    """Return the next record's offset, or None if the header or its Content-Length is missing."""
    length_match = header and _LENGTH.search(header[1])
    return (
        header.end() + int(length_match[1]) + len(_BLANK_LINE) if length_match else None
    )


class _BufferedRange:
    """An in-memory byte range of an archive. Reads past the buffer fall back to the file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self._data = file.read_at(end - start + _MAX_HEADER_BYTES, start)
        self._gzipped = bool(_GZIP_MAGIC.match(file.read_at(3, 0)))

    def _read(self, offset: int, size: int) -> bytes:
        buffered = self._data[offset - self._start : offset - self._start + size]
        is_complete = len(buffered) == size or offset >= self._file.size()
        return buffered if is_complete else self._file.read_at(size, offset)

    def _member(self, offset: int) -> tuple[bytes, int | None]:
        """Return a gzip member's decompressed bytes and its end offset (None if invalid)."""
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        while not decompressor.eof and (data := self._read(offset, 1 << 14)):
            try:
                chunks.append(decompressor.decompress(data))
            except zlib.error:
                break
            offset += len(data)
        return b"".join(chunks), (
            offset - len(decompressor.unused_data) if decompressor.eof else None
        )

    def _record_end(self, offset: int) -> int | None:
        if self._gzipped:
            record, end = self._member(offset)
            return (
                end
                if _next_record_offset(_HEADER.match(record)) == len(record)
                else None
            )
        pos = offset - self._start
        next_pos = _next_record_offset(
            _HEADER.match(self._data, pos, pos + _MAX_HEADER_BYTES)
        )
        is_terminated = (
            next_pos and self._read(self._start + next_pos - 4, 4) == _BLANK_LINE
        )
        return self._start + next_pos if is_terminated else None

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each candidate record that starts in this range."""
        for magic in (_GZIP_MAGIC if self._gzipped else _MAGIC).finditer(self._data):
            offset = self._start + magic.start()
            if offset < self._end and (next_offset := self._record_end(offset)):
                yield offset, next_offset

    def records(self) -> Iterator[tuple[int, bytes]]:
        """Yield each record's offset and bytes. The range must align with record boundaries."""
        offset = self._start
        while offset < self._end:
            if self._gzipped:
                record, end = self._member(offset)
            else:
                end = self._record_end(offset)
                record = self._read(offset, end - offset)
            yield offset, record
            offset = end


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start, end in zip(*batch.to_pydict().values()):
            with _open_archive(uri) as file:
                candidates = list(_BufferedRange(file, start, end).candidates())
            offsets, exits = np.array(candidates, np.int64).reshape(-1, 2).T.copy()
            while (has_successor := np.isin(exits, offsets)).any():
                exits[has_successor] = exits[
                    np.searchsorted(offsets, exits[has_successor])
                ]
            files = pa.repeat(uri, len(candidates))
            yield pa.record_batch({"file": files, "offset": offsets, "exit": exits})


def _filter_reachable_candidates(candidates: DataFrame, max_ranges: int) -> DataFrame:
    """Return the candidates reachable from the start of each file within ``max_ranges`` ranges."""
    key_cols = ["file", "offset"]

    def get_pointer_targets(nodes: DataFrame, pointer_col: str) -> DataFrame:
        return nodes.selectExpr(
            "file", f"{pointer_col} AS offset", "true AS hit"
        ).distinct()

    marked_candidates = candidates.join(
        get_pointer_targets(candidates, "exit"), key_cols, "left"
    )
    nodes = marked_candidates.where("hit OR offset = 0").selectExpr(
        *key_cols, "exit", "exit AS jump", "offset = 0 AS reached"
    )
    for _ in range((max_ranges - 1).bit_length()):
        nodes = materialize(nodes, "chain")
        next_jumps = nodes.select(*key_cols, "jump").toDF("file", "jump", "further")
        marked_nodes = nodes.join(
            get_pointer_targets(nodes.where("reached"), "jump"), key_cols, "left"
        )
        nodes = lookup(marked_nodes, next_jumps, ["file", "jump"], "left").select(
            *key_cols,
            "exit",
            coalesce("further", "jump").alias("jump"),
            (col("reached") | col("hit").isNotNull()).alias("reached"),
        )
    return nodes.where("reached").select(*key_cols, "exit")


def _parse_record(record: bytes) -> tuple[dict[str, str], str | None, bytes]:
    """Parse a record into its WARC header fields, HTTP header block (if any) and payload."""
    header = _HEADER.match(record)
    fields = {
        name.decode()
        .lower(): value.replace(b"\r\n", b"")
        .strip()
        .decode(errors="replace")
        for name, value in _FIELD.findall(header[1])
    }
    block = record[header.end() : -len(_BLANK_LINE)]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, block
    http_head, _, payload = block.partition(_BLANK_LINE)
    return fields, http_head.decode("latin-1"), payload


def _read_record_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start, end in zip(*batch.to_pydict().values()):
            with _open_archive(uri) as file:
                records = _BufferedRange(file, start, end).records()
                rows = [
                    (uri, offset, *_parse_record(record)) for offset, record in records
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORDS)))


def read_records(
    spark: SparkSession, path: str, range_bytes: int = 8 << 20, salvage: bool = False
) -> DataFrame:
    """Read WARC records from a path that is accessible to both Spark and PyArrow.

    Each file must be uncompressed or have one gzip member per record. The output columns are
    ``file``, ``offset``, ``headers`` (a map with lowercase keys), ``http_head`` and ``payload``.

    A record may be longer than ``range_bytes``, and headers of up to 1 MiB are supported. Empty
    files yield no records. A corrupt file raises ``BrokenArchiveError`` unless ``salvage`` is set,
    in which case the records before the corruption are returned.
    """
    listing = spark.read.format("binaryFile").load(filesystem.escape_glob(path))
    files = listing.select(col("_metadata.file_path").alias("file"), "length").where(
        "length > 0"
    )
    start = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    end = least(col("start") + range_bytes, "length").alias("end")
    ranges = repartition_across_tasks(
        files.withColumn("start", start).select("file", "start", end)
    )

    with working_tables(spark) as persist_result:
        candidates = ranges.mapInArrow(
            _scan_ranges, "file string, offset long, exit long"
        )
        max_ranges = -(-(files.agg(F.max("length")).first()[0] or 1) // range_bytes)
        record_ranges = persist_result(
            _filter_reachable_candidates(
                materialize(candidates, "candidates"), max_ranges
            ),
            "record-runs",
        )

    if not salvage:
        end_offsets = files.join(
            record_ranges.groupBy("file").agg(F.max("exit").alias("end")),
            "file",
            "left",
        )
        if broken := end_offsets.fillna({"end": 0}).where("end < length").first():
            raise BrokenArchiveError(
                f"no valid record at byte {broken.end} of {broken.file}"
            )
    return repartition_across_tasks(record_ranges).mapInArrow(
        _read_record_ranges, from_arrow_schema(_RECORDS)
    )


def resolve_revisits(records: DataFrame, response_cols: Sequence[Column]) -> DataFrame:
    """Return each record's ``headers`` and a ``response`` struct built from ``response_cols``.

    A revisit takes the struct from the record it refers to, or null if that record is missing.
    For all other records, the struct is computed from the record itself.
    """
    headers = col("headers")
    projected = records.select(headers, struct(*response_cols).alias("response"))
    materialized = materialize(projected, "records")
    is_revisit = headers["warc-type"].eqNullSafe("revisit")
    responses = materialized.where(~is_revisit).select(
        headers["warc-record-id"].alias("id"), "response"
    )
    revisits = materialized.where(is_revisit).select(
        headers, headers["warc-refers-to"].alias("id")
    )
    resolved = lookup(revisits, responses.dropDuplicates(["id"]), "id", "left")
    return materialized.where(~is_revisit).unionByName(resolved.drop("id"))
