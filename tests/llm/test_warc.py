"""Tests for reading and writing WARC files, including payloads that look like records."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql.functions import col

from quietshelf.llm import tables, warc
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples


def record(block: bytes, kind: str = "resource") -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {kind}\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("range_bytes", [61, 700, 1 << 20])
def test_reads_only_records_reachable_from_file_start(spark, tmp_path, range_bytes):
    # Synthetic nested records: complete ones, one ending with its enclosing record, and one overrunning it.
    nested_record = record(b"never a record of its own", "decoy")
    overrun_parts = record(b"\r\n\r\n" + record(b"plain")[:-4], "decoy").partition(
        b"\r\n\r\n"
    )
    blocks = [
        nested_record * 9,
        nested_record[:-4],
        b"".join(overrun_parts[:2]),
        b"plain",
        b"",
        b"WARC/1.0\r\n" * 30,
    ]
    (tmp_path / "a b%.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "empty.warc").touch()

    records = (
        warc.read_records(spark, str(tmp_path), range_bytes).orderBy("offset").collect()
    )
    assert [row.payload for row in records] == blocks
    assert {row.headers["warc-type"] for row in records} == {"resource"}


@pytest.mark.parametrize("range_bytes", [150, 1 << 20])
def test_ignores_gzip_members_nested_in_gzipped_record(spark, tmp_path, range_bytes):
    # At compression level 0, the synthetic nested members appear in the file as valid gzip members.
    nested_member = gzip.compress(record(b"never a record of its own", "decoy"))
    blocks = [
        nested_member * 5,
        b"",
        random.Random(1).randbytes(range_bytes * 3),
        b"last",
    ]
    members = (
        gzip.compress(record(block), level) for level, block in enumerate(blocks)
    )
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    records = (
        warc.read_records(spark, str(tmp_path), range_bytes).orderBy("offset").collect()
    )
    assert [row.payload for row in records] == blocks


def test_truncated_file_raises_unless_salvage_is_enabled(spark, tmp_path):
    # Deliberately truncate the second record.
    (tmp_path / "cut.warc").write_bytes(record(b"whole") + record(b"torn")[:-6])
    with pytest.raises(
        warc.BrokenArchiveError, match=f"byte {len(record(b'whole'))} of .*cut"
    ):
        warc.read_records(spark, str(tmp_path))
    salvaged_df = warc.read_records(spark, str(tmp_path), salvage=True)
    assert collect_tuples(salvaged_df.select("payload")) == [(b"whole",)]


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = random_text(random.Random(1), 300_000)
    record_text = record(b"quoted").decode()
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "a\r\nWARC-Type: x", record_text),
        (4, "u", long_text),
    ]
    pages += [(None, "u", "même"), (5, "u", "même"), (5, "u", "même")] + [
        (6, "u", "même")
    ] * 2
    pages_df = with_conflicting_columns(make_df(spark, tables.SCHEMAS["pages"], pages))
    warc.write_pages(
        pages_df.repartition(2), str(tmp_path / "out"), min_revisit_bytes=1
    )

    page_id = col("headers")["page-id"].alias("page")
    records_df = warc.read_records(spark, str(tmp_path / "out"), range_bytes=1 << 20)
    resolved_rows = warc.resolve_revisits(
        records_df, [page_id, col("payload")]
    ).collect()
    assert_same_rows(
        [
            (row.headers.get("page-id"), row.headers["warc-type"], *row.response)
            for row in resolved_rows
        ],
        [
            *[(page, "response", page, b"") for page in "12"],
            ("3", "response", "3", record_text.encode()),
            ("4", "response", "4", long_text.encode()),
            *[(page, "revisit", "6", "même".encode()) for page in (None, "5", "5")],
            *[("6", "response", "6", "même".encode())] * 2,
        ],
    )
    for row in resolved_rows:
        digest = base64.b32encode(hashlib.sha1(row.response.payload).digest()).decode()
        assert row.headers["warc-payload-digest"] == f"sha1:{digest}"
    target_uris = {row.headers["warc-target-uri"] for row in resolved_rows}
    assert target_uris == {"about:blank", "u", "a%0D%0AWARC-Type: x"}
    archive_bytes = b"".join(file.read_bytes() for file in tmp_path.glob("out/part-*"))
    assert archive_bytes.count("même".encode()) == 2
