"""Tests for suffix sorting and passage deduplication, using brute-force references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quietshelf.llm import suffix_dedup
from quietshelf.llm.difference_cover import COVER, PERIOD, CoverSample
from quietshelf.llm.frames import text_bytes
from quietshelf.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)


def reference_passage_dedup(texts: dict[int, str], length: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        windows = [data[k : k + length] for k in range(len(data) - length + 1)]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + length] = b"\1" * length
        seen.update(windows)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = [
            run.span() for run in re.finditer(b"\1+", removal_mask)
        ], kept_bytes
    return results


def outcome(row):
    return list(map(tuple, row.removed_spans)), row.kept_bytes


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


units = st.sampled_from([b"\0", b"a", b"ab", b"\xff\0", b"abc"])


@given(st.lists(st.tuples(units, st.integers(1, 70))), st.integers(1, 3))
def test_suffixes_with_long_common_prefixes_are_sorted_lexicographically(runs, step):
    text = b"".join(unit * count for unit, count in runs)
    positions = np.arange(0, len(text), step)
    order = CoverSample(np.frombuffer(text, np.uint8)).argsort(positions)
    assert positions[order].tolist() == sorted(
        positions.tolist(), key=lambda start: text[start:]
    )


@pytest.mark.parametrize(
    "length, bucket_bytes, passes",
    [
        (50, 10**7, None),
        (50, 1500, None),
        (16, 4000, None),
        (33, 4000, None),
        (50, 1500, 3),
    ],
)
def test_passage_removal_matches_reference(spark, length, bucket_bytes, passes):
    rng = random.Random(length)
    boilerplate = random_text(rng, 14)
    texts = [
        random_text(rng, 60),
        "a" * 300,
        "b" + "a" * 70,
        "ab" * 90,
        "x" + "ba" * 40,
        "\0" * 80,
    ]
    texts += ["".join(rng.choices("ab", weights=[9, 1], k=300)) for _ in range(10)]
    for _ in range(120):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        passage = source[
            start : start + rng.choice([length - 1, length, length + 1, 200])
        ]
        parts = [
            random_text(rng, 5),
            passage,
            random_text(rng, 1),
            boilerplate * rng.randrange(3),
            random_text(rng, 4),
        ]
        texts.append(rng.choice(["".join(parts), "".join(parts), passage, source]))
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    docs = documents(spark, texts).repartition(3)
    deduplicated_df = remove_repeated_passages(docs, length, bucket_bytes, passes)
    assert {
        row.doc_id: outcome(row) for row in deduplicated_df.collect()
    } == reference_passage_dedup(texts, length)


def test_matches_long_texts_across_slice_boundaries(spark):
    long_text = random_text(random.Random(2), 90_000)
    texts = {
        1: long_text,
        2: "x" + long_text[200_000:300_000],
        3: "=" * 300_000,
        4: "-" + "=" * 600_000,
    }
    actual = remove_repeated_passages(
        documents(spark, texts | {0: long_text[-60:]})
    ).collect()
    assert {row.doc_id: outcome(row) for row in actual} == reference_passage_dedup(
        texts | {0: long_text[-60:]}, 50
    )


def test_handles_edge_case_rows(spark):
    text = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    rows = [(0, None), (1, ""), (2, text[:25]), (3, text[25:]), (None, text)]
    rows += [(4, text * 2)] * 2 + [(5, f"<{text}>")] * 2
    docs = with_conflicting_columns(
        make_documents_df(spark, rows).coalesce(1), "removed_spans", "kept_bytes"
    )
    deduplicated_df = remove_repeated_passages(docs)
    unchanged = [(doc_id, [], (text or "").encode()) for doc_id, text in rows[:-2]]
    expected = unchanged + [(5, [(1, 51)], b"<>")] * 2
    assert sorted(
        ((row.doc_id, *outcome(row)) for row in deduplicated_df.collect()), key=str
    ) == sorted(expected, key=str)
    assert_conflicting_columns_preserved(deduplicated_df)


def test_duplicates_and_boilerplate_do_not_cause_bucket_skew(spark):
    rng = random.Random(3)
    boilerplate = "a line that all of these texts have"
    duplicate_text = random_text(rng, 9)
    texts = [
        f"{random_text(rng, 4)} {boilerplate} {random_text(rng, 4)}"
        for _ in range(2000)
    ] + [duplicate_text] * 1000
    docs = documents(spark, texts).select("doc_id", text_bytes().alias("text"))
    hot_anchors = suffix_dedup._estimate_hot_anchors(docs, 50, 1000)
    batch = docs.toArrow().combine_chunks().to_batches()[0]
    segments = pa.concat_tables(
        suffix_dedup._iter_segments(batch, 50, 100, hot_anchors)
    )
    bucket_counts = np.bincount(
        suffix_dedup._compact_duplicate_segments(segments, 100)["bucket"]
    )
    assert bucket_counts.max() < 1.5 * bucket_counts.mean()
