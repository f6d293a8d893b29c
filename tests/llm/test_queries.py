"""Tests for the corpus queries and pipeline on sample and empty tables."""

import hashlib
import struct
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from quietshelf.llm import bpe, queries, statements, tables
from tests.llm.support import run_reference_sql, write_corpus
from tests.llm.test_bpe import make_reference_encoder
from tests.support import assert_same_rows, collect_tuples

QUERIES = [
    queries.balanced_shards,
    queries.repeated_passages,
    queries.token_round_trip,
    queries.quality_verdicts,
    queries.shingle_components,
    queries.archived_pages,
    queries.pseudonymized_documents,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.benchmark_overlap,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def small(samples):
    return str(samples / "sf0.001")


def read_texts(data_dir):
    return dict(
        run_reference_sql(data_dir, "SELECT doc_id, text FROM documents").fetchall()
    )


def read_labels(data_dir, column):
    return dict(
        run_reference_sql(data_dir, f"SELECT doc_id, {column} FROM labels").fetchall()
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    """Submit all queries up front to run concurrently, as Spark is mostly idle on empty tables."""
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(query, spark.newSession(), data_dir) for query in QUERIES
        }


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_empty_results(on_empty_tables, query):
    assert on_empty_tables[query].result().collect() == []


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.shingle_components, statements.SHINGLE_COMPONENTS),
        (queries.archived_pages, statements.ARCHIVED_PAGES),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP),
    ],
    ids=["passages", "components", "pages", "overlap"],
)
def test_query_matches_reference_sql(spark, small, query, statement):
    result_df = query(spark, small)
    expected = run_reference_sql(small, statement)
    assert result_df.columns == expected.columns
    assert_same_rows(collect_tuples(result_df), expected.fetchall())


def test_shard_sizes_are_balanced(spark, samples):
    data_dir = str(samples / "sf0.01")
    assignments = queries.balanced_shards(spark, data_dir).collect()
    shard_sizes = Counter()
    encoded_texts = {
        doc_id: text.encode() for doc_id, text in read_texts(data_dir).items()
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    ]
    assert_same_rows([row[:3] for row in assignments], expected)
    for row in assignments:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())


def test_token_digests_match_tiktoken(spark, small):
    encode = make_reference_encoder(bpe.read_ranks())

    def compute_digests(text):
        ids = encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads)

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in read_texts(small).items()
    ]
    assert_same_rows(collect_tuples(queries.token_round_trip(spark, small)), expected)


def test_quality_verdicts_match_unseen_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    labels = read_labels(data_dir, "quality")
    verdicts = (
        queries.quality_verdicts(spark, data_dir).filter("NOT base_failed").collect()
    )
    correct = [
        row.kept == labels[row.doc_id] for row in verdicts if row.doc_id in labels
    ]
    assert sum(correct) > 0.99 * len(correct) > 300


@pytest.mark.parametrize(
    "query, column, rare",
    [(queries.toxicity_scores, "toxic", 1), (queries.quality_scores, "quality", 0)],
    ids=["toxicity", "quality"],
)
def test_classifiers_detect_minority_class_in_held_out_rows(
    spark, samples, query, column, rare
):
    data_dir = str(samples / "sf0.1")
    labels = read_labels(data_dir, column)
    scored_rows = query(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scored_rows
    )
    test_rows = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    train_ids = {
        row.doc_id
        for row in tables.read_training_labels(spark, data_dir, column).collect()
    }
    assert not train_ids & {row.doc_id for row in test_rows}

    expected_ids = {row.doc_id for row in test_rows if labels[row.doc_id] == rare}
    predicted_ids = {row.doc_id for row in test_rows if row.predicted == rare}
    assert len(expected_ids & predicted_ids) > 0.9 * max(
        len(expected_ids), len(predicted_ids)
    )
