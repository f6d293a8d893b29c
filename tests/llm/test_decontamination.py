"""Tests for benchmark contamination detection, using a brute-force n-gram reference."""

import random
import re

import pytest

from quietshelf.llm import tables
from quietshelf.llm.decontamination import find_contamination
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples

RESULT_COLUMNS = ["n_words", "n_hit", "item_ids", "contaminated"]


def tokenize_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


def reference_contamination(text, items):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = tokenize_words(item)
        width = min(len(item_words), 13)
        ngrams = (
            [item_words[k : k + width] for k in range(len(item_words) - width + 1)]
            if item_words
            else []
        )
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 19, 400])
def test_hits_match_reference_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(1)
    items = [random_text(rng, length) for length in (1, 2, 12, 13, 14, 30, 40)] + [
        "ka " * 15,
        "?!",
    ]
    items = list(enumerate([*items, items[5][20:], items[3]], start=2))
    texts = []
    for _ in range(150):
        excerpt = rng.choice(items)[1][rng.choice([0, 0, 1, 30]) :]
        excerpt = rng.choice([str, str.upper, str.title])(excerpt).replace(
            " ", rng.choice(" _\n")
        )
        prefix = random_text(rng, rng.choice([0, 5, 300]))
        suffix = rng.choice(["", "x", " ka"])
        texts.append(f"{prefix} {excerpt}{suffix}")
    benchmark = make_df(spark, tables.SCHEMAS["benchmark"], items)
    result_df = find_contamination(
        documents(spark, texts), benchmark, automaton_bytes=automaton_bytes
    )
    expected = [reference_contamination(text, items) for text in texts]
    assert (
        collect_tuples(result_df.orderBy("doc_id").select(RESULT_COLUMNS)) == expected
    )


def test_question_and_answer_spans_use_original_character_offsets(spark):
    schema = "item_id string, question string, answer string"
    benchmark = make_df(spark, schema, [("q1", "Où est la gare?", "two streets north")])
    text = "😀 — Où  EST\tla-gare!! It lies TWO streets, north."
    row = find_contamination(
        documents(spark, [text]), benchmark, ["question", "answer"]
    ).first()
    spans = [text[span.start : span.end] for span in row.hit_spans]
    assert spans == ["Où  EST\tla-gare", "TWO streets, north"]


def test_words_and_ngrams_do_not_cross_document_boundaries(spark):
    benchmark = make_df(
        spark, tables.SCHEMAS["benchmark"], [(1, "red fox"), (2, "fox")]
    )
    docs = documents(spark, ["a red", "fox", "fo", "x", "red", "", "fox"]).coalesce(1)
    matched_df = find_contamination(docs, benchmark).filter("n_hit > 0")
    assert sorted(collect_tuples(matched_df.select("doc_id", "item_ids"))) == [
        (1, ["2"]),
        (6, ["2"]),
    ]


def test_handles_edge_case_rows(spark):
    items = [(1, "needle"), (1, "needle"), (None, "orphan"), (2, None), (3, "")]
    benchmark = with_conflicting_columns(
        make_df(spark, tables.SCHEMAS["benchmark"], items)
    )
    texts = [
        None,
        "",
        "orphan",
        "orphan",
        *("hay " * n + "needle" for n in (19, 20, 500_000)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]),
        *RESULT_COLUMNS,
        "hit_spans",
    )
    result_df = find_contamination(docs, benchmark)
    assert collect_tuples(result_df.select(RESULT_COLUMNS)) == [
        *[(0, 0, [], False)] * 2,
        *[(1, 1, [], True)] * 2,
        (20, 1, ["1"], True),
        (21, 1, ["1"], False),
        (500_001, 1, ["1"], False),
    ]
    assert_conflicting_columns_preserved(result_df)
    assert find_contamination(docs, benchmark.limit(0)).filter("n_hit > 0").isEmpty()
