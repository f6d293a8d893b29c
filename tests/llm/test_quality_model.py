"""Tests for the byte-level quality model: chunking, gradients and held-out accuracy."""

import random

import numpy as np
import pytest

from quietshelf.llm import quality_model
from quietshelf.llm.examples import SampleLimits, sample_examples
from quietshelf.llm.quality_model import CHUNK_STRIDE, FILTER_BYTES, ByteNetwork, Chunks
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    shapes = [weights.shape for weights in vars(ByteNetwork.untrained(rng)).values()]
    return ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))


def test_chunks_cover_each_byte_window_exactly_once():
    text = random.Random(1).randbytes(3 * CHUNK_STRIDE + 7)
    windows = [
        bytes(
            symbol % 256
            for symbol in chunk[start : start + FILTER_BYTES]
            if symbol < 512
        )
        for chunk in Chunks([text]).symbols.tolist()
        for start in range(CHUNK_STRIDE)
    ]
    assert list(filter(None, windows)) == [
        text[k : k + FILTER_BYTES] for k in range(len(text))
    ]


def test_batched_scores_match_individual_scores(network):
    texts = [b"", b"abcd" * 32, b"abcd" * 500, b"x"]
    individual_scores = [network.predict([text])[0] for text in texts]
    assert network.predict(texts).tolist() == pytest.approx(
        individual_scores, abs=1e-12
    )


def test_gradient_matches_finite_differences(network):
    texts = [random.Random(n).randbytes(150 * n) for n in range(3)]
    labels = np.array([0, 1, 0])
    gradient = network.gradient(texts, labels)

    def compute_loss(name, delta):
        perturbed = ByteNetwork(**vars(network) | {name: vars(network)[name] + delta})
        return -np.log(np.abs(1 - labels - perturbed.predict(texts))).mean()

    for name, param_grad in vars(gradient).items():
        delta = np.random.default_rng(2).normal(0, 1e-7, param_grad.shape)
        difference = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert (param_grad * delta).sum() == pytest.approx(difference, rel=1e-4)


def test_classifies_held_out_corrupted_and_clean_texts(spark):
    rng = random.Random(3)
    # Deliberately corrupt synthetic text to create low-quality examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(f"{word} {word}" for word in text.split()),
    ]
    texts = [random_text(rng, rng.randint(30, 90)) for _ in range(400)]
    texts = [
        text if n % 4 else corruptions[n % 3](text) for n, text in enumerate(texts)
    ]
    docs = documents(spark, texts)
    labels = make_df(
        spark, "doc_id long, label int", [(n, int(n % 4 > 0)) for n in range(200)]
    )
    scored_rows = quality_model.score_quality(
        docs, quality_model.fit(docs, labels)
    ).collect()
    assert (
        sum(
            (row.quality_score >= 0.7) == (row.doc_id % 4 > 0)
            for row in scored_rows[200:]
        )
        >= 196
    )


def test_sample_respects_row_and_size_limits(spark):
    docs = documents(spark, [f"{n:0{10 + 90 * (n % 2)}d}" for n in range(200)])
    labels = make_df(spark, "doc_id long, label int", [(n, n % 2) for n in range(200)])
    examples = sample_examples(docs, labels, SampleLimits(rows=30, size=1000))
    assert dict(examples.groupBy("label").count().collect()) == {0: 30, 1: 10}


def test_predicts_constant_score_when_a_class_is_missing():
    assert quality_model.train([], []).predict([b"a", b""]).tolist() == [0.5, 0.5]
    assert quality_model.train([], [b"a", b"b"]).predict([b"c"]) == pytest.approx(0.75)


def test_scores_edge_case_rows(spark, network):
    long_text = "a" * 1_000_000
    texts = [None, "", "twice", "twice", long_text, f"{long_text[:-9]}The end!?"]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "quality_score"
    )
    scored_df = quality_model.score_quality(docs, network)
    null, empty, original, duplicate, baseline, changed_suffix = (
        row.quality_score for row in scored_df.collect()
    )
    assert (
        0 < null == empty < 1
        and original == duplicate
        and abs(baseline - changed_suffix) > 1e-3
    )
    assert_conflicting_columns_preserved(scored_df)
