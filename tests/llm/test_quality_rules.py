"""Tests comparing text statistics with pure Python and robust covariance estimates with NumPy."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from quietshelf.llm import tables
from quietshelf.llm.covariance import chi_square_quantile, fit_robust_covariance
from quietshelf.llm.quality_rules import evaluate_quality, text_statistics
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        k + j for k, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "a\t", "\n", "\r\n", "😀#", "\xa0", "\x0b", "<|>"]
    texts = [
        "".join(rng.choices(parts, [30, 9, 3, 3, 1, 1, 1, 1, 1], k=n))
        for n in range(150)
    ]
    texts += [
        None,
        " \n \n",
        "a " * 8,
        "a " * 9,
        "a b c " * 50_000,
        random_text(rng, 100_000),
    ]
    actual = documents(spark, texts).select(text_statistics(col("text"))).collect()
    assert [tuple(row[0])[:5] for row in actual] == [
        reference_quality_metrics(text or "") for text in texts
    ]


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=0.002)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=0.002)


def test_robust_covariance_tolerates_one_third_outliers_and_converges(cluster_like):
    rng = np.random.default_rng(2)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 0.25]])
    cohort_data = {}
    for cohort, centre in ((1, np.zeros(3)), (2, np.full(3, 9.0))):
        outliers = rng.normal(centre + [4, -4, 3], 0.5, (500, 3))
        cohort_data[cohort] = (
            centre,
            np.r_[rng.multivariate_normal(centre, covariance, 1000), outliers],
        )
    rows = [
        (cohort, point)
        for cohort, (_, points) in cohort_data.items()
        for point in points.tolist()
    ]
    points_df = make_df(cluster_like, "cohort long, point array<double>", rows)

    estimates = fit_robust_covariance(points_df, [0.01] * 3).collect()
    assert sorted(estimate.cohort for estimate in estimates) == [1, 2]
    for estimate in estimates:
        centre, points = cohort_data[estimate.cohort]
        precision = np.reshape(estimate.precision, (3, 3))
        offsets = points - estimate.centre
        distances = np.einsum("ni,ij,nj->n", offsets, precision, offsets)
        assert estimate.centre == pytest.approx(centre, abs=0.15)
        assert estimate.log_det == pytest.approx(-np.linalg.slogdet(precision)[1])
        assert (
            distances[:1000].max()
            < chi_square_quantile(0.9999, 3)
            < distances[1000:].min()
        )

        nearest = points[np.argsort(distances)[:900]]
        assert nearest.mean(axis=0) == pytest.approx(estimate.centre, abs=0.03)
        relative_covariance = np.cov(nearest.T) @ precision
        assert relative_covariance / relative_covariance[0, 0] == pytest.approx(
            np.eye(3), abs=0.1
        )


def test_evaluates_quality_per_cohort_and_handles_edge_case_rows(spark):
    rng = random.Random(3)

    def make_markup_text():
        return random_text(rng, 80).replace(" ", " | ")

    ten_words = " ".join("abcdefghij")
    fifteen_words = " ".join("abcdefghijklmno")
    unique_words = " ".join(f"lomi{n}" for n in range(70))
    cases = {
        "plain": [(random_text(rng, 80), "xx", "web") for _ in range(90)],
        "copied markup": [(make_markup_text(), "xx", "web")] * 200,
        "shouting": [(random_text(rng, 80).upper(), "xx", "web") for _ in range(10)],
        "markup at home": [(make_markup_text(), None, None) for _ in range(60)],
        "alone": [(random_text(rng, 20), "yy", "rare")],
        "repeats at the limit": [
            (f"{fifteen_words} {unique_words} {fifteen_words}", "xx", "web")
        ],
        "failed": [
            (text, "xx", "web")
            for text in (None, "", random_text(rng, 19), f"{ten_words} {ten_words}")
        ],
    }
    names = list(cases)
    rows = [(names.index(name), *row, None) for name in names for row in cases[name]]
    docs = make_df(spark, tables.SCHEMAS["documents"], rows)
    result_df = evaluate_quality(
        with_conflicting_columns(docs, "kept", "n_words", "distance")
    )

    outcome_counts = Counter(
        (names[row.doc_id], row.base_failed, row.kept) for row in result_df.collect()
    )
    assert outcome_counts == {
        ("plain", False, True): 90,
        ("copied markup", False, False): 200,
        ("shouting", False, False): 10,
        ("markup at home", False, True): 60,
        ("alone", False, True): 1,
        ("repeats at the limit", False, True): 1,
        ("failed", True, False): 4,
    }
    assert_conflicting_columns_preserved(result_df)
