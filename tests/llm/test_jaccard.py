"""Tests for the Jaccard similarity join on shingles, using a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest

from quietshelf.llm import jaccard
from quietshelf.llm.jaccard import (
    SimilarityRule,
    find_near_duplicate_groups,
    find_similar_pairs,
    choose_size_boundary,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples


def shingle_set(text, size):
    words = text.encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_similar_pairs(sets, threshold_percent):
    for left, right in combinations(range(len(sets)), 2):
        overlap = len(sets[left] & sets[right])
        union_size = len(sets[left] | sets[right])
        if overlap and 100 * overlap >= threshold_percent * union_size:
            yield left, right, overlap, union_size


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicate clusters by editing earlier texts; many share a boilerplate line."""
    rng = random.Random(1)
    boilerplate = random_text(rng, 12)
    corpus = ["", "one", "ONE", "one two", "É", "é"]
    for length in (3, 6, 10, 20, 40, 80, 300):
        variants = [f"{random_text(rng, length)} {boilerplate * (length > 6)}".split()]
        for _ in range(35):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 60)):
                index = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[index : index + rng.randrange(2)] = [
                    random_text(rng, 1)
                ] * rng.randrange(2)
            variants.append(words)
        corpus += map(" ".join, variants)
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(
    "rule, boundary",
    [
        (SimilarityRule(4, 85), 1),
        (SimilarityRule(5, 80), 6),
        (SimilarityRule(1, 60), 1000),
    ],
    ids=["all heavy", "mixed", "all light"],
)
def test_finds_all_similar_pairs_on_both_sides_of_size_boundary(
    spark, texts, rule, boundary
):
    sets = [shingle_set(text, rule.words) for text in texts]
    members, pairs = find_similar_pairs(documents(spark, texts), rule, boundary)
    expected_members = [
        (n, len(shingles), sets.index(shingles) if shingles else n)
        for n, shingles in enumerate(sets)
    ]
    assert sorted(collect_tuples(members)) == expected_members
    representative_ids = set(map(sets.index, sets))
    expected_pairs = [
        pair
        for pair in brute_force_similar_pairs(sets, rule.percent)
        if representative_ids.issuperset(pair[:2])
    ]
    assert sorted(collect_tuples(pairs)) == expected_pairs and len(expected_pairs) > 100


def test_groups_match_connected_components_of_similar_pairs(cluster_like, texts):
    sets = [shingle_set(text, 4) for text in texts]
    component_ids = list(range(len(texts)))
    for left, right, *_ in brute_force_similar_pairs(sets, 85):
        low, high = sorted([component_ids[left], component_ids[right]])
        component_ids = [low if label == high else label for label in component_ids]
    groups = find_near_duplicate_groups(
        documents(cluster_like, texts), SimilarityRule(4, 85)
    )
    assert sorted(collect_tuples(groups)) == list(
        zip(range(len(texts)), map(len, sets), component_ids)
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    words = random_text(random.Random(2), 200).split()
    near_duplicates = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 :]])
        for n in range(1500)
    ]
    original_verify = jaccard._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    groups = find_near_duplicate_groups(documents(spark, near_duplicates))
    assert {row.component_id for row in groups.collect()} == {0}
    assert sum(pair_counts) < 2 * len(near_duplicates)


def test_dissimilar_members_of_large_group_are_pruned_before_tiled_join(
    spark, monkeypatch
):
    words = [f"word{n}" for n in range(200)]

    def make_variant(doc_id, num_edits):
        positions = {5 + doc_id % 20 + 30 * edit for edit in range(num_edits)}
        return " ".join(
            f"edit{doc_id}" if k in positions else word for k, word in enumerate(words)
        )

    texts = [make_variant(n, 1) for n in range(100)] + [
        make_variant(n, 6) for n in range(100, 400)
    ]
    original_join = jaccard.tiled_join
    dissimilar_counts = []

    def join_spy(probe_df, *args):
        dissimilar_counts.append(probe_df.filter("one.id >= 100").count())
        return original_join(probe_df, *args)

    monkeypatch.setattr(jaccard, "tiled_join", join_spy)
    groups = find_near_duplicate_groups(documents(spark, texts)).orderBy("doc_id")
    assert [row.component_id for row in groups.collect()] == [0] * 100 + list(
        range(100, 400)
    )
    assert dissimilar_counts == [0]


@pytest.mark.parametrize("list_length, boundary", [(20, 1), (1000, 4), (100_000, 64)])
def test_size_boundary_increases_with_posting_list_length(spark, list_length, boundary):
    rows = [([0] * size, size * list_length) for size in (2, 4, 64)]
    assert (
        choose_size_boundary(make_df(spark, "prefix array<long>, scanned long", rows))
        == boundary
    )


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = random_text(random.Random(3), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "a"),
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (5, "A"),
    ]
    rows += [
        (6, "a b c d e f g h"),
        (7, "a b c d e f g h i"),
        (8, long_text),
        (9, f"{long_text} more"),
    ]
    rows += [(10, "one text"), (10, "another text")]
    deduplicated_df = jaccard.drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows), "component_id")
    )
    ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert ids == [None, None, 1, 2, 3, 4, 6, 8, 10]
    assert_conflicting_columns_preserved(deduplicated_df)
