"""Tests for shard assignment, using sequential best-fit decreasing bin packing as the reference."""

import bisect
import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quietshelf.llm import balanced_tree
from quietshelf.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_shard_capacity,
    write_shards,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_tuples

sizes = st.lists(st.integers(1, 40), max_size=60).map(
    lambda values: sorted(values, reverse=True)
)


def assign_shards_sequentially(sorted_sizes, capacity):
    free_space, assignments = [], []
    for size in sorted_sizes:
        candidates = [
            (free, shard) for shard, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(capacity)
        assignments.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[assignments[-1]] -= size
    return assignments


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 50)), max_size=200))
def test_tree_matches_sorted_list_and_stays_balanced(operations):
    tree, reference = None, []
    for is_insert, value in [(True, value) for value in range(40)] + operations:
        if is_insert:
            tree = balanced_tree.insert(tree, (value,))
            bisect.insort(reference, (value,))
        else:
            popped, tree = balanced_tree.pop_ceiling(tree, (value,))
            index = bisect.bisect_left(reference, (value,))
            assert popped == (reference.pop(index) if index < len(reference) else None)
        assert not tree or tree.height <= 1.45 * math.log2(len(reference) + 2)


@given(sizes, st.integers(1, 70))
def test_histogram_packing_matches_sequential_packing(sorted_sizes, capacity):
    assignments, assigned_counts = [], Counter()
    for size, cumulative_count, shard in best_fit_decreasing(
        list(Counter(sorted_sizes).items()), capacity
    ):
        assignments += [shard] * (cumulative_count - assigned_counts[size])
        assigned_counts[size] = cumulative_count
    assert assignments == assign_shards_sequentially(sorted_sizes, capacity)


@given(sizes, st.integers(1, 8))
def test_computed_capacity_respects_shard_count(sorted_sizes, num_shards):
    capacity = find_shard_capacity(list(Counter(sorted_sizes).items()), num_shards)
    assert (
        max(assign_shards_sequentially(sorted_sizes, capacity), default=0) < num_shards
    )


def test_packs_documents_by_best_fit_and_colocates_duplicates(cluster_like):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(1, 12)) for _ in range(300)]
    texts += texts[:40] + ["a third of all rows"] * 170
    assignments = assign_shards(
        documents(cluster_like, texts).repartition(5), capacity=900
    ).collect()

    groups = defaultdict(list)
    slots_by_shard = defaultdict(list)
    for row in sorted(assignments, key=lambda row: row.doc_id):
        groups[texts[row.doc_id]].append(row)
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    for first, *duplicates in groups.values():
        expected = [
            (first.shard, first.slot + k) for k in range(1, len(duplicates) + 1)
        ]
        assert [(row.shard, row.slot) for row in duplicates] == expected

    packed_groups = [
        (len(rows) * (len(text.encode()) + 8), rows[0].shard)
        for text, rows in groups.items()
    ]
    sorted_sizes = sorted((size for size, _ in packed_groups), reverse=True)
    assert sorted(packed_groups) == sorted(
        zip(sorted_sizes, assign_shards_sequentially(sorted_sizes, 900))
    )


def test_assigns_shards_and_slots_to_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, None),
        (4, "é"),
        (4, "é"),
        (None, "é"),
        (5, "x" * 2_000_000),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(
            make_documents_df(spark, rows), "size", "shard", "slot"
        ),
        shards=3,
    )
    assert collect_tuples(
        sharded_df.select("shard", "slot", "doc_id", "size").orderBy("shard", "slot")
    ) == [
        (0, 0, 5, 2_000_008),
        *[(1, 0, None, 10), (1, 1, 4, 10), (1, 2, 4, 10)],
        *[(2, 0, 1, 8), (2, 1, 3, 8), (2, 2, 2, 8)],
    ]
    assert_conflicting_columns_preserved(sharded_df)


def test_written_shards_contain_all_texts_in_slot_order(spark, tmp_path):
    texts = [random_text(random.Random(n), n) for n in range(40)]
    write_shards(documents(spark, texts), str(tmp_path / "shards"), shards=2)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert dict(collect_tuples(written_df.select("doc_id", "text"))) == dict(
        enumerate(texts)
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(slots))) != []


@pytest.mark.parametrize("how", [{}, {"shards": 0}, {"shards": 2, "capacity": 100}])
def test_requires_exactly_one_positive_limit(spark, how):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), **how)
