"""Tests for the correctness and skew handling of the generic DataFrame operators."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from quietshelf.cleaning.community import clean_ratings
from quietshelf.operators import components, joins
from quietshelf.operators.joins import (
    skew_safe_left_join,
    lookup,
    salted_lookup,
    tiled_join,
)
from quietshelf.operators.ranking import dedup_first, running_total, top_k_per_group
from quietshelf.plans import core
from quietshelf.plans.datasets import Datasets
from tests.support import assert_same_rows, final_plan, make_df, collect_tuples


def make_skewed_facts(spark, hot_key=0):
    """Build a fact table in which a third of the rows share ``hot_key``."""
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(nullif("id", lit(-1)))
    ids_df = spark.range(30_000, numPartitions=8)
    return ids_df.select(key.alias("key"), xxhash64("id").alias("x"))


@pytest.mark.parametrize(
    "how, hot_key", [("inner", 0), ("left", None), ("anti", 0), ("semi", 0)]
)
def test_lookup_splits_skewed_partition_unlike_plain_join(cluster_like, how, hot_key):
    facts_df = make_skewed_facts(cluster_like, hot_key)
    lookup_df = facts_df.filter("key < 100").groupBy("key").count()

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(
            *(F.max(name) for name in joined_df.columns[1:])
        )

    baseline_df = aggregate_by_key(facts_df.join(lookup_df, "key", how))
    actual_df = aggregate_by_key(lookup(facts_df, lookup_df, "key", how))
    assert "skew=true" in final_plan(actual_df)
    assert "skew=true" not in final_plan(baseline_df)
    assert_same_rows(collect_tuples(actual_df), collect_tuples(baseline_df))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_lookup_distributes_duplicate_rows_without_aqe(cluster_like, hot_key):
    cluster_like.conf.set("spark.sql.adaptive.enabled", "false")
    cluster_like.conf.set("spark.sql.shuffle.partitions", "24")
    facts_df = make_skewed_facts(cluster_like, hot_key).drop("x")
    lookup_df = make_df(
        cluster_like,
        "key long, tag string",
        [(0, "a"), (0, "b"), (1, "c"), (None, "d")],
    )
    rows = collect_tuples(
        salted_lookup(facts_df, lookup_df, "key", "left").select(
            "*", spark_partition_id()
        )
    )
    assert Counter(row[:2] for row in rows) == Counter(
        collect_tuples(facts_df.join(lookup_df, "key", "left"))
    )
    assert max(Counter(row[2] for row in rows).values()) < len(rows) / 4


@pytest.mark.parametrize("key", [0, 1, 2, 3])
def test_hot_key_is_detected_when_all_rows_share_it(spark, key):
    assert joins._find_hot_keys(
        spark.range(5000).select(lit(key).alias("key")), "key"
    ) == [key]


def test_broadcast_if_small_respects_row_limit(cluster_like):
    facts_df = make_skewed_facts(cluster_like)
    keys_df = cluster_like.range(10).toDF("key")
    plans = [
        final_plan(facts_df.join(joins.broadcast_if_small(keys_df, limit), "key"))
        for limit in (10, 9)
    ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_tiled_join_distributes_hot_key_and_preserves_all_pairs(spark):
    left_df = spark.range(400).select(greatest("id", lit(299)), "id").toDF("key", "a")
    right_df = left_df.withColumnRenamed("a", "b").filter("b <> 350")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=20).select(
        "*", spark_partition_id()
    )
    rows = collect_tuples(joined_df)
    assert_same_rows(
        [row[:3] for row in rows], collect_tuples(left_df.join(right_df, "key"))
    )
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 4


def test_skew_safe_left_join_preserves_many_to_many_matches(spark):
    left_df = make_df(
        spark, "key int, a int", [(1, 0)] * 50 + [(2, 1), (3, 2), (None, 3)]
    )
    right_df = make_df(
        spark, "key int, b int", [(1, 0)] * 60 + [(2, 1), (2, 1)] + [(None, 2)] * 30
    )
    joined_df = skew_safe_left_join(left_df, right_df, "key", tile_rows=10)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(left_df.join(right_df, "key", "left"))
    )
    assert (
        joined_df.filter("key = 1").select(spark_partition_id()).distinct().count() > 4
    )


def test_top_k_per_group_limits_before_the_shuffle(spark):
    top_k_df = top_k_per_group(make_skewed_facts(spark), ["key"], ["x"], 2, "place")
    assert "row_number(), 2, Partial" in final_plan(top_k_df)


def test_dedup_first_ignores_row_order(spark):
    df = make_df(
        spark, "key string, position long", [("a", 3), ("a", 1), (None, 5), (None, 4)]
    )
    deduplicated_df = dedup_first(df.repartition(3), ["key"], ["position"])
    assert_same_rows(collect_tuples(deduplicated_df), [("a", 1), (None, 4)])


def test_running_total_accumulates_across_partitions(cluster_like):
    rng = random.Random(1)
    groups = {
        key: rng.choices(range(10), k=900 if key == 7 else 12) for key in range(40)
    }
    rows = [
        (key, *entry) for key, weights in groups.items() for entry in enumerate(weights)
    ]
    df = make_df(
        cluster_like, "key int, position int, weight int", rng.sample(rows, len(rows))
    )
    totals = [total for weights in groups.values() for total in accumulate(weights)]
    actual_df = running_total(df, "key", "position", col("weight"), "total")
    assert_same_rows(
        collect_tuples(actual_df), [(*row, total) for row, total in zip(rows, totals)]
    )


def test_connected_components_converge_quickly_on_chain_and_star_graphs(
    cluster_like, monkeypatch
):
    chain = [("chain", [f"link {n}", f"link {n + 1}"]) for n in range(1000)]
    star = [("star", ["hub", f"ray {n}"]) for n in range(500)]
    leaves = [("star", [f"ray {n}", None]) for n in range(500)]
    isolated = [
        ("no keys", []),
        ("null keys", None),
        ("null key", [None]),
        ("own key", ["own"]),
    ]
    calls, contract = [], components._contract
    monkeypatch.setattr(
        components, "_contract", lambda *args: calls.append(1) or contract(*args)
    )

    df = make_df(
        cluster_like,
        "name string, keys array<string>",
        chain + star + leaves + isolated,
    )
    clustered = components.cluster_by_keys(df, col("keys")).collect()

    assert len(clustered) == 2004
    assert len({(row.name, row.cluster) for row in clustered}) == 6
    assert len({row.cluster for row in clustered}) == 6
    assert len(calls) < 25


def test_isbns_are_normalized_once_after_predicate_pushdown(spark, samples):
    data = Datasets(spark, str(samples / "sf0.001"))
    plan = final_plan(
        clean_ratings(data.raw("reader_ratings")).groupBy("isbn_clean").count()
    )
    assert plan.count("RLIKE") == 1
    assert "GreaterThan(book_rating,0)" in plan
    assert "user_id" not in plan


def test_master_dataset_shuffles_each_source_once(cluster_like, samples):
    plan = final_plan(core.master_dataset(cluster_like, str(samples / "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2
