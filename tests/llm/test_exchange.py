"""Tests for single-hop and multi-hop shuffle exchanges."""

import numpy as np
import pyarrow as pa
import pytest

from quietshelf.llm.exchange import Exchange, map_buckets
from tests.support import collect_tuples


@pytest.mark.parametrize("fan_out", [100, 7, 3])
def test_each_group_contains_exactly_one_complete_bucket(spark, fan_out):
    def assign_buckets(batch):
        numbers = batch["id"].to_numpy()
        yield pa.table({"bucket": numbers % 23, "number": numbers})

    def sum_bucket(items):
        (bucket,) = np.unique(items["bucket"])
        return pa.table(
            {"bucket": [bucket], "total": [items["number"].to_numpy().sum()]}
        )

    shuffled_df = Exchange(23, lambda items: items, fan_out).send(
        spark.range(0, 999, 1, 4), assign_buckets
    )
    actual = collect_tuples(
        map_buckets(shuffled_df, sum_bucket, "bucket long, total long")
    )
    assert sorted(actual) == [
        (bucket, sum(range(bucket, 999, 23))) for bucket in range(23)
    ]
