"""Pack documents into shards using best-fit decreasing, co-locating identical texts.

Groups of the same size are interchangeable, so bin packing needs only a histogram of group sizes
to give the same result as placing groups individually. There are at most sqrt(2 * total bytes)
distinct sizes. Only the histogram is collected to the driver; grouping, ranking and row numbering
run on the executors.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
)

from quietshelf.llm import balanced_tree
from quietshelf.llm.frames import text_bytes, working_tables
from quietshelf.operators.joins import lookup
from quietshelf.operators.ranking import running_total
from quietshelf.storage.scratch import materialize

# Per-row overhead in addition to the text: the document ID.
ROW_BYTES = 8

# (group size, group count) pairs, sorted by size in descending order.
Histogram = Sequence[tuple[int, int]]


class Placement(NamedTuple):
    """A run of same-size groups assigned to ``shard``, ending at 1-based group number ``last``."""

    size: int
    last: int
    shard: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> Iterator[Placement]:
    """Assign each group to the fullest shard it fits in, creating a new shard if needed.

    Ties go to the lowest shard ID. A group that exceeds the capacity gets its own shard.
    """
    free_space_tree, num_shards = None, 0
    for size, count in histogram:
        num_placed = 0
        while num_placed < count:
            best_fit, free_space_tree = balanced_tree.pop_ceiling(
                free_space_tree, (size, 0)
            )
            if best_fit is None:
                best_fit = (max(capacity, size), num_shards)
                num_shards = num_shards + 1
            free_bytes, shard = best_fit
            # This shard remains the best fit as long as another group of this size fits.
            num_to_place = min(count - num_placed, free_bytes // size)
            num_placed += num_to_place
            free_space_tree = balanced_tree.insert(
                free_space_tree, (free_bytes - num_to_place * size, shard)
            )
            yield Placement(size, num_placed, shard)


def find_shard_capacity(histogram: Histogram, shards: int) -> int:
    """Find a capacity that needs at most ``shards`` shards, where one byte less would need more."""
    remaining_bytes = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in histogram:
        if size * remaining_shards <= remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size * count
        remaining_shards = remaining_shards - count
    min_capacity = -(-remaining_bytes // remaining_shards)

    def is_feasible(slack: int) -> bool:
        placements = best_fit_decreasing(histogram, min_capacity + slack)
        return all(placement.shard < shards for placement in placements)

    low, high = 0, 0
    while not is_feasible(high):
        low, high = high + 1, 2 * high + 1
    return min_capacity + bisect_left(range(high), True, lo=low, key=is_feasible)


def _build_placement_table(
    spark: SparkSession, placements: Iterator[Placement]
) -> DataFrame:
    row_type = pa.struct({"size": pa.int64(), "last": pa.int64(), "shard": pa.int32()})
    placements_df = spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(placements, row_type))
    )
    runs = sort_array(collect_list(struct("last", "shard")))
    return placements_df.groupBy(col("size").alias("bytes")).agg(runs.alias("runs"))


def _assign_groups_to_shards(
    members_df: DataFrame, shards: int | None, capacity: int | None
) -> DataFrame:
    groups_df = materialize(
        members_df.groupBy("group").agg(F.sum("size").alias("bytes")), "groups"
    )
    size_counts = groups_df.groupBy("bytes").count().toArrow().to_pydict()
    histogram = sorted(zip(size_counts["bytes"], size_counts["count"]), reverse=True)
    placements = best_fit_decreasing(
        histogram, capacity or find_shard_capacity(histogram, shards)
    )

    numbered_df = running_total(groups_df, "bytes", "group", lit(1), "number")
    joined_df = lookup(
        numbered_df,
        _build_placement_table(members_df.sparkSession, placements),
        "bytes",
    )
    matching_run = F.filter("runs", lambda run: run["last"] >= col("number"))[0]
    return joined_df.select("group", matching_run["shard"].alias("shard"))


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    keep_text: bool = False,
) -> DataFrame:
    """Add ``size`` in bytes, a 0-based ``shard`` and a 0-based ``slot`` within the shard.

    Pass either ``capacity`` in bytes, to keep the shard count low, or ``shards``, to search for a
    capacity that balances that many shards. The text column is dropped unless ``keep_text`` is set.

    Rows with identical text, including duplicate rows, get consecutive slots in one shard, ordered
    by ``doc_id`` (nulls first). Null texts have the same size as empty ones but form a separate
    group. A group that exceeds the capacity, such as one very long text, gets its own shard.
    Same-size groups are ordered by digest, so the result is independent of partitioning.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    input_df = docs.drop("size", "shard", "slot")
    row_struct = struct("*") if keep_text else struct("*").dropFields("text")
    members_df = input_df.select(
        row_struct.alias("row"),
        (octet_length(text_bytes()).cast("long") + ROW_BYTES).alias("size"),
        unhex(coalesce(sha2("text", 256), lit(""))).alias("group"),
    )
    with working_tables(docs.sparkSession) as persist_result:
        members_df = materialize(members_df, "members")
        assigned_df = lookup(
            members_df, _assign_groups_to_shards(members_df, shards, capacity), "group"
        )
        sort_key = struct("group", "row.doc_id").alias("order")
        assigned_df = materialize(
            assigned_df.select("row", "size", "shard", sort_key), "placed"
        )
        numbered_df = running_total(assigned_df, "shard", "order", lit(1), "number")
        slot = (col("number") - 1).alias("slot")
        return persist_result(
            numbered_df.select("row.*", "size", "shard", slot), "shards"
        )


def write_shards(
    docs: DataFrame,
    path: str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> None:
    """Write the documents to a new ``path`` as Parquet, partitioned by shard and sorted by slot."""
    with working_tables(docs.sparkSession):
        assigned_df = assign_shards(
            docs, capacity=capacity, shards=shards, keep_text=True
        )
        assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
