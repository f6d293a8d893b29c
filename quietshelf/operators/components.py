"""Cluster records that are transitively linked by shared keys, using connected components.

The graph is contracted iteratively: each node maps to the lowest-hashed node among itself and its
neighbours (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Each new
hash order is expected to eliminate a constant fraction of the nodes, so even a long chain converges
in a logarithmic number of steps. Fully contracted components are excluded from later steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from quietshelf.operators.joins import shuffled_lookup
from quietshelf.storage.scratch import materialize, short_lived_tables

# Reusing a hash order keeps the leader of a large group stable, so star graphs converge quickly.
_STEPS_PER_ORDER = 3


def _priority(node_col: str, step: int) -> Column:
    return xxhash64(lit(step // _STEPS_PER_ORDER), node_col)


def _build_edges(rows: DataFrame, column: str, other: str) -> DataFrame:
    endpoints = least(column, other).alias("low"), greatest(column, other).alias("high")
    return materialize(
        rows.filter(col(column) != col(other)).select(*endpoints).distinct(), "edges"
    )


def _build_star_edges(node_keys: DataFrame) -> DataFrame:
    """Connect nodes that share a key to one hub, so n nodes produce n - 1 edges instead of n^2."""
    hubs = (
        node_keys.groupBy("key")
        .agg(
            min_by("node", _priority("node", 0)).alias("hub"),
            count("*").alias("holders"),
        )
        .filter(col("holders") > 1)
    )
    return shuffled_lookup(node_keys, hubs, "key").select("node", "hub")


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Select each node's leader: the lowest-hashed node among itself and its neighbours."""
    low_sorts_first = _priority("low", step) < _priority("high", step)
    candidates = edges.select(
        explode(array("low", "high")).alias("node"),
        when(low_sorts_first, col("low")).otherwise(col("high")).alias("candidate"),
    )
    leader = min_by("candidate", _priority("candidate", step))
    return materialize(
        candidates.groupBy("node").agg(leader.alias("leader")), "leaders"
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        edges = shuffled_lookup(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint
        )
    return _build_edges(edges, "low_leader", "high_leader")


def _replace_with_leaders(
    rows: DataFrame, column: str, leaders: DataFrame
) -> DataFrame:
    """Replace the node IDs in ``column`` with their leaders, leaving unmatched nodes unchanged."""
    mapping = leaders.select("node", "leader").toDF(column, "_next")
    joined = shuffled_lookup(rows, mapping, column, "left")
    return joined.withColumn(column, coalesce("_next", column)).select(rows.columns)


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``leader``, the representative of its connected component.

    ``raw_edges`` must have two columns of node IDs. Nodes with no edge to another node are omitted.
    """
    with short_lived_tables(raw_edges.sparkSession) as persist_result:
        edges = _build_edges(raw_edges, *raw_edges.columns)
        leaders_by_step = [_select_leaders(edges, 0)]
        while not (edges := _contract(edges, leaders_by_step[-1])).isEmpty():
            leaders_by_step.append(_select_leaders(edges, len(leaders_by_step)))

        # Compose the mappings in reverse order so each large early table is joined only once.
        leaders = leaders_by_step.pop()
        for step_leaders in reversed(leaders_by_step):
            leaders = _replace_with_leaders(step_leaders, "leader", leaders)
        return persist_result(leaders, "components")


def cluster_by_keys(records: DataFrame, keys: Column) -> DataFrame:
    """Add a ``cluster`` ID that is unique to each group of transitively linked records.

    ``keys`` is an array of each record's match keys. Records that share a key are linked, and null
    keys are ignored.
    """
    with short_lived_tables(records.sparkSession) as persist_result:
        # Materialize first: the generated IDs are non-deterministic and could change if recomputed.
        nodes = materialize(
            records.withColumn("cluster", monotonically_increasing_id()), "nodes"
        )
        node_keys = nodes.select(
            col("cluster").alias("node"), explode(keys).alias("key")
        )
        leaders = connected_components(
            _build_star_edges(node_keys.filter(col("key").isNotNull()))
        )
        return persist_result(
            _replace_with_leaders(nodes, "cluster", leaders), "clusters"
        )
