"""Join strategies for skewed data, where one key holds a large share of the rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    grouping,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from quietshelf.storage.scratch import materialize

# Rows per side in one tile of a many-to-many join, yielding about a million pairs per tile.
TILE_ROWS = 1000

# Beyond this limit, extra bands only replicate the other side without adding parallelism.
_MAX_BANDS = 100_000

# Hot keys are detected in a sample: a key is hot if it has at least 1/_HOT_KEY_DIVISOR of its rows.
_SAMPLE_FRACTION = 0.01
_HOT_KEY_DIVISOR = 500


def _hide_partitioning(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hide the partitioning on ``keys`` from the optimizer without changing their values."""
    return df.withColumns({key: when(isnotnull(key), col(key)) for key in keys})


def lookup(
    fact_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly
    from a shuffle and no downstream step relies on the join's partitioning. Aggregating by the
    join key just before or after the join silently disables the split. Hiding the partitioning
    of the lookup table and the result keeps it enabled. A table that Spark measures as small is
    still broadcast.
    """
    keys = [on] if isinstance(on, str) else on
    return _hide_partitioning(
        fact_df.join(_hide_partitioning(lookup_df, keys), keys, how), keys
    )


def shuffled_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` as a sort-merge join, so neither side is broadcast.

    Spark estimates exploded rows at their size before the explode, and a stored table of
    repeated keys at its file size. Either can be a hundred times larger in memory.
    """
    return lookup(fact_df, lookup_df.hint("merge"), on, how)


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle tasks needed to use the whole cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _will_be_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(keys: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table of fixed-width keys for broadcast if it has at most ``max_rows`` rows.

    Use this when the other side is so wide that broadcasting pays off far above Spark's threshold.
    """
    return broadcast(keys) if keys.count() <= max_rows else keys


def _find_hot_keys(fact_df: DataFrame, key: str) -> list:
    """Return the keys that account for at least ``1 / _HOT_KEY_DIVISOR`` of the sampled rows.

    At most ``_HOT_KEY_DIVISOR`` keys can qualify, which bounds the rows collected.
    """
    sample = fact_df.select(col(key).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    counts = sample.rollup("key").agg(
        count("*").alias("rows"), grouping("key").alias("total")
    )
    top_counts = counts.orderBy(desc("total"), desc("rows")).take(_HOT_KEY_DIVISOR + 1)
    return [
        row.key
        for row in top_counts[1:]
        if row.rows * _HOT_KEY_DIVISOR >= top_counts[0].rows
    ]


def salted_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a salted ``lookup`` for raw data, where a hot key may consist of many duplicate rows.

    Duplicates compress so well that AQE, which measures shuffle bytes, does not detect the skew.
    Unless the lookup table is small enough to broadcast, this finds hot keys in a sample and
    salts their rows, and those with a null key, to distribute them across all tasks.
    """
    if _will_be_broadcast(lookup_df):
        return fact_df.join(lookup_df, key, how)

    num_salts = task_count(fact_df.sparkSession)
    is_hot = col(key).isin(_find_hot_keys(fact_df, key))
    # Use a hash instead of a random number so the salt is deterministic across task retries.
    salt = pmod(xxhash64(*fact_df.columns, spark_partition_id()), lit(num_salts))
    salted_df = fact_df.withColumn(
        "_salt", when(is_hot | isnull(key), salt).otherwise(0)
    )
    salt_values = sequence(
        lit(0).cast("long"), when(is_hot, num_salts - 1).otherwise(0)
    )
    replicated_df = lookup_df.withColumn("_salt", explode(salt_values))
    return lookup(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")


def repartition_across_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition evenly or by ``keys``, for compute-heavy work Spark would under-parallelize."""
    return df.repartition(task_count(df.sparkSession), *keys)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join that distributes each hot key's output across all tasks.

    AQE detects skew by input bytes, so it misses keys with small input and very large output.
    Each side of a hot key is hashed into buckets (bands) of about ``tile_rows`` rows, and each
    pair of bands (a tile) is joined independently. Rows should be distinct within each side.
    """

    def count_bands(df: DataFrame, output_column: str) -> DataFrame:
        required_bands = ceil(count("*") / tile_rows)
        return df.groupBy(keys).agg(
            least(required_bands, lit(_MAX_BANDS)).alias(output_column)
        )

    def band_count(side: str) -> Column:
        return coalesce(col(f"{side}_bands"), lit(1))

    hot_keys = materialize(
        count_bands(left, "left_bands")
        .join(count_bands(right, "right_bands").hint("merge"), keys)
        .filter(greatest("left_bands", "right_bands") > 1),
        "crowded-keys",
    )
    if hot_keys.isEmpty():
        return repartition_across_tasks(left, *keys).join(
            repartition_across_tasks(right, *keys).hint("merge"), keys
        )
    tile_keys = [*keys, "left_band", "right_band"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        banded_df = (
            df.join(hot_keys, keys, "left")
            .withColumn(f"{side}_band", pmod(xxhash64(*df.columns), band_count(side)))
            .withColumn(
                f"{other_side}_band",
                explode(sequence(lit(0), band_count(other_side) - 1)),
            )
        )
        return repartition_across_tasks(
            banded_df.drop("left_bands", "right_bands"), *tile_keys
        )

    joined_df = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"), tile_keys
    )
    return joined_df.drop("left_band", "right_band")


def skew_safe_left_join(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Left join two tables that may both be skewed on the join key.

    AQE never splits the right side of a left join, so keys that are hot in the lookup table
    use ``tiled_join`` and all others use ``salted_lookup``.
    """
    key_counts = lookup_df.filter(isnotnull(key)).groupBy(key).count()
    hot_keys = materialize(
        key_counts.filter(col("count") > tile_rows).select(key), "crowded-keys"
    )
    if hot_keys.isEmpty():
        return salted_lookup(fact_df, lookup_df, key, "left")

    def get_hot_rows_with_ids(df: DataFrame, id_column: str) -> DataFrame:
        hot_df = lookup(df, hot_keys, key, "semi")
        return materialize(
            hot_df.withColumn(id_column, monotonically_increasing_id()), "copies"
        )

    remaining_dfs = [lookup(df, hot_keys, key, "anti") for df in (fact_df, lookup_df)]
    tiled_df = tiled_join(
        get_hot_rows_with_ids(fact_df, "_fact"),
        get_hot_rows_with_ids(lookup_df, "_entry"),
        [key],
        tile_rows,
    )
    return salted_lookup(*remaining_dfs, key, "left").unionByName(
        tiled_df.drop("_fact", "_entry")
    )
