"""Default Spark configuration for the jobs. The library itself works with any SparkSession."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Applied unless overridden by the deployment.
DEFAULTS = {
    "spark.app.name": "quietshelf",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join, avoiding a sort, when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use RocksDB because the streaming jobs' state does not fit in the JVM heap.
_STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports costs an extra read per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _single_node_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for local mode, which does not benefit from 200 shuffle partitions."""
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return {}
    return {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}


def set_if_unset(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Precedence: ``settings``, deployment config, then ``DEFAULTS``."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    set_if_unset(spark, _single_node_defaults(spark))
    return spark


@contextmanager
def temporary_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    applied_keys = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def streaming_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply stateful streaming defaults while a query starts. The query keeps its own copy."""
    return temporary_defaults(spark, _STREAMING_DEFAULTS | _single_node_defaults(spark))
