"""SparkSession setup with the recommended configuration for billdock jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# These settings do not affect results, except that ANSI mode raises an error when a monetary amount overflows.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming state holds one row per provider, which is too large to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Padded records compress about 30:1, so even a small file is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Concurrent writers avoid a sort when parsed records are written partitioned by status.
    _MAX_WRITERS_CONF: "4",
    # An import compiles more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression is slow for records this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("billdock").config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers, unless already configured, so writes to a few partitions skip the sort."""
    if spark.conf.get(_MAX_WRITERS_CONF, None) is not None:
        yield
        return
    spark.conf.set(_MAX_WRITERS_CONF, RECOMMENDED_SETTINGS[_MAX_WRITERS_CONF])
    try:
        yield
    finally:
        spark.conf.unset(_MAX_WRITERS_CONF)
