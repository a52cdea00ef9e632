"""Read and publish deliveries of `extract_records` in the landing directory that the streaming jobs consume.

A delivery is a subdirectory whose name includes its record count. This lets jobs detect partially published
deliveries on storage without atomic renames, such as object stores.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billdock.schemas import get_columns, get_ddl
from billdock.sources import filesystem

DELIVERY_COLUMN = "delivery"
_SCHEMA = get_ddl("extract_records")
_RECORD_COUNT_MARKER = "-records-"


def read_landing_stream(
    spark: SparkSession, landing: str, max_bytes: int | None = None
) -> DataFrame:
    """Read the landing directory as a stream, adding each record's delivery name as `DELIVERY_COLUMN`.

    If `max_bytes` is set, a backlog is processed in micro-batches of roughly that many bytes of Parquet data.
    """
    reader = spark.readStream.schema(_SCHEMA).options(
        **({"maxBytesPerTrigger": max_bytes} if max_bytes else {})
    )
    records = reader.parquet(landing, recursiveFileLookup=True)
    return records.withColumn(
        DELIVERY_COLUMN, F.element_at(F.split("_metadata.file_path", "/"), -2)
    )


def find_incomplete_deliveries(records: DataFrame) -> list[str]:
    """Return the names of deliveries that have fewer rows in `records` than their expected record count."""
    expected_count = F.regexp_extract(
        DELIVERY_COLUMN, rf"{_RECORD_COUNT_MARKER}([0-9]+)\z", 1
    ).try_cast("bigint")
    return [
        name
        for name, _ in records.groupBy(DELIVERY_COLUMN)
        .count()
        .filter(F.col("count") < expected_count)
        .collect()
    ]


def read_landing_table(spark: SparkSession, landing: str) -> DataFrame:
    """Read the landing directory as a batch DataFrame, which is empty if the directory does not exist yet."""
    paths = [landing] if filesystem.exists(spark, landing) else []
    return spark.read.schema(_SCHEMA).parquet(*paths, recursiveFileLookup=True)


def incoming_path(landing: str) -> str:
    """Return a unique staging path under the landing directory, hidden from streaming readers."""
    return filesystem.unique_child_path(f"{landing}/_incoming")


def publish_delivery(spark: SparkSession, staging_path: str, landing: str) -> None:
    """Rename a fully written staging directory so that streaming readers can see it."""
    n_records = spark.read.schema(_SCHEMA).parquet(staging_path).count()
    filesystem.move(
        spark,
        staging_path,
        f"{filesystem.unique_child_path(landing)}{_RECORD_COUNT_MARKER}{n_records}",
    )


def land(records: DataFrame, landing: str) -> None:
    """Write `records` to a staging path, then publish them as a single delivery."""
    staging_path = incoming_path(landing)
    records.select(*get_columns("extract_records")).write.parquet(staging_path)
    publish_delivery(records.sparkSession, staging_path, landing)
