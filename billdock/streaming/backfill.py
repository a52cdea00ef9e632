"""Backfill a streaming job's tables by replaying a stored extract through it."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from billdock.operators.numbering import number_rows
from billdock.session import unsorted_writes
from billdock.sources import filesystem
from billdock.sources.warehouse import Snapshot, Warehouse
from billdock.streaming import landing


def in_landing_order(records: DataFrame, increments: int) -> DataFrame:
    """Add an `increment` column that splits the records into record id ranges with roughly equal row counts."""
    boundaries = records.approxQuantile(
        "record_id", [i / increments for i in range(1, increments)], 0.01
    )
    exceeds_boundary = (
        (F.col("record_id") > boundary).cast("int") for boundary in boundaries
    )
    return records.withColumn("increment", sum(exceeds_boundary, F.lit(0)))


def in_file_order(records: DataFrame, increments: int) -> DataFrame:
    """Add an `increment` column that groups whole files, ordered by first arrival time and then file name."""
    files = records.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrival"))
    files = number_rows(files, "place", order=["first_arrival", "file_name"], first=0)
    increment = F.expr(f"place * {increments} div {max(files.count(), 1)}")
    return records.join(
        files.select("file_name", increment.alias("increment")), "file_name"
    )


def backfill(
    warehouse: Warehouse,
    job: Callable[[DataFrame, Warehouse], DataStreamWriter],
    assign_increments: Callable[[DataFrame, int], DataFrame] = in_landing_order,
    increments: int = 3,
) -> Snapshot:
    """Replay all of a warehouse's `extract_records` through a streaming job and return the resulting snapshot.

    Records are written to `<root>/landing`, which can also receive later deliveries. The job stops after each
    increment and restarts from its checkpoint, like a scheduled job.
    """
    landing_folder = f"{warehouse.root}/landing"
    if filesystem.list_names(warehouse.spark, landing_folder):
        raise FileExistsError(
            f"{landing_folder} holds deliveries already; run the job on those instead."
        )
    for _ in _land_increments(
        assign_increments(warehouse.table("extract_records"), increments),
        landing_folder,
    ):
        writer = job(
            landing.read_landing_stream(warehouse.spark, landing_folder), warehouse
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    return warehouse.snapshot()


def _land_increments(records: DataFrame, landing_folder: str) -> Iterator[None]:
    """Stage all increments in a single write, then publish them one at a time, yielding after each."""
    spark = records.sparkSession
    staging_path = landing.incoming_path(landing_folder)
    with unsorted_writes(spark):
        records.write.partitionBy("increment").parquet(staging_path)
    partition_names = sorted(
        filesystem.list_names(spark, staging_path),
        key=lambda name: int(name.partition("=")[2]),
    )
    if not partition_names:
        # Publish an empty delivery so that the job still creates its tables.
        landing.land(records, landing_folder)
        yield
    for name in partition_names:
        landing.publish_delivery(spark, f"{staging_path}/{name}", landing_folder)
        yield
