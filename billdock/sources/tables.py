"""Read tables by name from a warehouse or a plain folder of `<table>.parquet` datasets."""

from pyspark.sql import DataFrame, SparkSession

from billdock.schemas import get_ddl
from billdock.sources.warehouse import open_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return open_folder(spark, data_dir, [name]).table(name)


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame with the declared schema if the table is missing."""
    snapshot = open_folder(spark, data_dir, [name])
    return (
        snapshot.table(name)
        if name in snapshot.table_names
        else spark.read.schema(get_ddl(name)).parquet()
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same snapshot."""
    return list(map(open_folder(spark, data_dir, names).table, names))
