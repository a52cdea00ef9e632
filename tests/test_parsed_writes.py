"""Test writing parsed records in a Spark session without the recommended settings."""

from pyspark.sql import DataFrameWriter

from billdock.plans.staging import parse_records, store_parsed
from tests.builders import make_extract_rows, make_record, table, values

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_parsed_records_are_partitioned_by_status_without_sorting(
    spark, spark_settings, warehouse_of, monkeypatch
):
    spark_settings({MAX_CONCURRENT_WRITERS_KEY: 0})
    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writer_limits.append(int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    # The malformed amount is synthetic test data.
    raw_df = table(
        spark,
        "extract_records",
        make_extract_rows(
            make_record(), " ", make_record(charges="1,00"), make_record()
        ),
    )
    with warehouse_of().transaction() as txn:
        extract = store_parsed(txn, parse_records(raw_df), "lines", ["record_id"])
    assert (
        writer_limits == [4]
        and spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
    )
    assert values(txn.table("lines"), "record_id") == [1, 4]
    assert values(extract.rejected, "record_id") == [3]
