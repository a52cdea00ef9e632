"""Test streaming jobs with late data, duplicate input and mid-batch failures."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from billdock.sources import filesystem
from billdock.sources.warehouse import FILE_COLUMN
from billdock.streaming import bills, ingest, landing, monitors, sink
from billdock.streaming.backfill import backfill, in_file_order
from tests.builders import (
    make_claim,
    make_extract_rows,
    make_df,
    make_record,
    table,
    values,
)

START = datetime(2024, 1, 1, 12)


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of(claims=[make_claim(1, "C1")])


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a helper that writes deliveries to the landing directory and runs a job on all available input."""

    def run_job(job, *deliveries: list[dict]):
        for rows in deliveries:
            landing.land(table(spark, "extract_records", rows), str(tmp_path))
        job(landing.read_landing_stream(spark, str(tmp_path)), warehouse).trigger(
            availableNow=True
        ).start().awaitTermination()
        return warehouse.snapshot()

    return run_job


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_its_commit", "after_its_commit"]
)
@pytest.mark.parametrize(
    ("job", "n_records"),
    [
        (
            ingest.ingest_details,
            lambda snapshot: snapshot.table("streamed_details").count(),
        ),
        (
            monitors.track_new_providers,
            lambda snapshot: monitors.read_current_new_providers(snapshot)
            .first()
            .n_records,
        ),
    ],
    ids=["stateless", "stateful"],
)
def test_records_are_counted_exactly_once_after_mid_batch_failure(
    feed, monkeypatch, job, n_records, committed
):
    original_publish_text = filesystem.publish_text

    def fail_on_publish(*args) -> None:
        if committed:
            original_publish_text(*args)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(filesystem, "publish_text", fail_on_publish)
        feed(job, make_extract_rows(make_record(), make_record()))
    assert n_records(feed(job, make_extract_rows(make_record(), first_id=3))) == 3


def test_micro_batch_is_retried_on_commit_conflict(spark, feed):
    def build_copy_writer(stream_df, warehouse):
        def write_batch(txn, batch_df):
            txn.append("copied", batch_df)
            if "other" not in txn.table_names:
                with warehouse.transaction() as concurrent_txn:
                    concurrent_txn.append("other", spark.range(1))

        return sink.build_transactional_writer(
            stream_df, warehouse, "copy", write_batch
        )

    snapshot = feed(build_copy_writer, make_extract_rows(make_record()))
    assert [snapshot.table(name).count() for name in ("copied", "other")] == [1, 1]


def test_concurrent_jobs_process_new_deliveries_into_shared_warehouse(
    spark, warehouse, tmp_path
):
    jobs = (ingest.ingest_details, monitors.track_intake)
    active_queries = [
        job(landing.read_landing_stream(spark, str(tmp_path)), warehouse).start()
        for job in jobs
    ]
    try:
        for first_id in (1, 3):
            landing.land(
                table(
                    spark,
                    "extract_records",
                    make_extract_rows(make_record(), None, first_id=first_id),
                ),
                str(tmp_path),
            )
            for query in active_queries:
                query.processAllAvailable()
    finally:
        for query in active_queries:
            query.stop()
    assert values(warehouse.table("streamed_details"), "record_id") == [1, 3]
    assert values(
        warehouse.table("weekly_intake"), "n_rows", "n_blank", "total_charges"
    ) == [(4, 2, 200)]


def test_late_older_version_does_not_overwrite_newer_version(feed):
    feed(
        bills.track_totals,
        make_extract_rows(
            make_record(charges="7"), make_record(bill_number="B2"), arrived_at=START
        ),
    )
    older_rows = make_extract_rows(
        make_record(charges="9"),
        make_record(bill_sequence_id="2"),
        arrived_at=START - timedelta(1),
        first_id=8,
    )
    totals_df = bills.read_current_totals(feed(bills.track_totals, older_rows))
    assert sorted(totals_df.collect()) == [
        ("B1", 3, 2, 107, 160, START),
        ("B2", 1, 1, 100, 80, START),
    ]


def test_late_record_merges_two_delivery_sessions(feed):
    def make_line_rows(sequence_id: int) -> list[dict]:
        arrived_at = START + timedelta(hours=240 * sequence_id)
        return make_extract_rows(
            make_record(bill_sequence_id=str(sequence_id)),
            arrived_at=arrived_at,
            first_id=sequence_id,
        )

    separate_df = bills.read_current_deliveries(
        feed(bills.track_deliveries, make_line_rows(1), make_line_rows(3))
    )
    assert values(separate_df, "max_sequence", "n_records", "gapless") == [
        (1, 1, True),
        (3, 1, False),
    ]
    merged_df = bills.read_current_deliveries(
        feed(bills.track_deliveries, make_line_rows(2))
    )
    assert values(merged_df, "max_sequence", "n_records", "gapless") == [(3, 3, True)]


@pytest.mark.parametrize("increments", [1, 3])
def test_bill_loads_from_first_eligible_file_regardless_of_batching(
    warehouse_of, increments
):
    # The amount "x" is intentionally malformed.
    records = [
        *make_extract_rows(
            make_record(icd9_1="1"),
            make_record(icd9_1="2"),
            make_record(charges="x"),
            file_name="z",
            arrived_at=START,
        ),
        *make_extract_rows(
            make_record(charges="2"),
            file_name="b",
            arrived_at=START + timedelta(1),
            first_id=10,
        ),
        *make_extract_rows(
            *[make_record(charges="1")] * 2,
            file_name="a",
            arrived_at=START + timedelta(1),
            first_id=20,
        ),
    ]
    warehouse = warehouse_of(extract_records=records, claims=[make_claim(1, "C1")])
    snapshot = backfill(warehouse, ingest.import_bills, in_file_order, increments)
    assert values(snapshot.table("bills"), "id", "batch_id", "total_charges") == [
        (-1, -25, 2)
    ]
    assert values(snapshot.table("bill_sources"), "file_name") == ["a"]
    expected_counts = {
        "bill_lines": 2,
        "bill_notes": 1,
        "bill_ext": 1,
        "import_batches": 1,
        "import_quarantine": 1,
    }
    assert {
        name: snapshot.table(name).count() for name in expected_counts
    } == expected_counts
    with pytest.raises(FileExistsError):
        backfill(warehouse, ingest.import_bills)


def test_compaction_drops_only_superseded_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sink, "COMPACT_AFTER", 3)
    for step, keys in enumerate(["aab", "bc", "c", "d"]):
        with warehouse.transaction() as txn:
            sink.upsert(
                txn,
                "keyed",
                make_df(spark, key=list(keys), step=[step] * len(keys)),
                ["key"],
            )
    current_df = sink.read_current_rows(warehouse.snapshot(), "keyed", ["key"])
    assert sorted(current_df.collect()) == [
        ("a", 0),
        ("a", 0),
        ("b", 1),
        ("c", 2),
        ("d", 3),
    ]
    assert warehouse.table("keyed").count() == 5


def test_compaction_does_not_rewrite_large_base_folder(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sink, "COMPACT_AFTER", 3)
    for step, n_keys in enumerate([100_000, 3, 2, 1]):
        with warehouse.transaction() as txn:
            sink.upsert(
                txn,
                "keyed",
                spark.range(n_keys).withColumn("step", F.lit(step)),
                ["id"],
            )
        if not step:
            (base_folder,) = warehouse.snapshot().folders("keyed")
    assert warehouse.snapshot().folders("keyed")[:-1] == [base_folder]
    assert warehouse.table("keyed").count() == 100_003
    current_df = sink.read_current_rows(warehouse.snapshot(), "keyed", ["id"])
    assert values(current_df.filter("id < 4"), "id", "step") == [
        (0, 3),
        (1, 2),
        (2, 1),
        (3, 0),
    ]


def test_late_bill_lookup_skips_unrelated_history_files(feed):
    history_rows = make_extract_rows(
        *(make_record(bill_number=f"2023{month:02d}01") for month in range(1, 13))
    )
    stored_df = feed(bills.track_totals, history_rows).with_storage("line_versions")
    file_by_bill = dict(values(stored_df, "bill_number", FILE_COLUMN))
    unrelated_files = set(file_by_bill.values()) - {
        file_by_bill["20230101"],
        file_by_bill["20231201"],
    }
    assert len(unrelated_files) >= 8
    for file in unrelated_files:
        # Corrupt the file so that the job fails if it reads it.
        Path(file.removeprefix("file:")).write_text("unreadable")
    late_records = (
        make_record(bill_number=number, bill_sequence_id="2")
        for number in ("20230101", "20231201")
    )
    totals_df = bills.read_current_totals(
        feed(bills.track_totals, make_extract_rows(*late_records, first_id=20))
    )
    assert [n_lines for _, n_lines in values(totals_df, "bill_number", "n_lines")] == [
        2,
        *[1] * 10,
        2,
    ]


def test_compaction_merges_bill_line_versions(feed, monkeypatch):
    monkeypatch.setattr(sink, "COMPACT_AFTER", 2)
    for record_id in (1, 2, 3):
        snapshot = feed(
            bills.track_totals,
            make_extract_rows(make_record(charges=str(record_id)), first_id=record_id),
        )
    assert snapshot.table("line_versions").count() == 1
    assert values(
        bills.read_current_totals(snapshot), "n_records", "total_charges"
    ) == [(3, 3)]


def test_available_ids_are_recomputed_only_after_another_job_writes(
    spark, warehouse, feed, monkeypatch
):
    scanned_versions = []
    original_free_ids = ingest._free_ids
    monkeypatch.setattr(
        ingest,
        "_free_ids",
        lambda txn: scanned_versions.append(txn.version) or original_free_ids(txn),
    )
    for record_id in (1, 2):
        feed(
            ingest.import_bills,
            make_extract_rows(
                make_record(bill_number=f"B{record_id}"), first_id=record_id
            ),
        )
    assert len(scanned_versions) == 1
    with warehouse.transaction() as txn:
        txn.append(
            "bill_lines", table(spark, "bill_lines", [{"id": 50, "claim_bill_id": -7}])
        )
    snapshot = feed(
        ingest.import_bills,
        make_extract_rows(make_record(bill_number="B3"), first_id=3),
    )
    assert values(snapshot.table("bill_lines"), "id", "claim_bill_id") == [
        (1, -1),
        (2, -2),
        (50, -7),
        (51, -8),
    ]


def test_bill_is_buffered_until_delivery_is_fully_read(spark, warehouse, tmp_path):
    lines = make_extract_rows(make_record(), make_record(bill_sequence_id="2"))
    landing.land(
        table(spark, "extract_records", lines).repartitionByRange(2, "record_id"),
        str(tmp_path),
    )
    rate_limited_df = landing.read_landing_stream(spark, str(tmp_path), max_bytes=1)
    ingest.import_bills(rate_limited_df, warehouse).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert warehouse.snapshot().last_increment("bills") == 1
    assert values(warehouse.table("bills"), "total_charges") == [200]
    assert warehouse.table("waiting_records").isEmpty()


def test_backfill_writes_landing_files_without_sorting_record_text(
    spark, spark_settings, warehouse_of, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet
    spark_settings({config_key: 0})
    spark.conf.unset(config_key)

    def parquet_spy(writer, path):
        if "/landing/" in path:
            writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    snapshot = backfill(
        warehouse_of(extract_records=make_extract_rows(make_record(), make_record())),
        ingest.ingest_details,
    )
    assert writer_limits == [4] and spark.conf.get(config_key, None) is None
    assert values(snapshot.table("streamed_details"), "record_id") == [1, 2]
