"""Test the import end to end on a synthetic extract, including idempotency and failure handling."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from billdock.extract.records import accepted_records
from billdock.plans import bills, providers
from billdock.plans.batches import purge_batch
from billdock.plans.claims import export_unmatched_records
from billdock.plans.importing import BatchInUseError, release_held_bills, run_import
from billdock.plans.queries import BATCH_TABLES, IMPORTED_TABLES
from billdock.plans.staging import ControlTotalError
from billdock.settings import ClaimScope, ImportSettings
from billdock.sources.warehouse import Snapshot, Warehouse
from tests.builders import (
    make_claim,
    make_extract_rows,
    make_df,
    make_record,
    table,
    values,
    write_tables,
)

# The last two records are intentionally invalid.
EXTRACT = make_extract_rows(
    make_record(
        bill_number="NEW",
        bill_type_code="131",
        bill_sequence_id="000001",
        ppo_discount="5",
    ),
    make_record(
        bill_number="NEW",
        bill_type_code="131",
        bill_sequence_id="000002",
        allowed="0.005",
    ),
    make_record(bill_number="STORED"),
    make_record(
        bill_number="WAITING",
        claim_number="C9",
        claimant_last_name="Doe",
        provider_last_name="Second Clinic",
    ),
    make_record(bill_number="TORN", icd9_1="1"),
    make_record(bill_number="TORN", icd9_1="2"),
    make_record(bill_number="BAD", charges="1,00"),
    "  ",
)
STORED = {
    "claims": [
        make_claim(9, "C1"),
        make_claim(5, "c1 "),
        make_claim(2, "C1", employer_id=1),
    ],
    "providers": [
        {"id": 40, "tax_id": "000000001-9998"},
        {"id": 41, "tax_id": "000000001-0000"},
    ],
    "bills": [{"id": -10, "batch_id": -1, "account_number": "STORED-01"}],
    # Orphaned line referencing the bill ID that would otherwise be allocated next.
    "bill_lines": [{"id": 70, "claim_bill_id": -11}],
}


def contents(snapshot: Snapshot, table_names=IMPORTED_TABLES) -> dict[str, set]:
    return {
        name: set(snapshot.table(name).drop("is_new").collect()) for name in table_names
    }


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory) -> Warehouse:
    data_dir = write_tables(
        tmp_path_factory.mktemp("tables"), extract_records=EXTRACT, **STORED
    )
    warehouse = Warehouse.copy_of(spark, data_dir)
    run_import(warehouse, warehouse.table("extract_records"))
    return warehouse


def test_import_records_outcome_per_bill_number(imported):
    assert values(
        imported.table("import_outcomes"), "bill_number", "outcome", "claim_id"
    ) == [
        ("NEW", "loaded", 5),
        ("STORED", "already_loaded", None),
        ("TORN", "conflict", None),
        ("WAITING", "no_claim", None),
    ]


def test_new_bill_skips_ids_referenced_by_orphaned_lines(imported):
    lines_df = imported.table("bill_lines").selectExpr(
        "id", "claim_bill_id", "control_number", "double(allowed) allowed"
    )
    assert sorted(lines_df.collect()) == [
        (70, -11, None, None),
        (71, -12, "NEW000001", 85),
        (72, -12, "NEW000002", 0.005),
    ]
    assert values(imported.table("bill_ext"), "claim_bill_id") == [-12, -10]


def test_bill_note_has_import_timestamp(imported):
    (note,) = imported.table("bill_notes").collect()
    assert (note.id, note.notes) == (-12, "BillType: 131\r\nPPO Network: ")
    assert abs(
        datetime.now(timezone.utc).replace(tzinfo=None) - note.noted_at
    ) < timedelta(minutes=20)


def test_tax_suffixes_wrap_around_and_collisions_are_reported(imported):
    published_df = imported.table("providers").filter("status = 9")
    assert values(published_df, "id", "tax_id") == [
        (42, "000000001-9999"),
        (43, "000000001-0000"),
    ]
    assert values(imported.table("provider_stage"), "id", "tax_suffix", "is_new") == [
        (1, "9999", 1),
        (2, "0000", 1),
    ]
    assert imported.table("tax_id_collisions").collect() == [(-25, "000000001-0000", 2)]


def test_reports_and_history_are_stored_by_batch_id(imported):
    snapshot = imported.snapshot()
    assert snapshot.batch("header_conflicts", -25).collect() == [("TORN", 2, "icd9_1")]
    assert values(snapshot.batch("missing_claims", -25), "claimant_last_name") == [
        "Doe"
    ]
    assert values(snapshot.batch("quarantine_history", -25), "record_text") == [
        EXTRACT[6]["record_text"]
    ]
    assert [
        snapshot.batch(name, -25).count()
        for name in ("header_history", "detail_history")
    ] == [5, 6]
    assert (
        snapshot.table("staged_headers").collect()
        == snapshot.batch("header_history", -25).collect()
    )


def test_import_creates_single_commit_and_preserves_existing_rows(imported):
    assert imported.snapshot().version == 2
    before = contents(imported.snapshot(1))
    after = contents(imported.snapshot())
    assert all(before[name] < after[name] for name in IMPORTED_TABLES)


def test_purge_reverts_import_without_rewriting_older_bills(spark, imported):
    with Warehouse.copy_of(spark, imported.root).transaction() as txn:
        purge_batch(txn, -25)
    restored_tables = [name for name in BATCH_TABLES if name != "bill_ext"]
    assert contents(txn, restored_tables) == contents(
        imported.snapshot(1), restored_tables
    )
    assert values(txn.table("bill_ext"), "claim_bill_id") == [-10]
    assert txn.folders("bill_lines")[0] == imported.snapshot(1).folders("bill_lines")[0]


def test_import_is_idempotent_and_rejects_different_extract_for_same_batch(
    spark, imported
):
    rerun_result = run_import(imported, table(spark, "extract_records", EXTRACT[::-1]))
    assert rerun_result.repeated and values(
        rerun_result.summary(), "n_records", "n_loaded", "n_new_providers"
    ) == [(8, 1, 0)]
    with pytest.raises(BatchInUseError):
        run_import(
            imported,
            table(
                spark,
                "extract_records",
                make_extract_rows(make_record(bill_number="OTHER")),
            ),
        )
    assert imported.snapshot().version == 2
    assert values(
        imported.table("header_history").filter("bill_number = 'NEW'"), "claim_bill_id"
    ) == [-12]


def test_purged_batch_can_be_reimported(spark, warehouse_of):
    warehouse = warehouse_of(claims=[make_claim(1, "C1")])
    for bill_number in ("FIRST", "SECOND"):
        with warehouse.transaction() as txn:
            purge_batch(txn, -25)
        run_import(
            warehouse,
            table(
                spark,
                "extract_records",
                make_extract_rows(make_record(bill_number=bill_number)),
            ),
        )
        assert values(warehouse.table("bills"), "id", "control_number") == [
            (-1, bill_number)
        ]
        assert values(
            warehouse.table("header_history"), "claim_bill_id", "bill_number"
        ) == [(-1, bill_number)]


def test_release_held_bills_is_idempotent_and_preserves_source_batch_history(
    spark, warehouse_of
):
    extract_rows = EXTRACT + make_extract_rows(
        make_record(bill_number="STILL", claim_number="C8", claimant_last_name="Roe"),
        first_id=20,
    )
    warehouse = warehouse_of(**STORED)
    run_import(warehouse, table(spark, "extract_records", extract_rows))
    with warehouse.transaction() as txn:
        txn.append("claims", table(spark, "claims", [make_claim(77, "c9")]))
    for _ in range(2):
        with warehouse.transaction() as txn:
            outcomes_df = release_held_bills(txn, -25, ImportSettings(batch_id=-26))
        assert values(outcomes_df, "bill_number", "outcome") == [
            ("STILL", "no_claim"),
            ("WAITING", "loaded"),
        ]
    before = warehouse.snapshot(2)
    after = warehouse.snapshot()
    assert after.version == 4
    assert values(
        after.table("bills").filter("batch_id = -26"), "id", "claim_id", "total_allowed"
    ) == [(-14, 77, 80)]
    assert ("WAITING", -14) in values(
        after.batch("header_history", -26), "bill_number", "claim_bill_id"
    )
    assert values(after.batch("missing_claims", -26), "claimant_last_name") == ["Roe"]
    for name in ("header_history", "detail_history", "import_outcomes"):
        assert (
            after.batch(name, -25).inputFiles() == before.batch(name, -25).inputFiles()
        )


def test_import_applies_sender_specific_settings(spark, warehouse_of):
    extract_rows = make_extract_rows(
        make_record(
            bill_number="2023A",
            charges="+0000012345",
            allowed="-5",
            ppo_discount="1.5",
            units="200",
        ),
        make_record(bill_number="2024A"),
        make_record(bill_number="2024A", provider_tax_id="000000002"),
        make_record(bill_number="2024B"),
    )
    warehouse = warehouse_of(
        claims=[make_claim(1, "C1")],
        bills=[
            {"id": 1, "account_number": "2023A-01"},
            {"id": 2, "account_number": "2024B-01"},
        ],
        providers=[
            {"id": 1, "tax_id": "000000001-7000"},
            {"id": 2, "tax_id": "000000002-0006"},
        ],
    )
    first_suffixes_df = make_df(spark, tax_id=["000000001"], next_suffix=[5000])
    settings = ImportSettings(
        implied_decimals=2, account_prefix="2024", first_suffixes=first_suffixes_df
    )
    result = run_import(
        warehouse, table(spark, "extract_records", extract_rows), settings
    )
    assert values(result.outcomes, "outcome") == [
        "already_loaded",
        "conflict",
        "loaded",
    ]
    (line,) = values(
        warehouse.table("bill_lines"),
        "charges",
        "final_allowance",
        "ppo_discount",
        "units",
    )
    assert list(map(float, line)) == [123.45, -0.05, 1.5, 200]
    assert values(result.new_providers, "tax_id") == [
        "000000001-5000",
        "000000002-0007",
    ]


def test_loading_bills_lines_and_notes_is_idempotent(spark, imported):
    headers_df = imported.table("staged_headers").filter("bill_number = 'NEW'")
    details_df = imported.table("staged_details")
    with Warehouse.copy_of(spark, imported.root).transaction() as txn:
        new_bills_df = bills.load_bills(txn, headers_df, details_df, ImportSettings())
        bills.load_lines(txn, headers_df, details_df, new_bills_df)
        bills.load_notes(txn, headers_df, new_bills_df, ImportSettings())
    assert all(
        txn.table(name).count() == imported.table(name).count() for name in BATCH_TABLES
    )


def test_import_does_not_commit_when_dropped_line_fails_control_totals(
    warehouse_of, monkeypatch
):
    original_as_bill_lines = bills.as_bill_lines
    monkeypatch.setattr(
        bills,
        "as_bill_lines",
        lambda details_df: original_as_bill_lines(details_df).filter(
            "line_sequence_no = 1"
        ),
    )
    warehouse = warehouse_of(extract_records=EXTRACT, **STORED)
    with pytest.raises(ControlTotalError, match="NEW"):
        run_import(warehouse, warehouse.table("extract_records"))
    assert warehouse.snapshot().version == 1


def test_import_interrupted_after_bills_step_writes_no_lines(warehouse_of):
    def interrupt_after_bills(step: str) -> None:
        if step == "bills":
            raise KeyboardInterrupt

    warehouse = warehouse_of(extract_records=EXTRACT, **STORED)
    with pytest.raises(KeyboardInterrupt):
        run_import(
            warehouse,
            warehouse.table("extract_records"),
            progress=interrupt_after_bills,
        )
    uncommitted_tables = {
        Path(folder).parent.name for folder in warehouse.unused_folders()
    }
    assert {
        "providers",
        "bills",
    } <= uncommitted_tables and "bill_lines" not in uncommitted_tables
    assert warehouse.snapshot().version == 1


def test_exported_records_load_once_their_claim_exists(spark, imported):
    warehouse = Warehouse.copy_of(spark, imported.root)
    with warehouse.transaction() as txn:
        superseded_export_dir = export_unmatched_records(
            txn, txn.table("extract_records"), ClaimScope("none")
        )
        export_unmatched_records(txn, txn.table("extract_records"))
        txn.append(
            "claims",
            table(
                spark,
                "claims",
                [make_claim(77, "C9", source_code="SRC_B", employer_id=4)],
            ),
        )
    assert warehouse.unused_folders() == [superseded_export_dir]

    settings = ImportSettings(batch_id=-26, scope=ClaimScope("src_b", 4))
    result = run_import(
        warehouse, warehouse.snapshot().export_folder("unmatched_records"), settings
    )
    assert values(result.summary(), "n_records", "n_loaded", "n_new_providers") == [
        (1, 1, 0)
    ]
    assert values(
        warehouse.table("bills").filter("batch_id = -26"), "id", "claim_id"
    ) == [(-13, 77)]


def test_provider_dimension_resync_adds_no_rows_and_preserves_backfilled_licence(
    spark, tmp_path
):
    headers_df = accepted_records(table(spark, "extract_records", EXTRACT))
    licence = {
        "provider_name": " SECOND CLINIC",
        "tax_id": "000000001",
        "license_number": "L1",
    }
    licences_df = table(spark, "provider_licences", [licence])
    with Warehouse(spark, str(tmp_path)).transaction() as txn:
        first_sync_df = providers.sync_provider_stage(txn, headers_df)
        txn.replace(
            "provider_stage", providers.with_licence(first_sync_df, licences_df)
        )
        second_sync_df = providers.with_licence(
            providers.sync_provider_stage(txn, headers_df), licences_df
        )
    assert values(first_sync_df, "id", "is_new") == [(1, 1), (2, 1)]
    assert values(second_sync_df, "id", "is_new", "license_number") == [
        (1, 0, None),
        (2, 0, "L1"),
    ]
