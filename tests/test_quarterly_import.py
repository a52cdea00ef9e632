"""Test importing an extract in quarterly batches."""

from datetime import datetime

from billdock.plans import importing
from tests.builders import make_claim, make_extract_rows, make_record, values


def test_quarters_are_parsed_up_front_and_committed_sequentially(
    warehouse_of, monkeypatch
):
    q2_rows = make_extract_rows(
        make_record(),
        make_record(bill_number="B2"),
        arrived_at=datetime(2024, 4, 1),
        first_id=2,
    )
    warehouse = warehouse_of(
        extract_records=make_extract_rows(make_record()) + q2_rows,
        claims=[make_claim(1, "C1")],
    )
    original_run_import = importing.run_import
    pre_import_states = []

    def count_uncommitted_folders() -> int:
        return sum(
            "/detail_history/" in folder for folder in warehouse.unused_folders()
        )

    def run_import_spy(*args, **kwargs):
        pre_import_states.append(
            (
                count_uncommitted_folders(),
                values(warehouse.table("bills"), "control_number"),
            )
        )
        return original_run_import(*args, **kwargs)

    monkeypatch.setattr(importing, "run_import", run_import_spy)
    importing.import_by_quarter(warehouse, warehouse.table("extract_records"))
    assert pre_import_states == [(2, []), (1, ["B1"])]
    assert values(warehouse.table("bills"), "control_number", "batch_id") == [
        ("B1", -25),
        ("B2", -26),
    ]
    assert values(warehouse.table("detail_history"), "record_id", "load_batch_id") == [
        (1, -25),
        (2, -26),
        (3, -26),
    ]

    reruns = importing.import_by_quarter(warehouse, warehouse.table("extract_records"))
    assert [run.repeated for run in reruns.values()] == [
        True,
        True,
    ] and count_uncommitted_folders() == 0
