"""Test that corrections are idempotent and leave unrelated data unchanged."""

from collections import Counter
from copy import deepcopy
from pathlib import Path

import pytest

from billdock.audits.stored import inconsistent_totals
from billdock.extract.records import read_accepted
from billdock.plans import bills, corrections
from billdock.plans.batches import purge_batch
from billdock.plans.division import BILL_TABLES, partition_by_batch
from billdock.plans.importing import import_batch
from billdock.settings import ImportSettings
from billdock.sources.tables import read_table
from billdock.sources.warehouse import FILE_COLUMN, Warehouse


@pytest.fixture
def txn(spark, awkward_dir):
    with Warehouse.copy_of(spark, awkward_dir).transaction() as transaction:
        yield transaction


@pytest.fixture
def stored(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def count_rows_ignoring_columns(df, *ignored_columns: str) -> Counter:
    return Counter(df.drop(*ignored_columns).collect())


def test_rescaling_changes_only_units(txn, stored):
    corrections.rescale_units(txn, [-18], 10)
    assert count_rows_ignoring_columns(
        txn.table("bill_lines"), "units"
    ) == count_rows_ignoring_columns(stored("bill_lines"), "units")
    assert count_rows_ignoring_columns(
        txn.table("bill_lines")
    ) != count_rows_ignoring_columns(stored("bill_lines"))
    with pytest.raises(ValueError):
        corrections.rescale_units(txn, [-18], 0)


def test_line_deduplication_reports_removed_count_and_is_idempotent(txn, stored):
    n_removed = sum(
        row.n_removed for row in corrections.remove_repeated_lines(txn).collect()
    )
    assert count_rows_ignoring_columns(
        txn.table("bill_lines")
    ) < count_rows_ignoring_columns(stored("bill_lines"))
    assert txn.table("bill_lines").count() + n_removed == stored("bill_lines").count()
    assert corrections.remove_repeated_lines(txn).isEmpty()


def test_link_providers_updates_only_matched_provider_ids(txn, stored):
    provider_id_by_bill = {
        row.id: row.provider_id
        for row in corrections.link_providers(txn).collect()
        if row.n_candidates
    }
    before, after = (
        dict(df.select("id", "provider_id").collect())
        for df in (stored("bills"), txn.table("bills"))
    )
    assert provider_id_by_bill and after == before | provider_id_by_bill
    assert count_rows_ignoring_columns(
        txn.table("bills"), "provider_id"
    ) == count_rows_ignoring_columns(stored("bills"), "provider_id")


def test_merge_resent_lines_keeps_totals_consistent_and_is_idempotent(
    spark, awkward_dir, txn, stored
):
    first_merge_df = corrections.merge_resent_lines(
        txn, read_accepted(spark, awkward_dir)
    )
    lines_df = txn.table("bill_lines")
    total_columns = ("total_charges", "total_allowed")
    assert (
        inconsistent_totals(txn.table("bills"), lines_df)
        .join(first_merge_df, "id")
        .isEmpty()
    )
    assert lines_df.count() == lines_df.select("id").distinct().count()
    assert count_rows_ignoring_columns(
        txn.table("bills"), *total_columns
    ) == count_rows_ignoring_columns(stored("bills"), *total_columns)
    amount_columns = corrections.LINE_AMOUNTS
    assert count_rows_ignoring_columns(
        lines_df, *amount_columns
    ) > count_rows_ignoring_columns(stored("bill_lines"), *amount_columns)

    second_merge_df = corrections.merge_resent_lines(
        txn, read_accepted(spark, awkward_dir)
    )
    assert second_merge_df.filter("n_updated + n_inserted > 0").isEmpty()
    assert count_rows_ignoring_columns(
        txn.table("bill_lines")
    ) == count_rows_ignoring_columns(lines_df)


def test_extension_backfill_is_idempotent(txn):
    assert not bills.backfill_extensions(txn).isEmpty()
    assert bills.backfill_extensions(txn).isEmpty()


def get_batch_files(txn, table_name: str) -> set:
    return set(txn.with_storage(table_name).select("batch_id", FILE_COLUMN).collect())


def test_corrections_matching_no_rows_skip_writes(txn):
    manifest_before = deepcopy(txn.manifest)
    purge_batch(txn, -999)
    corrections.rescale_units(txn, [-999], 100)
    corrections.rescale_units(txn, [-18], 1)
    assert (
        txn.manifest == manifest_before
        and not Warehouse(txn.spark, txn.root).unused_folders()
    )


def test_writes_preserve_partitioning_and_files_of_other_batches(txn, stored):
    partition_by_batch(txn)
    assert all(
        count_rows_ignoring_columns(txn.table(name))
        == count_rows_ignoring_columns(stored(name))
        for name in BILL_TABLES
    )
    files_before = get_batch_files(txn, "bill_lines")
    corrections.rescale_units(txn, [-9], 100)
    purge_batch(txn, -18)
    import_batch(txn, txn.table("extract_records"), ImportSettings(batch_id=-40))
    files_after = get_batch_files(txn, "bill_lines")
    assert {batch_id for batch_id, _ in files_before - files_after} == {-9, -18}
    assert {
        (batch_id, Path(file).parent.name)
        for batch_id, file in files_after - files_before
    } == {
        (-9, "batch_id=-9"),
        (-40, "batch_id=-40"),
    }
