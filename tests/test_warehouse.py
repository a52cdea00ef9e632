from pathlib import Path
from types import SimpleNamespace

import pytest

from billdock.schemas import conform_to_schema
from billdock.sources.scratch import materialize, scratch_scope, shared_folder
from billdock.sources.tables import read_table
from billdock.sources.warehouse import FILE_COLUMN, ConcurrentWriteError, Warehouse
from tests.builders import make_claim, table, values


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "with space"))


def uri_to_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_transaction_commits_tables_atomically(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append("a", spark.range(2))
        txn.replace("b", spark.range(3))
        assert txn.table("a").count() == 2
        assert warehouse.snapshot().table_names == []
    assert [warehouse.table(name).count() for name in "ab"] == [2, 3]


def test_failed_transaction_leaves_only_unused_folders(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append("a", spark.range(1))
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as txn:
        txn.append("a", spark.range(5, 6))
        raise KeyboardInterrupt
    assert values(warehouse.table("a"), "id") == [0]
    assert warehouse.unused_folders() == txn.folders("a")[1:]


def test_concurrent_write_rejects_later_commit(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as slow_txn:
        slow_txn.append("a", spark.range(1))
        with warehouse.transaction() as fast_txn:
            fast_txn.append("a", spark.range(7, 8))
    assert values(warehouse.table("a"), "id") == [7]


def test_time_travel_reads_replaced_rows(spark, warehouse):
    for row_count in range(1, 10):
        with warehouse.transaction() as txn:
            txn.replace("a", spark.range(row_count))
        assert warehouse.snapshot().version == row_count
    assert [warehouse.snapshot(version).table("a").count() for version in (1, 2)] == [
        1,
        2,
    ]


def test_replace_batch_overwrites_only_target_batch_even_with_empty_input(
    spark, warehouse
):
    with warehouse.transaction() as txn:
        for batch_id, row_count in [(-1, 3), (-2, 1), (-3, 2), (-1, 1), (-3, 0)]:
            txn.replace_batch("history", batch_id, spark.range(row_count))
    assert values(warehouse.table("history"), "load_batch_id", "id") == [
        (-2, 0),
        (-1, 0),
    ]
    assert warehouse.snapshot().batch("history", -9).isEmpty()


def test_compaction_preserves_rows_and_rejects_per_batch_tables(spark, warehouse):
    with warehouse.transaction() as txn:
        for row_count in (1, 2):
            txn.append("a", spark.range(row_count))
            txn.replace_batch("history", -row_count, spark.range(row_count))
        txn.compact("a")
        assert len(txn.folders("a")) == 1 and values(txn.table("a"), "id") == [0, 0, 1]
        with pytest.raises(ValueError, match="per batch"):
            txn.compact("history")


def test_rewrite_replaces_only_files_with_affected_rows(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append("a", spark.range(0, 6, numPartitions=3))
        txn.append("a", spark.range(6, 8, numPartitions=1))

        def delete_and_get_rewritten_ids(row_id: int) -> list[int]:
            original_file_by_id = dict(txn.with_storage("a").collect())
            txn.rewrite(
                "a",
                lambda df: df.filter(df.id == row_id),
                lambda df: df.filter(df.id != row_id),
            )
            return [
                remaining_id
                for remaining_id, file in txn.with_storage("a").collect()
                if file != original_file_by_id[remaining_id]
            ]

        first_folder, second_folder = txn.folders("a")
        assert list(map(delete_and_get_rewritten_ids, [9, 3, 6])) == [[], [2], [7]]
    assert values(warehouse.table("a"), "id") == [0, 1, 2, 4, 5, 7]
    assert (
        first_folder in txn.folders("a")
        and warehouse.unused_folders() == [second_folder]
        and uri_to_path(second_folder).exists()
    )


def test_cached_value_is_invalidated_when_source_table_changes(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append("a", spark.range(1))
        txn.remember("next id", 1, about=["a"])
    with warehouse.transaction() as txn:
        assert txn.recall("next id", about=["a"]) == 1
        txn.append("a", spark.range(1, 2))
        assert txn.recall("next id", about=["a"]) is None


def test_partitioned_source_table_supports_append_and_rewrite(spark, tmp_path):
    source_df = table(spark, "bills", [{"id": 1, "batch_id": -1}, {"id": 2}])
    source_df.write.partitionBy("batch_id").parquet(str(tmp_path / "bills.parquet"))
    with Warehouse.copy_of(spark, str(tmp_path)).transaction() as txn:
        txn.append("bills", table(spark, "bills", [{"id": 3, "batch_id": -2}]))
        assert txn.table("bills").columns == source_df.columns
        assert values(txn.table("bills"), "id", "batch_id") == [
            (1, -1),
            (2, None),
            (3, -2),
        ]
        txn.rewrite(
            "bills", lambda df: df.filter("id = 2"), lambda df: df.filter("id <> 2")
        )
        assert values(txn.table("bills"), "id", "batch_id") == [(1, -1), (3, -2)]
        files = values(txn.with_storage("bills"), FILE_COLUMN)
        assert {Path(file).parent.name for file in files} == {
            "batch_id=-1",
            "batch_id=-2",
        }


def test_schema_mismatch_is_rejected(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.create_if_absent("bill_ext")
        with pytest.raises(ValueError, match="claim_bill_id bigint"):
            txn.append("bill_ext", spark.range(1))
    with pytest.raises(ValueError, match="no column named bill"):
        conform_to_schema(spark.range(1), "bill_ext", bill="id")


def test_warehouse_copy_is_isolated_from_original(spark, warehouse_of):
    original = warehouse_of(claims=[make_claim(1, "A")])
    copy = Warehouse.copy_of(spark, original.root)
    with copy.transaction() as txn:
        txn.append("claims", table(spark, "claims", [make_claim(2, "B")]))
    assert [
        read_table(spark, wh.root, "claims").count() for wh in (original, copy)
    ] == [1, 2]

    original.snapshot().register_views("old_")
    copy.snapshot().register_views("new_")
    assert values(
        spark.sql(
            "SELECT id FROM new_claims WHERE id NOT IN (SELECT id FROM old_claims)"
        ),
        "id",
    ) == [2]
    with pytest.raises(FileExistsError):
        Warehouse.copy_of(spark, copy.root, original.root)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(LookupError, match="claims"):
        read_table(spark, str(tmp_path), "claims")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_path = uri_to_path(materialize(spark.range(1)).inputFiles()[0])
        assert scoped_path.is_relative_to(uri_to_path(shared_folder(spark)))
    assert not scoped_path.exists()
    assert unscoped_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
