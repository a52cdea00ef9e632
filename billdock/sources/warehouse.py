"""A Parquet warehouse with atomic multi-table transactions.

A table is a list of immutable Parquet folders. A versioned manifest lists the folders of each table, and readers
use the latest manifest. A transaction writes new folders and commits by publishing the next manifest, so
uncommitted writes are never visible to readers. Updates and deletes are copy-on-write: the affected files are
rewritten, and the manifest marks the originals as retired.

This module never deletes data; `Warehouse.unused_folders` lists what a retention policy may remove.
"""

import copy
import hashlib
import json
from bisect import bisect_left
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billdock.operators.joins import union_all
from billdock.schemas import TABLES, get_ddl
from billdock.sources import filesystem
from billdock.sources.scratch import scratch_path

BATCH_COLUMN = "load_batch_id"
FILE_COLUMN = "stored_in"
# Label for an external folder that predates the warehouse and may have any partition layout.
_ATTACHED = "attached"

Change = Callable[[DataFrame], DataFrame]


class NoSuchTableError(LookupError):
    """Raised when a required table does not exist in the warehouse or folder."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed first. None of this transaction's writes are visible; retry it."""


class Snapshot:
    """A view of the tables at one manifest version."""

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self.manifest = manifest
        # Folders are immutable, so memoize reads to avoid repeated file listing.
        self._open = cache(
            lambda schema, *folders: spark.read.schema(schema).parquet(*folders)
        )

    @property
    def table_names(self) -> list[str]:
        return sorted(self.manifest["tables"])

    def folders(self, name: str) -> list[str]:
        return list(self._entry(name)["folders"].values())

    def table(self, name: str) -> DataFrame:
        return self._read(name, self._entry(name)["folders"])

    def with_storage(self, name: str) -> DataFrame:
        """Read a table with its partition columns and each row's file path as `FILE_COLUMN`."""
        entry = self._entry(name)
        return self._scan(entry, entry["folders"], with_files=True)

    def divided_by(self, name: str) -> list[str]:
        return list(self._entry(name).get("division", ()))

    def has_batch(self, name: str, batch_id: int) -> bool:
        return (
            name in self.table_names
            and _batch_partition_name(batch_id) in self._entry(name)["folders"]
        )

    def batch(self, name: str, batch_id: int) -> DataFrame:
        """Read one batch of a batch-partitioned table without opening other batches' files."""
        return self._read(name, [_batch_partition_name(batch_id)]).drop(BATCH_COLUMN)

    def export_folder(self, name: str) -> str:
        """Return the folder containing the current version of an export."""
        return self.manifest["exports"][name]

    def last_increment(self, stream: str) -> int:
        """Return the id of the last micro-batch of `stream` in this snapshot, or -1 if there is none."""
        return self.manifest["streams"].get(stream, -1)

    def recall(self, key: str, about: Iterable[str] = ()) -> object:
        """Return metadata stored by `remember`, or None if it is missing or the `about` tables have since changed."""
        fingerprint, value = self.manifest.get("facts", {}).get(key, (None, None))
        return value if fingerprint == self._state_of(about) else None

    def register_views(self, prefix: str = "") -> None:
        """Register every table as a temporary view. Use prefixes to query across warehouses."""
        for name in self.table_names:
            self.table(name).createOrReplaceTempView(prefix + name)

    def new_folder(self, name: str) -> str:
        return filesystem.unique_child_path(f"{self.root}/data/{name}")

    def _entry(self, name: str) -> dict:
        if name not in self.manifest["tables"]:
            raise NoSuchTableError(f"There is no table named {name} in {self.root}.")
        return self.manifest["tables"][name]

    def _state_of(self, names: Iterable[str]) -> str:
        return hashlib.sha256(
            json.dumps(list(map(self._entry, names)), sort_keys=True).encode()
        ).hexdigest()

    def _read(self, name: str, labels: Container[str]) -> DataFrame:
        entry = self._entry(name)
        return self._scan(entry, labels).selectExpr(*_parse_ddl(entry["schema"]))

    def _scan(
        self, entry: dict, labels: Container[str], with_files: bool = False
    ) -> DataFrame:
        partition_schema = entry.get("division", {})
        folders = {
            label: folder
            for label, folder in entry["folders"].items()
            if label in labels
        }
        # Spark must scan each partitioned folder separately, and an attached folder may be partitioned.
        path_groups = [
            [folders.pop(label)]
            for label in list(folders)
            if partition_schema or label == _ATTACHED
        ]
        if folders or not path_groups:
            path_groups.append(list(folders.values()))
        dtypes = _parse_ddl(entry["schema"]) | partition_schema
        schema = ", ".join(map(" ".join, dtypes.items()))
        retired = entry.get("retired")
        columns = (
            [*dtypes, f"_metadata.file_path AS {FILE_COLUMN}"]
            if with_files or retired
            else list(dtypes)
        )
        df = union_all(
            self._open(schema, *paths).selectExpr(*columns) for paths in path_groups
        )
        return df.filter(~_file_filter(retired)) if retired else df


class Transaction(Snapshot):
    """A snapshot plus this job's uncommitted writes. Threads may write to different tables concurrently.

    Each write returns its rows read back from storage, so downstream steps use the persisted data.
    """

    def create_if_absent(self, *names: str) -> None:
        """Create empty tables with their declared schemas, leaving existing tables unchanged."""
        for name in names:
            self.manifest["tables"].setdefault(
                name, {"schema": get_ddl(name), "folders": {}}
            )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table, including its schema.

        If `partition_by` is given, all later writes must include those partition columns. Partition columns
        outside the declared schema are visible only through `with_storage`.
        """
        entry = _new_manifest_entry(name, df, partition_by)
        self._write(name, entry, df)
        self.manifest["tables"][name] = entry
        return self.table(name)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table. A missing table is created and partitioned as in `replace`."""
        self.manifest["tables"].setdefault(
            name, _new_manifest_entry(name, df, partition_by)
        )
        return self._add(name, df)

    def adopt(
        self, name: str, df: DataFrame, folder: str, batch_id: int | None = None
    ) -> DataFrame:
        """Like `append` or `replace_batch`, but register existing files instead of rewriting them.

        `df` must be a projection of the data in `folder`, a partition of a `new_folder`.
        """
        label = None if batch_id is None else _batch_partition_name(batch_id)
        return self._add(
            name, df, label, folder if filesystem.exists(self.spark, folder) else None
        )

    def replace_batch(self, name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Overwrite the partition for `batch_id`, leaving other batches unchanged."""
        with_batch_id = df.select(
            F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN), "*"
        )
        return self._add(
            name, with_batch_id, label=_batch_partition_name(batch_id)
        ).drop(BATCH_COLUMN)

    def replace_by_batch(self, name: str, source: str, batch_id: int) -> DataFrame:
        """Overwrite a table with one batch of the `source` table, sharing that batch's files."""
        folder = self._entry(source)["folders"][_batch_partition_name(batch_id)]
        self.manifest["tables"][name] = {
            "schema": _to_ddl(self.batch(source, batch_id)),
            "folders": {source: folder},
        }
        return self.table(name)

    def compact(self, name: str) -> None:
        """Compact a table built from many small appends into one folder of well-sized files."""
        df = self.with_storage(name).drop(FILE_COLUMN)
        partition_by = list(self._division(self._entry(name)))
        if BATCH_COLUMN in df.columns:
            raise ValueError(f"{name} is kept as one folder per batch.")
        self.replace(name, df.hint("rebalance", *partition_by), partition_by)

    def merge_recent(self, name: str, merge: Change) -> None:
        """Compact the latest two or more appends into one folder, applying `merge` to their rows.

        Compaction is size-tiered: an older folder is included only once the newer folders together reach its size.
        Each row is therefore rewritten about once per doubling of the table, regardless of the number of appends.
        """
        folders = self._entry(name)["folders"]
        sizes = [
            filesystem.get_folder_size(self.spark, folder)
            for folder in folders.values()
        ]
        start_index = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])), -2
        )
        recent_labels = list(folders)[start_index:]
        self._add(name, merge(self._read(name, recent_labels)))
        for label in recent_labels:
            del folders[label]

    def rewrite(self, name: str, affected: Change, change: Change) -> None:
        """Update or delete rows by applying `change` only to the files containing rows selected by `affected`.

        Both functions receive the partition columns, and partitioning is preserved. Only file paths are collected
        to the driver.
        """
        entry = self._entry(name)
        df = self.with_storage(name)
        affected_files = sorted(
            file for (file,) in affected(df).select(FILE_COLUMN).distinct().collect()
        )
        if not affected_files:
            return
        self._add(
            name, change(df.filter(_file_filter(affected_files)).drop(FILE_COLUMN))
        )
        entry["retired"] = entry.get("retired", []) + affected_files
        for label, folder in list(entry["folders"].items()):
            retired = _files_in_folder(folder, entry["retired"])
            if not retired.isdisjoint(affected_files) and len(retired) == len(
                self._scan(entry, [label]).inputFiles()
            ):
                del entry["folders"][label]
                entry["retired"] = [
                    file for file in entry["retired"] if file not in retired
                ]

    def replace_export(self, name: str, write: Callable[[str], None]) -> str:
        """Call `write` with a new folder and register it in place of any previous export with this name."""
        folder = self.new_folder(name)
        write(folder)
        self.manifest["exports"][name] = folder
        return folder

    def record_increment(self, stream: str, micro_batch_id: int) -> None:
        self.manifest["streams"][stream] = micro_batch_id

    def remember(self, key: str, value: object, about: Iterable[str] = ()) -> None:
        """Store a small metadata value that is committed with the data and can be read with `recall`."""
        self.manifest.setdefault("facts", {})[key] = [self._state_of(about), value]

    def forget(self, key: str) -> None:
        self.manifest.get("facts", {}).pop(key, None)

    def _add(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        existing_folder: str | None = None,
    ) -> DataFrame:
        entry = self.manifest["tables"].setdefault(name, _new_manifest_entry(name, df))
        if dict(df.dtypes) != _parse_ddl(entry["schema"]) | self._division(entry):
            raise ValueError(f"{name} holds ({entry['schema']}), not ({_to_ddl(df)}).")
        return self._read(name, [self._write(name, entry, df, label, existing_folder)])

    def _write(
        self,
        name: str,
        entry: dict,
        df: DataFrame,
        label: str | None = None,
        existing_folder: str | None = None,
    ) -> str:
        """Write `df` or reuse `existing_folder`, add the folder to the manifest entry, and return its label."""
        folder = self.new_folder(name)
        if not existing_folder:
            df.write.partitionBy(list(entry.get("division", ()))).parquet(folder)
        label = label or _base_name(folder)
        entry["folders"][label] = existing_folder or folder
        return label

    def _division(self, entry: dict) -> dict[str, str]:
        """Return the partition columns and their types. Attached tables inherit their folder's partitioning."""
        folder = entry["folders"].get(_ATTACHED)
        dtypes = _parse_ddl(entry["schema"])
        if folder and "division" not in entry:
            paths = (
                file.removeprefix(folder)
                for file, _ in filesystem.walk(self.spark, folder)
            )
            first_data_file = next(
                (path for path in paths if "/_" not in path and "/." not in path), ""
            )
            names = (
                segment.partition("=")[0] for segment in first_data_file.split("/")[:-1]
            )
            entry["division"] = {name: dtypes[name] for name in names if name in dtypes}
        return entry.get("division", {})


class Warehouse:
    """A collection of tables under one root folder. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, str(root))

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, root: str | None = None
    ) -> "Warehouse":
        """Create a warehouse from the declared tables in `data_dir`, in scratch space by default.

        This is a shallow clone: data files are shared, so the cost is independent of table size.
        """
        warehouse = cls(spark, root or scratch_path(spark))
        source_tables = open_folder(spark, data_dir).manifest["tables"]
        with warehouse.transaction() as txn:
            if txn.version:
                raise FileExistsError(
                    f"There is a warehouse at {warehouse.root} already."
                )
            txn.manifest["tables"].update(
                {name: source_tables[name] for name in TABLES if name in source_tables}
            )
        return warehouse

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, defaulting to the latest commit. Version 0 is the empty warehouse."""
        version = self._newest_version() if version is None else version
        manifest = {"tables": {}, "exports": {}, "streams": {}}
        if version:
            manifest = json.loads(
                filesystem.read_text(self.spark, self._manifest_path(version))
            )
        return Snapshot(self.spark, self.root, version, manifest)

    def table(self, name: str) -> DataFrame:
        return self.snapshot().table(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block exits without an exception."""
        base = self.snapshot()
        txn = Transaction(
            self.spark, self.root, base.version, copy.deepcopy(base.manifest)
        )
        yield txn
        if txn.manifest == base.manifest:
            return
        try:
            filesystem.publish_text(
                self.spark,
                self._manifest_path(base.version + 1),
                json.dumps(txn.manifest),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} has changed since version {base.version}."
            ) from error

    def unused_folders(self) -> list[str]:
        """List folders that the latest snapshot does not reference: superseded, orphaned or still being written."""
        snapshot = self.snapshot()
        referenced = {
            folder for name in snapshot.table_names for folder in snapshot.folders(name)
        }
        referenced.update(
            [folder.rpartition("/")[0] for folder in referenced],
            snapshot.manifest["exports"].values(),
        )
        parents = [
            f"{self.root}/data/{name}"
            for name in filesystem.list_names(self.spark, f"{self.root}/data")
        ]
        all_folders = [
            f"{parent}/{name}"
            for parent in parents
            for name in filesystem.list_names(self.spark, parent)
        ]
        return [folder for folder in all_folders if folder not in referenced]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so this takes few existence checks even after many streaming commits.
        """

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:012d}.json"


def open_folder(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(TABLES)
) -> Snapshot:
    """Return a snapshot of a warehouse, or of the tables in `names` stored in a plain folder as `<table>.parquet`."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    if not snapshot.version:
        for name in names:
            path = f"{snapshot.root}/{name}.parquet"
            if filesystem.exists(spark, path):
                snapshot.manifest["tables"][name] = {
                    "schema": get_ddl(name),
                    "folders": {_ATTACHED: path},
                }
    return snapshot


def _new_manifest_entry(
    name: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> dict:
    undeclared_columns = [
        column for column in partition_by if column not in TABLES.get(name, ())
    ]
    partition_schema = {column: dict(df.dtypes)[column] for column in partition_by}
    return {
        "schema": _to_ddl(df.drop(*undeclared_columns)),
        "folders": {},
        "division": partition_schema,
    }


def _file_filter(files: Iterable[str]) -> Column:
    """Build a file path predicate that Spark uses for file pruning, so excluded files are never opened."""
    return F.expr(f"{FILE_COLUMN} IN ({', '.join(map(json.dumps, files))})")


def _files_in_folder(folder: str, files: Iterable[str]) -> set[str]:
    return {file for file in files if f"{unquote(file)}/".startswith(f"{folder}/")}


def _parse_ddl(ddl: str) -> dict[str, str]:
    return dict(column.split(" ", 1) for column in ddl.split(", "))


def _to_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _batch_partition_name(batch_id: int) -> str:
    return f"{BATCH_COLUMN}={batch_id}"


def _base_name(path: str) -> str:
    return path.rpartition("/")[2]
