"""Hadoop FileSystem helpers for file and folder operations that the DataFrame API lacks."""

import threading
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file but the local file system does not, so serialize moves in this process.
_MOVE_LOCK = threading.Lock()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def unique_child_path(folder: str) -> str:
    """Return a unique path under `folder`."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def walk(spark: SparkSession, pattern: str) -> Iterator[tuple[str, int]]:
    """Recursively yield `(path, size)` for every file at or under a path or glob, including hidden files."""
    fs, path = _resolve(spark, pattern)

    def iter_files(statuses) -> Iterator[tuple[str, int]]:
        for status in statuses:
            if status.isDirectory():
                yield from iter_files(fs.listStatus(status.getPath()))
            else:
                yield status.getPath().toString(), status.getLen()

    return iter_files(fs.globStatus(path) or ())


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, path = _resolve(spark, folder)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, file: str) -> str:
    fs, path = _resolve(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a file or folder. An existing target is never overwritten."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    with _MOVE_LOCK:
        if fs.exists(target_path) or not fs.rename(
            _resolve(spark, source)[1], target_path
        ):
            raise FileExistsError(target)


def publish_text(spark: SparkSession, file: str, text: str) -> None:
    write_bytes_atomically(spark, file, text.encode())


def write_bytes_atomically(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so readers never see a partial write."""
    temp_file = f"{file.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, temp_file)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_file, file)


class TemporaryFolder:
    """A uniquely named temporary folder under `parent`, deleted on JVM exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = unique_child_path(parent)
        self._fs, self._hadoop_path = _resolve(spark, self.path)
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._hadoop_path)
        self._fs.delete(self._hadoop_path, True)
