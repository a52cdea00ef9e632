"""Read and write fixed-width extracts as text files with one record per line.

A delivery is either a single file or, when written by this library, a folder of numbered part files, which lets
large deliveries be written in parallel. Both forms are read back under the delivery's name, in line order.
"""

import re
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billdock.functions.text import is_blank, single_line
from billdock.operators.numbering import number_splits, steady_splits
from billdock.schemas import get_columns
from billdock.sources import filesystem
from billdock.sources.scratch import materialize

LINE_ENDING = "\r\n"
_DELIVERY = "delivery"
# Prevents a partition value from being empty or inferred as a number or date.
_PARTS_SUFFIX = ".parts"
# Spark skips paths matching this pattern. Of those, only success markers and checksums are known to hold no records.
_HIDDEN_FILE_PATTERN = re.compile(r"/[._]|\._COPYING_$")
_METADATA_FILE_PATTERN = re.compile(r"/(_SUCCESS|\.[^/]*\.crc)$")
_FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

Stored = TypeVar("Stored")


class UnreadableFilesError(ValueError):
    """Raised when a delivery contains files that Spark would silently skip."""


def read_extract_files(
    spark: SparkSession,
    path: str,
    *,
    encoding: str = "UTF-8",
    keep_blank: bool = True,
    first_id: int = 1,
    store: Callable[[DataFrame], Stored] = materialize,
) -> Stored:
    """Read a file, glob or folder (recursively) as `extract_records` and pass the result to `store`.

    Files in subfolders are named by their relative path. Spark skips names starting with `_` or `.`, so hidden
    data files raise an error that lists them. Record ids are consecutive, ordered by file name and then position
    in the file. They do not depend on Spark's input splits and are assigned without sorting the text.
    `arrived_at` is the file's modification time.
    """
    base_folder = _validate_input_folder(spark, path)
    text = (
        F.col("value")
        if encoding == "UTF-8"
        else F.decode(F.col("value").cast("binary"), encoding)
    )
    records = spark.read.text(path, recursiveFileLookup=True).select(
        _file_name(F.col("_metadata.file_path"), base_folder).alias("file_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("arrived_at"),
        text.alias("record_text"),
        # Sort by path length first so that part 100000 follows part 99999.
        F.octet_length("_metadata.file_path").alias("path_length"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )
    if not keep_blank:
        records = records.filter(~is_blank("record_text"))
    split_keys = ["file_name", "path_length", "path", "split_start"]
    with steady_splits(spark):
        return store(
            number_splits(records, "record_id", split_keys, first=first_id).select(
                *get_columns("extract_records")
            )
        )


def write_deliveries(
    records: DataFrame, path: str, *, compressed: bool = False
) -> None:
    """Write `extract_records` to a new folder, as one delivery per file name, ordered by record id.

    Set `compressed` to gzip the part files, which saves most of the space because records are mostly padding.
    Compressed parts read back identically, with one task per file.
    """
    delivery = F.concat(F.url_encode("file_name"), F.lit(_PARTS_SUFFIX))
    sorted_records = records.withColumn(_DELIVERY, delivery).orderBy(
        _DELIVERY, "record_id"
    )
    lines = sorted_records.select(_DELIVERY, single_line("record_text").alias("value"))
    lines.write.options(**(_FAST_GZIP if compressed else {})).partitionBy(
        _DELIVERY
    ).text(path, lineSep=LINE_ENDING)


def write_record_texts(records: DataFrame, path: str) -> None:
    """Write the `record_text` column to a new folder in no particular order, without a shuffle."""
    records.select(single_line("record_text")).write.text(path, lineSep=LINE_ENDING)


def _validate_input_folder(spark: SparkSession, path: str) -> str:
    """Return the base folder for relative file names, raising if Spark would skip any data file at `path`."""
    file_sizes = dict(filesystem.walk(spark, path))
    folder = re.sub(r"/[^/]*[*?\[{].*", "", filesystem.qualify_path(spark, path))
    if folder in file_sizes or folder.endswith(_PARTS_SUFFIX):
        folder = folder.rpartition("/")[0]
    non_empty = [file.removeprefix(folder) for file, size in file_sizes.items() if size]
    hidden = sorted(
        name[1:]
        for name in non_empty
        if _HIDDEN_FILE_PATTERN.search(name) and not _METADATA_FILE_PATTERN.search(name)
    )
    if hidden:
        raise UnreadableFilesError(
            f"Rename or remove these hidden files in {folder}: {', '.join(hidden)}"
        )
    return folder


def _file_name(uri: Column, base_folder: str) -> Column:
    def unquote(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    rel_path = unquote(F.element_at(F.split(uri, "/", base_folder.count("/") + 2), -1))
    pattern = rf"\A(.*?){_DELIVERY}=([^/]*)\Q{_PARTS_SUFFIX}\E/[^/]*\z"
    delivery = F.concat(
        F.regexp_extract(rel_path, pattern, 1),
        F.url_decode(unquote(F.regexp_extract(rel_path, pattern, 2))),
    )
    return F.when(rel_path.rlike(pattern), delivery).otherwise(rel_path)
