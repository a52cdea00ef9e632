"""Read and write record layouts as CSV files with a header row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billdock.operators.numbering import number_rows
from billdock.schemas import TABLES, get_columns

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_layout_csv(
    spark: SparkSession, path: str, *, has_row_numbers: bool = True
) -> DataFrame:
    """Read a layout as `record_layout`, matching columns by position and failing on malformed rows.

    Senders usually omit the leading `layout_row` column; pass `has_row_numbers=False` to number rows in file order.
    """
    columns = {
        name: dtype
        for name, dtype in TABLES["record_layout"].items()
        if has_row_numbers or name != "layout_row"
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    layout = spark.read.csv(
        path, schema=schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    return (layout if has_row_numbers else number_rows(layout, "layout_row")).select(
        *get_columns("record_layout")
    )


def write_layout_csv(layout: DataFrame, path: str) -> None:
    """Write a layout to a new folder as a single CSV file, with byte positions zero-padded to four digits."""
    padded = layout.withColumns(
        {name: _zero_pad(F.col(name)) for name in ("start_byte", "end_byte")}
    )
    padded.coalesce(1).sortWithinPartitions("layout_row").write.csv(
        path, emptyValue="", **_CSV_OPTIONS
    )


def _zero_pad(position: Column) -> Column:
    return F.when(position > 0, F.format_string("%04d", position)).otherwise(
        position.cast("string")
    )
