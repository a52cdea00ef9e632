"""Builders for small test inputs. All people, practices and numbers are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from billdock.extract.fields import FIELDS, RECORD_LENGTH
from billdock.schemas import MONEY, TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(19, 4),
}

DEFAULT_RECORD_FIELDS = {
    "bill_number": "B1",
    "bill_sequence_id": "000001",
    "claim_number": "C1",
    "billed_code": "99213",
    "units": "001",
    "charges": "100.00",
    "allowed": "80.00",
    "provider_tax_id": "00-0000001",
    "provider_last_name": "Example Clinic",
    "provider_address1": "1 Test St",
}


def make_record(**values: str) -> str:
    """Build a fixed-width record from valid defaults, overriding the given fields."""
    characters = [" "] * RECORD_LENGTH
    for name, value in (DEFAULT_RECORD_FIELDS | values).items():
        start, length = FIELDS[name]
        assert len(value) <= length, f"{value!r} does not fit {name}"
        characters[start - 1 : start - 1 + len(value)] = value
    return "".join(characters)


def make_extract_rows(
    *texts: str | None,
    file_name: str = "a.txt",
    arrived_at: datetime = datetime(2024, 1, 1),
    first_id: int = 1,
) -> list[dict]:
    """Build `extract_records` rows for one file."""
    return [
        {
            "record_id": record_id,
            "file_name": file_name,
            "arrived_at": arrived_at,
            "record_text": text,
        }
        for record_id, text in enumerate(texts, first_id)
    ]


def make_claim(claim_id: int, claim_no: str | None, **values: object) -> dict:
    """Build a claim row that falls within the default claim scope."""
    return {
        "id": claim_id,
        "claim_no": claim_no,
        "source_code": "SRC_A",
        "employer_id": 712,
    } | values


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts for the space-separated `columns`. `id` defaults to a sequence starting at 1."""
    return [
        {"id": n} | dict(zip(columns.split(), row, strict=True))
        for n, row in enumerate(rows, 1)
    ]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns are null."""
    assert all(row.keys() <= TABLES[name].keys() for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in TABLES[name].items()}
        ),
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    df = spark.createDataFrame(make_arrow_table(name, rows))
    return df.select(
        *(df[column].cast(dtype) for column, dtype in TABLES[name].items())
    )


def make_df(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    assert rows.keys() <= TABLES.keys()
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, as scalars for one column or tuples for several."""
    collected = rows.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in collected]
