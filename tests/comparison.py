"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from billdock import specification
from billdock.schemas import TABLES

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def fetch_spec_rows(data_dir: str, query_name: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(specification.sql_for(query_name)).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert actual_df.dtypes == list(zip(relation.columns, expected_types))
        expected = _count_normalized_rows(relation.fetchall())
    actual = _count_normalized_rows(actual_df.collect())
    assert not (
        actual - expected or expected - actual
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def assert_matches_spec(actual_df: DataFrame, data_dir: str, query_name: str) -> None:
    assert_matches_sql(actual_df, data_dir, specification.sql_for(query_name))


def _count_normalized_rows(rows: list[tuple]) -> Counter:
    return Counter(
        tuple(f"{value:.10g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )
