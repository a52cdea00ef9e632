"""Queries that parse extract records from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billdock.extract import layout, records
from billdock.sources.tables import read_tables


def bill_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged bill lines with cleaned codes and a parsed service date."""
    return records.bill_details(records.read_accepted(spark, data_dir))


def bill_header_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct, typed bill headers."""
    return records.bill_headers(records.read_accepted(spark, data_dir))


def layout_parse_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and layout field, for checks that apply to all fields."""
    return layout.parse_long(
        *read_tables(spark, data_dir, "extract_records", "record_layout")
    )


def layout_parse_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one string column per layout field, for inspecting fields the import does not use."""
    return layout.parse_wide(
        *read_tables(spark, data_dir, "extract_records", "record_layout")
    )


def layout_pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wide-format records with field-level corrections that uppercase the coded values."""
    raw_df, layout_df = read_tables(spark, data_dir, "extract_records", "record_layout")
    codes = layout.field_values(
        raw_df,
        layout_df.filter(F.col("attribute") == layout.CODED_ATTRIBUTE),
        ["record_id"],
    )
    upper_value = F.upper("parsed_value")
    corrections = codes.filter(F.col("parsed_value") != upper_value).withColumn(
        "parsed_value", upper_value
    )
    return layout.corrected_wide(raw_df, layout_df, corrections)
