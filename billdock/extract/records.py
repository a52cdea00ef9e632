"""Validate and cast bill records in a single pass of narrow transformations. Also supports streaming input."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billdock.extract import fields
from billdock.functions import dates, numbers
from billdock.functions.text import (
    is_blank,
    join_code_slots,
    names_where,
    null_if,
    without_hyphens,
)
from billdock.operators.columns import with_column_no_pushdown
from billdock.operators.fixed_width import Span, with_slices
from billdock.sources.tables import read_table

BLANK = "blank"
REJECTED = "rejected"
ACCEPTED = "accepted"


def has_status(status: str) -> Column:
    return F.col("status") == status


def drop_blank_records(records: DataFrame) -> DataFrame:
    return records.filter(~is_blank("record_text"))


def with_fields(
    records: DataFrame, spans: Mapping[str, Span] = fields.FIELDS
) -> DataFrame:
    """Add each field as a trimmed string column. Spark prunes the ones the query does not use."""
    return with_slices(records, "record_text", spans)


def check_records(
    records: DataFrame, spans: Mapping[str, Span] = fields.FIELDS
) -> DataFrame:
    """Validate all records, adding their string fields, a `status`, and `failed_fields` for rejected records."""
    checked_df = with_column_no_pushdown(
        with_fields(records, spans), "failed_fields", _failed_fields()
    )
    failed_fields = F.col("failed_fields")
    status = (
        F.when(failed_fields.isNull(), BLANK)
        .when(failed_fields == "", ACCEPTED)
        .otherwise(REJECTED)
    )
    return checked_df.withColumn("status", status)


def with_types(checked_df: DataFrame) -> DataFrame:
    """Convert string fields to their staging format. Amounts and `bill_sequence_id` stay strings until loaded."""
    return checked_df.withColumns(_conversions())


def with_implied_decimals(df: DataFrame, scale: int) -> DataFrame:
    """Make implied decimal points explicit, so staging and its archive do not need to track the scale."""
    amounts = {
        name: numbers.with_implied_point(F.col(name), scale)
        for name in fields.MONEY_FIELDS
        if scale
    }
    return df.withColumns(amounts)


def accepted_fields(
    records: DataFrame, spans: Mapping[str, Span] = fields.FIELDS
) -> DataFrame:
    """Return the records that pass validation, with their fields as strings."""
    return check_records(records, spans).filter(has_status(ACCEPTED))


def accepted_records(
    records: DataFrame, spans: Mapping[str, Span] = fields.FIELDS
) -> DataFrame:
    """Return the records that pass validation, with all line and header columns in staging format."""
    return with_types(accepted_fields(records, spans))


def read_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract from a table directory and return its accepted records."""
    return accepted_records(read_table(spark, data_dir, "extract_records"))


def bill_details(accepted_df: DataFrame) -> DataFrame:
    """Return one staged line per accepted record, including duplicates."""
    return accepted_df.select(*fields.DETAIL_COLUMNS)


def bill_headers(accepted_df: DataFrame) -> DataFrame:
    """Return distinct headers. A bill with conflicting header values produces multiple rows."""
    return accepted_df.select(*fields.HEADER_COLUMNS).distinct()


@cache
def _failed_fields() -> Column:
    checks = [
        (fields.REQUIRED_DATES, dates.is_required_date),
        (fields.OPTIONAL_DATES, dates.is_optional_date),
        (fields.INTEGERS, numbers.is_integer),
        (fields.AMOUNTS, numbers.is_amount),
    ]
    failures = {
        name: ~is_valid(F.col(name)) for names, is_valid in checks for name in names
    }
    failures["bill_number"] = F.col("bill_number") == ""
    # Only records without a bill number can be blank, so check that first to avoid scanning every record's full text.
    return F.when(
        ~(failures["bill_number"] & is_blank("record_text")), names_where(failures)
    )


@cache
def _conversions() -> dict[str, Column]:
    is_facility = F.upper("facility_flag").isin("IP", "OP")
    return {
        **{
            name: dates.parse_required_date(F.col(name))
            for name in fields.REQUIRED_DATES
        },
        **{
            name: dates.parse_optional_date(F.col(name))
            for name in fields.OPTIONAL_DATES
        },
        **{
            name: without_hyphens(name)
            for name in ("cpt_code", "billed_code", "provider_tax_id")
        },
        **{name: null_if(name, "00") for name in ("modifier1", "modifier2")},
        **{
            name: null_if(name, "000")
            for name in ("adjustment_reason_code", "drg_code")
        },
        "date_of_service": dates.parse_date_if_real(F.col("date_of_service")),
        "line_sequence_no": numbers.parse_number("line_sequence_no", "bigint"),
        "state_code": join_code_slots(
            [F.col(slot) for slot in fields.STATE_CODE_SLOTS]
        ),
        "form_type": F.when(is_facility, "UB04").otherwise("HCFA"),
    }
