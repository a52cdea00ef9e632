"""Validation of an extract's coded fields against code lists."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billdock.extract.layout import CODED_ATTRIBUTE, field_values
from billdock.extract.records import ACCEPTED, check_records, has_status
from billdock.functions.text import loose_key
from billdock.operators.joins import anti_join

# Postal abbreviations of the US states, the federal district and the inhabited territories.
STATES = (
    "AK AL AR AS AZ CA CO CT DC DE FL GA GU HI IA ID IL IN KS KY LA MA MD ME MI MN MO MP "
    "MS MT NC ND NE NH NJ NM NV NY OH OK OR PA PR RI SC SD TN TX UT VA VI VT WA WI WV WY"
).split()
# Place of service codes for professional claims, as assigned by CMS.
PLACES_OF_SERVICE = (
    "01 02 03 04 05 06 07 08 09 10 11 12 13 14 15 16 17 18 19 20 21 22 23 24 25 26 27 "
    "31 32 33 34 41 42 49 50 51 52 53 54 55 56 57 58 60 61 62 65 66 71 72 81 99"
).split()

# Code lists defined by a public standard or by the record format, keyed by field start position.
STANDARD_CODES = {
    38: PLACES_OF_SERVICE,
    349: ["F", "M", "U"],  # claimant's gender
    626: STATES,  # provider
    772: STATES,  # payer
    914: STATES,  # employer
    927: STATES,  # bill review jurisdiction
    1163: ["IP", "OP"],  # inpatient or outpatient
}
# Regex patterns for public code sets, keyed by field start position.
DIAGNOSIS_FORMAT = r"([0-9]{3}|V[0-9]{2})(\.?[0-9]{1,2})?|E[0-9]{3}(\.?[0-9])?"
CODE_FORMATS = {
    382: DIAGNOSIS_FORMAT,
    388: DIAGNOSIS_FORMAT,
    394: DIAGNOSIS_FORMAT,
    400: DIAGNOSIS_FORMAT,
    2258: "[1-9][0-9][0-9A-Z]",  # type of bill
    2262: "[0-9]{2}",  # discharge status
    2735: "[0-9]{3,4}",  # revenue code
}


def standard_code_lists(spark: SparkSession) -> DataFrame:
    """Return `STANDARD_CODES` as a DataFrame of `(start_byte, code)` rows."""
    rows = [
        {"start_byte": start, "code": code}
        for start, codes in STANDARD_CODES.items()
        for code in codes
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def find_invalid_codes(
    raw: DataFrame, layout: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return invalid non-empty values of coded fields, with record counts and the first record id.

    `code_lists` holds the sender's `start_byte` and `code`; its case and padding are ignored. Fields it omits
    fall back to their standard list, if any. `problem` is `wrong_case`, `malformed` (unlisted and not
    matching the field's pattern) or `not_listed`. The remaining values of a field with no list are
    aggregated into a single `unchecked` row.
    """
    sender_codes = (
        code_lists.select("start_byte", loose_key("code").alias("code"))
        .dropna()
        .distinct()
    )
    valid = sender_codes.unionByName(
        anti_join(
            standard_code_lists(raw.sparkSession), sender_codes.select("start_byte")
        )
    )
    fields = layout.join(
        valid.select("start_byte", F.lit(True).alias("has_list")).distinct(),
        "start_byte",
        "left",
    )
    coded = fields.filter(F.col("has_list") | (F.col("attribute") == CODED_ATTRIBUTE))

    values = field_values(
        check_records(raw), coded, keep=["record_id", "status"]
    ).filter(F.col("parsed_value") != "")
    value_counts = values.groupBy("layout_row", "parsed_value").agg(
        F.count("*").alias("n_records"),
        F.count_if(has_status(ACCEPTED)).alias("n_accepted"),
        F.min("record_id").alias("first_record_id"),
    )
    joined = value_counts.withColumn("code", F.upper("parsed_value")).join(
        coded, "layout_row"
    )
    joined = joined.join(
        valid.withColumn("is_listed", F.lit(True)), ["start_byte", "code"], "left"
    )
    flagged = joined.withColumn("problem", _code_violation_reason()).dropna(
        subset="problem"
    )
    reported_code = F.when(
        F.col("problem") != "unchecked", F.col("parsed_value")
    ).alias("code")
    return flagged.groupBy("layout_row", "field_name", reported_code, "problem").agg(
        *(F.sum(name).alias(name) for name in ("n_records", "n_accepted")),
        F.min("first_record_id").alias("first_record_id"),
    )


def _code_violation_reason() -> Column:
    code = F.col("code")
    checks = (
        F.when(F.col("start_byte") == pos, code.rlike(rf"\A({regex})\z"))
        for pos, regex in CODE_FORMATS.items()
    )
    return (
        F.when(F.col("is_listed"), F.when(F.col("parsed_value") != code, "wrong_case"))
        .when(~F.coalesce(*checks), "malformed")
        .when(F.col("has_list"), "not_listed")
        .otherwise("unchecked")
    )
