from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billdock.functions import dates, numbers, text
from tests.builders import make_df


def apply_to_inputs(spark, function, inputs) -> dict:
    return dict(
        make_df(spark, text=list(inputs))
        .select("text", function(F.col("text")))
        .collect()
    )


CASES = [
    (text.is_blank, {None: True, "": True, "   ": True, "\t": False, " a": False}),
    (text.match_key, {" café  ": " CAFÉ", "a\t": "A\t", None: None}),
    (text.loose_key, {" a ": "A", "  ": None, None: None}),
    (
        text.words_key,
        {" Núñez &  Müller, Inc.": "NUNEZ MULLER INC", "- -": None, None: None},
    ),
    (text.without_hyphens, {"-07-0 -": "070 ", "": ""}),
    (text.single_line, {"a\r\nb\ufeff": "a  b ", None: ""}),
    (
        dates.is_required_date,
        {"": True, "20240229": True, "00000000": False, "20240229\n": False},
    ),
    (
        dates.is_optional_date,
        {"": True, "000": True, "17530101": True, "17521231": False, "2024011": False},
    ),
    (
        dates.parse_optional_date,
        {"": None, "0": None, "00000000": None, "99991231": date(9999, 12, 31)},
    ),
    (dates.parse_required_date, {"": date(1900, 1, 1), "20240229": date(2024, 2, 29)}),
    (
        dates.parse_date_if_real,
        {
            "20230229": None,
            "2024011T": None,
            "ABC": None,
            "20000229": date(2000, 2, 29),
        },
    ),
    (numbers.is_digits, {"": True, "007": True, "+7": False, "٧": False}),
    (
        numbers.is_integer,
        {"": True, "-007": True, "+": False, "7.": False, "7\n": False},
    ),
    (
        numbers.is_amount,
        {
            "5.": True,
            "-.5": True,
            ".": False,
            "1.2.3": False,
            "1e3": False,
            "5-": False,
        },
    ),
    (numbers.parse_number, {"": 0, "+00007": 7, "-1": -1}),
    (
        numbers.parse_money,
        {"": 0, "-00000123.45": Decimal("-123.45"), "-.00005": Decimal("-0.0001")},
    ),
]


@pytest.mark.parametrize(
    ("function", "expected"), CASES, ids=[function.__name__ for function, _ in CASES]
)
def test_edge_cases(spark, function, expected):
    assert apply_to_inputs(spark, function, expected) == expected


def test_date_pattern_accepts_exactly_the_valid_dates(spark):
    candidates_df = spark.range(10_000 * 14 * 33).selectExpr(
        "lpad(cast(id div 462 * 10000 + id div 33 % 14 * 100 + id % 33 AS string), 8, '0') AS text"
    )
    accepted_df = candidates_df.filter(dates.is_required_date(F.col("text")))
    parsed_date = dates.parse_optional_date(F.col("text"))
    min_date = date(1753, 1, 1)
    max_date = date(9999, 12, 31)
    n_days = (max_date - min_date).days + 1
    assert accepted_df.agg(
        F.count("*"), F.count(parsed_date), F.min(parsed_date), F.max(parsed_date)
    ).first() == (n_days, n_days, min_date, max_date)


def test_join_code_slots_handles_delimiters_for_skipped_and_empty_slots(spark):
    expected = {
        "G1|G2|0000": "G1,G2",
        "0012|G2|0000": ",G2",
        "||": ",,",
        "00|00|00": "",
        "G1|00|0A": "G1,0A",
    }
    actual = apply_to_inputs(
        spark,
        lambda slots: text.join_code_slots(
            [F.split(slots, r"\|")[i] for i in range(3)]
        ),
        expected,
    )
    assert actual == expected


def test_sum_money_raises_on_overflow(spark):
    amounts_df = make_df(spark, text=["900000000000000"] * 2)
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        amounts_df.agg(numbers.sum_money(numbers.parse_money("text"))).collect()
