"""Customary charges per procedure code and detection of overpriced lines."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.functions.numbers import parse_money
from billdock.operators.joins import skew_join
from billdock.operators.quantiles import exact_quantiles
from billdock.schemas import MONEY

CHARGE_QUANTILES = {
    "p50": Fraction(50, 100),
    "p80": Fraction(80, 100),
    "p95": Fraction(95, 100),
}


def customary_charges(lines: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and exact quantiles of positive charges per procedure code."""
    valid_lines = lines.filter((F.col("charges") > 0) & (F.col("cpt_code") != ""))
    quantiles = {
        "min_charge": Fraction(0),
        **CHARGE_QUANTILES,
        "max_charge": Fraction(1),
    }
    return exact_quantiles(
        valid_lines, ["cpt_code"], "charges", quantiles
    ).withColumnRenamed("n_values", "n_lines")


def median_prices(lines: DataFrame) -> DataFrame:
    """Return the exact lower median of stored unit prices per code as `(cpt_code, n_history, median_price)`."""
    priced = lines.filter(F.col("cpt_code") != "").withColumn(
        "price", _unit_price(F.col("charges"), F.col("units"))
    )
    medians = exact_quantiles(
        priced, ["cpt_code"], "price", {"median_price": Fraction(1, 2)}
    )
    return medians.withColumnRenamed("n_values", "n_history")


def find_overpriced_lines(
    details: DataFrame, lines: DataFrame, factor: int = 5, min_history: int = 20
) -> DataFrame:
    """Return staged lines whose unit price exceeds `factor` times the median for their code.

    Codes with fewer than `min_history` historical prices are skipped.
    """
    medians = (
        median_prices(lines)
        .filter(F.col("n_history") >= min_history)
        .withColumnRenamed("cpt_code", "billed_code")
    )
    unit_price = _unit_price(parse_money("charges"), parse_money("units"))
    priced = details.select(
        "record_id", "bill_number", "billed_code", unit_price.alias("unit_price")
    )
    joined = skew_join(priced, medians, "billed_code", "inner")
    overpriced = joined.filter(F.col("unit_price") > F.col("median_price") * factor)
    return overpriced.select(*priced.columns, "median_price", "n_history")


def _unit_price(charges: Column, units: Column) -> Column:
    return F.when((charges > 0) & (units > 0), (charges / units).cast(MONEY))
