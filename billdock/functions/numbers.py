"""Column expressions for integers and monetary amounts.

The parsers return null instead of raising, because Spark may evaluate them before filtering out invalid
records. They expect strings that pass the corresponding validation check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from billdock.schemas import MONEY


def is_digits(text: Column) -> Column:
    """Check whether a string is empty or contains only digits."""
    return text.rlike(r"\A[0-9]*\z")


def is_integer(text: Column) -> Column:
    """Check whether a string is empty or an optionally signed integer."""
    return text.rlike(r"\A(?:[+-]?[0-9]+)?\z")


def is_amount(text: Column) -> Column:
    """Like `is_integer`, but allow one leading, embedded or trailing decimal point."""
    return text.rlike(r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))?\z")


def parse_number(text: Column | str, kind: str = "int") -> Column:
    """Cast a string to the given numeric SQL type, rounding half away from zero. Empty strings become 0."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text == "", "0").otherwise(text).try_cast(kind)


def parse_money(text: Column | str) -> Column:
    return parse_number(text, MONEY)


def with_implied_point(text: Column, scale: int) -> Column:
    """Insert the implied decimal point into an amount, unless it already has a decimal point."""
    scaled = (
        F.concat(text, F.lit(f"E-{scale}"))
        .try_cast(f"decimal(38,{scale})")
        .cast("string")
    )
    return F.when(is_integer(text) & (text != ""), scaled).otherwise(text)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts and cast the result to `MONEY`. Return null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0).cast(MONEY))


def count_or_zero(col_name: str) -> Column:
    """Replace a null count from an outer join with 0, keeping the column name."""
    return F.coalesce(col_name, F.lit(0).cast("bigint")).alias(col_name)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
