"""Exact arithmetic for money and rates.

Floating-point sums depend on partition order, so a rate that is exactly at a threshold can fall on
either side of it. Sums, labels and rounding therefore use decimals, and results are cast to double
only for output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

MICROS_PER_UNIT = 1_000_000


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def micros_to_currency(micros: Column | str) -> Column:
    """Convert an amount from micros to currency units."""
    return _to_column(micros) / MICROS_PER_UNIT


def to_decimal(value: Column | str) -> Column:
    """Cast a count or monetary amount to a decimal with six decimal places."""
    return _to_column(value).cast("decimal(26,6)")


def exact_sum(amount: Column | str) -> Column:
    """Sum amounts exactly as decimals, returning null if all of them are null."""
    return F.sum(to_decimal(amount))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if the denominator is zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Use as the last step of a query."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


@dataclass(frozen=True, eq=False)
class Fraction:
    """An exact ratio stored as two decimal columns. The denominator is positive or null."""

    numerator: Column
    denominator: Column

    def above(self, threshold: int) -> Column:
        return self.numerator > self.denominator * threshold

    def below(self, threshold: int) -> Column:
        return self.numerator < self.denominator * threshold

    def at_least(self, threshold: int) -> Column:
        return ~self.below(threshold)

    def value(self) -> Column:
        return safe_divide(self.numerator, self.denominator)

    def rounded(self) -> Column:
        """Round the ratio to two decimal places, with ties rounded away from zero."""
        scaled_numerator = F.abs(self.numerator) * 200 + self.denominator
        hundredths = call_function("div", scaled_numerator, self.denominator * 2)
        return when(self.numerator < 0, -hundredths).otherwise(hundredths) / 100


def percent_change(current: Column, previous: Column) -> Fraction:
    """Return the percent change between two decimals; null unless ``previous`` is positive."""
    return Fraction((current - previous) * 100, when(previous > 0, previous))
