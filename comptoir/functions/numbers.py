"""Money arithmetic on exact decimals.

Raw exports carry quantities and prices as text. Doubles would make sums depend on the order
rows are added in, and rounding of a double such as 1.005 differs between engines, so text is
parsed straight into a decimal, multiplied, rounded half away from zero, summed exactly and
only then handed out as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A number as text, with an exponent or without. Casts alone would also take a trailing line break.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Parsed quantities and prices of ordinary size; their product fits decimal(37,12).
AMOUNT_TYPE = DecimalType(18, 6)
ORDINARY = r"^[+-]?[0-9]{1,12}([.][0-9]{0,6})?\z"
# Numbers below a million with up to 12 decimals; their product fits decimal(37,24).
FINE_TYPE = DecimalType(18, 12)
# All others: 26 integer digits and 12 decimals.
WIDE_TYPE = DecimalType(38, 12)
# Money already held as a double with two decimals (order totals).
CENTS_TYPE = DecimalType(18, 2)


def exact_decimal(text: Column, kind: DecimalType = AMOUNT_TYPE) -> Column:
    """Decimal value of a number written as text; anything unparsable becomes null.

    Surrounding spaces are ignored; '3.0', '-2', '+5', '12.7' and '1e2' parse, while 'N/A',
    '2,55', '1 2', 'two', '' and a number followed by a line break give null.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER), trimmed.try_cast(kind))


def whole_number(text: Column, kind: str = "bigint") -> Column:
    """Integer value of text that is an integer with optional surrounding spaces, else null.

    The digits are checked by a pattern first: a failed cast is far more costly than the check,
    and columns such as stock codes are mostly not numbers.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast(kind))


def line_amount(quantity: Column, price: Column, scale: int = 2) -> Column:
    """Quantity times price, rounded half away from zero to ``scale`` places, as a decimal.

    The product is exact before it is rounded, so 0.0049999 is 0.00: ordinary numbers, and small ones
    with up to 12 decimals, take types that hold their whole product. Only where a number is large and
    another one fine is the product first cut to 6 places.
    """
    ordinary = F.trim(quantity).rlike(ORDINARY) & F.trim(price).rlike(ORDINARY)
    usual = F.trim(quantity).try_cast(AMOUNT_TYPE) * F.trim(price).try_cast(AMOUNT_TYPE)
    first, second = exact_decimal(quantity, WIDE_TYPE), exact_decimal(price, WIDE_TYPE)
    fine = F.round(first.try_cast(FINE_TYPE) * second.try_cast(FINE_TYPE), scale)
    return F.when(ordinary, F.round(usual, scale)).otherwise(F.coalesce(fine, F.round(F.try_multiply(first, second), scale)))


def cents(value: Column) -> Column:
    """A double that holds money, as its two-place decimal."""
    return value.cast(CENTS_TYPE)


def money_sum(amount: Column) -> Column:
    """Exact sum of decimal amounts, handed out as a double (null when every amount is null)."""
    return F.sum(amount).cast("double")


def threshold_discount(amount: Column, above: float = 15, discount: int = 3) -> Column:
    """``discount`` when the amount is strictly above ``above``, else 0 (a null amount gives 0)."""
    return F.when(amount > above, F.lit(discount)).otherwise(F.lit(0))


def banded_discount(amount: Column, low: float = 15, high: float = 20, discount: int = 3) -> Column:
    """``discount`` inside [low, high]; 0 below and above the band; null for a null amount."""
    return F.when(amount.between(low, high), F.lit(discount)).when(amount.isNotNull(), F.lit(0))


def net_income(amount: Column, discount: Column) -> Column:
    """Amount minus a flat discount."""
    return amount - discount
