"""Exact decimal money arithmetic.

Amounts arrive as ``decimal(12,2)``.  Products of two or three amounts stay
exact in Spark's decimal type; rounding always comes after the sum and rounds
half away from zero (``F.round`` on decimals).  Division goes through
``try_divide`` so a zero divisor gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_amount(price: str | Column, disc: str | Column) -> Column:
    """``price * disc``."""
    return col(price) * col(disc)


def discounted(price: str | Column, disc: str | Column) -> Column:
    """``price * (1 - disc)``: the net price after discount."""
    return col(price) * (F.lit(1) - col(disc))


def tax_amount(price: str | Column, disc: str | Column, tax: str | Column) -> Column:
    """``price * (1 - disc) * tax``: tax on the discounted price."""
    return discounted(price, disc) * col(tax)


def charge(price: str | Column, disc: str | Column, tax: str | Column) -> Column:
    """``price * (1 - disc) * (1 + tax)``: the charge of a line."""
    return discounted(price, disc) * (F.lit(1) + col(tax))


def round_to(c: Column, places: int, precision: int = 18) -> Column:
    """Round half away from zero and cast to ``decimal(precision, places)``."""
    return F.round(c, places).cast(f"decimal({precision},{places})")


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``round(numerator / denominator * 100, places)``; null for a zero divisor.

    The numerator is scaled by 100 and narrowed to four places first, so that
    Spark's decimal division keeps at least 14 places and the final rounding
    happens once, on the quotient.
    """
    num = (numerator * F.lit(100)).cast("decimal(26,4)")
    quotient = F.try_divide(num, denominator)
    return F.round(quotient, places).cast(f"decimal(18,{places})")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null for a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
