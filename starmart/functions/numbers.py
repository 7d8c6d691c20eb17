"""Number parsing from raw text, exact and ANSI-safe.

Quantities and keys arrive as free text (``3``, `` 3``, ``3.0``, ``2.5``, ``012``,
``1,5``, ``dos``, ``NaN``). Values are parsed with regular expressions and exact
decimal arithmetic rather than floating point, so that large keys stay exact and
rounding is half away from zero on the written digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional point followed by digits. The first group ends with the first
# digit after the point, which decides the rounding.
DECIMAL_TEXT = r"^([+-]?[0-9]+(?:\.[0-9])?)(?:(?<=\.[0-9])[0-9]+)?$"
# The same without a minus sign and with a digit other than zero.
POSITIVE_TEXT = r"^(?=[+0-9.]*[1-9])\+?[0-9]+(?:\.[0-9]+)?$"
INT_MAX = 2147483647


def rounded_decimal(text: Column) -> Column:
    """Round decimal text half away from zero to a whole ``decimal(38,0)``.

    Returns null when the text is not a decimal number or has more digits than that type. This is
    kept short, as Java compiles no long methods and would run a query of many such columns slowly.
    """
    return F.round(F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast("decimal(38,1)"))


def numeric_key(c: Column) -> Column:
    """Key text -> 64-bit integer so ``12``, ``012``, `` 12 `` and ``12.0`` compare equal.

    Outer spaces are removed; a decimal number is rounded half away from zero
    (``12.5`` -> 13). Words, empty text, null and values outside the signed 64-bit
    range give null.
    """
    return rounded_decimal(F.trim(c)).try_cast("long")


def quantity_int(c: Column) -> Column:
    """Quantity text -> INT, rounding fractions half away from zero; null if not a number or out of range."""
    return rounded_decimal(F.trim(c)).try_cast("int")


def is_positive_quantity(c: Column) -> Column:
    """True when the text is a decimal number above 0 whose rounded value fits an INT.

    ``0.4`` passes (it is above zero, and becomes 0 once typed); ``0``, ``-1``,
    ``1,5``, ``NaN``, words, ``3000000000`` and null fail. Never null.
    """
    t = F.trim(c)
    return F.coalesce(t.rlike(POSITIVE_TEXT) & (rounded_decimal(t) <= F.lit(INT_MAX)), F.lit(False))


def decimal_comma(c: Column) -> Column:
    """Price text with a decimal comma or point -> DOUBLE (``12,50`` and ``12.50`` -> 12.5).

    Text that is still not a number after the comma is replaced (``1.234,50``) makes
    the query fail under ANSI mode rather than silently becoming null.
    """
    return F.translate(c, ",", ".").cast("double")


def trim_key(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs, inner spaces, case and zeros stay."""
    return F.trim(c)
