"""Line pricing and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report label for products without a category (or sales of unknown products).
NO_CATEGORY = "Sin Categoría"


def line_amount(qty: Column, price: Column) -> Column:
    """Quantity times unit price as an unrounded double; null when either is null."""
    return qty.cast("double") * price


def line_revenue(qty: Column, price: Column) -> Column:
    """Revenue of a line in cents, ``decimal(18,2)``; 0.00 when the price is unknown.

    The product is taken in exact decimal arithmetic (the price's shortest decimal
    form, up to eight places) and rounded half away from zero once per line,
    before any sum.
    """
    exact = qty.cast("decimal(10,0)") * F.coalesce(price, F.lit(0.0)).cast("decimal(20,8)")
    return exact.cast("decimal(18,2)")


def default_category(c: Column) -> Column:
    """Null category -> the report label; other text unchanged."""
    return F.coalesce(c, F.lit(NO_CATEGORY))
