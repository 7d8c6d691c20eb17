"""Column builders: text repair, number and date parsing, pricing."""

from starmart.functions.dates import date_parts, date_series, in_date_range, sale_date
from starmart.functions.money import NO_CATEGORY, default_category, line_amount, line_revenue
from starmart.functions.numbers import (
    decimal_comma,
    is_positive_quantity,
    numeric_key,
    quantity_int,
    trim_key,
)
from starmart.functions.text import aliased_header, normalized_header, repair_text, strip_outer_whitespace

__all__ = [
    "NO_CATEGORY",
    "aliased_header",
    "date_parts",
    "date_series",
    "decimal_comma",
    "default_category",
    "in_date_range",
    "is_positive_quantity",
    "line_amount",
    "line_revenue",
    "normalized_header",
    "numeric_key",
    "quantity_int",
    "repair_text",
    "sale_date",
    "strip_outer_whitespace",
    "trim_key",
]
