"""Text repair and header clean-up as column expressions.

Everything here but the accent folding runs as native Spark expressions inside
whole-stage codegen. Accent folding needs Unicode NFKD decomposition, which Spark
SQL lacks; it is applied to header names only (one value per file and column), so
a vectorised pandas UDF is used for that small job.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Java regex: the whole value consists of code points U+0000..U+00FF.
LATIN1_ONLY = r"^[\x00-\xFF]*\z"

# White space removed by `strip_outer_whitespace`: the characters Python's str.strip()
# removes (ASCII controls 0x09-0x0D and 0x1C-0x1F, space, NEL, NBSP and the Unicode
# space separators, line and paragraph separators).
_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
OUTER_WHITESPACE = f"^{_WS}+|{_WS}+$"

BOM = "\ufeff"


def repair_text(c: Column) -> Column:
    """Undo one round of UTF-8 bytes misread as Latin-1 (``MÃ©todo`` -> ``Método``).

    A value changes only when every character is at most U+00FF and the Latin-1
    bytes of those characters form valid UTF-8; anything else (already correct
    text, text with characters above U+00FF, invalid sequences) is returned as is.
    The guard keeps ``encode`` from raising on unmappable characters under ANSI mode.
    Plain ASCII, with as many bytes as characters, is told by its length and not decoded.
    """
    decoded = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    ascii_only = F.octet_length(c) == F.length(c)
    return F.when(ascii_only, c).when(c.rlike(LATIN1_ONLY), F.coalesce(decoded, c)).otherwise(c)


def strip_outer_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(c, OUTER_WHITESPACE, "")


def _accent_folding_udf():
    # Defined in a closure so that the function travels to the Python workers by
    # value; executors need pandas but not this package.
    def fold(names: pd.Series) -> pd.Series:
        def one(text):
            if text is None:
                return None
            return "".join(ch for ch in unicodedata.normalize("NFKD", text) if not unicodedata.combining(ch))

        return names.map(one)

    return F.pandas_udf(fold, StringType())


fold_accents = _accent_folding_udf()


# Alias list for sales headers, applied as substring replacements in this order after
# lower-casing and stripping: three spellings of the payment-method column (plain
# accented, and two mojibake forms) and a garbled byte-order mark before the sale id.
HEADER_ALIASES: list[tuple[str, str]] = [
    ("método_pago", "metodo_pago"),
    ("m√©todo_pago", "metodo_pago"),
    ("mâˆšâ©todo_pago", "metodo_pago"),
    ("ï»¿id_venta", "id_venta"),
]


def replaced(name: Column, aliases: Sequence[tuple[str, str]]) -> Column:
    """Apply substring replacements in order."""
    for old, new in aliases:
        name = F.replace(name, F.lit(old), F.lit(new))
    return name


def normalized_header(c: Column, aliases: Sequence[tuple[str, str]] = ()) -> Column:
    """Clean a raw header name into a column name.

    In order: repair the encoding, remove every U+FEFF, lower-case, replace ``aliases``, strip
    outer white space, decompose and drop accents, then turn each space and each hyphen
    into ``_``. Runs of ``_`` are kept and other punctuation stays
    (``Método-Pago`` -> ``metodo_pago``, ``a - b`` -> ``a___b``, ``Cant.`` -> ``cant.``).
    """
    name = replaced(F.lower(F.replace(repair_text(c), F.lit(BOM), F.lit(""))), aliases)
    name = fold_accents(strip_outer_whitespace(name))
    return F.translate(name, " -", "__")


def aliased_header(c: Column, aliases: Sequence[tuple[str, str]] | None = None) -> Column:
    """Lower-case and strip a header name, then apply the alias substitutions in order."""
    return replaced(strip_outer_whitespace(F.lower(c)), HEADER_ALIASES if aliases is None else aliases)
