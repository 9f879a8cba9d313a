"""Reading price cell text as numbers.

A cell holds a price as text with comma thousands, e.g. ``12,500``. The
valid price is the longest numeric prefix after removing every comma, when
it is finite and above zero. A dot is a decimal point, so ``12.500`` reads
as 12.5. Everything else is rejected with a reason, which the cleaning job
reports instead of silently dropping the cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import trim_ws

# Longest numeric prefix: optional sign, digits with an optional decimal
# part (or a bare decimal part), then an optional exponent.
PRICE_PREFIX_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"

MISSING = "missing"
NOT_NUMERIC = "not_numeric"
NOT_POSITIVE = "not_positive"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters a plain number can be written with. Text made only of these
# that casts to a double as a whole reads as the same number as its longest
# numeric prefix, so the prefix pattern is only needed for other text.
NUMBER_CHARS = "0123456789.eE+- "


def parse_price_number(cell: Column | str) -> Column:
    """The number read from the cell's numeric prefix, or null if it has none."""
    text = F.translate(_col(cell), ",", "")
    plain = F.translate(text, NUMBER_CHARS, "") == ""
    token = F.regexp_extract(text, PRICE_PREFIX_PATTERN, 1)
    from_prefix = F.when(token != "", token.try_cast("double"))
    return F.coalesce(F.when(plain, text.try_cast("double")), from_prefix)


def _is_usable(number: Column) -> Column:
    # In Spark NaN sorts above +Infinity, so this also rejects NaN.
    return (number > 0) & (number < F.lit(float("inf")))


def _is_missing(cell: Column) -> Column:
    trimmed = trim_ws(cell)
    return cell.isNull() | (trimmed == "") | (trimmed == "-")


def price_from_number(cell: Column | str, number: Column | str) -> Column:
    """The valid price given the cell and its already parsed number."""
    c, n = _col(cell), _col(number)
    return F.when(~_is_missing(c) & _is_usable(n), n)


def reason_from_number(cell: Column | str, number: Column | str) -> Column:
    """The reject reason given the cell and its already parsed number."""
    c, n = _col(cell), _col(number)
    return (F.when(_is_missing(c), F.lit(MISSING))
            .when(n.isNull(), F.lit(NOT_NUMERIC))
            .when(~_is_usable(n), F.lit(NOT_POSITIVE)))


def valid_price(cell: Column | str) -> Column:
    """The cell's valid price: its numeric prefix when finite and > 0, else null."""
    return price_from_number(cell, parse_price_number(cell))


def price_reject_reason(cell: Column | str) -> Column:
    """Why a cell has no valid price: missing, not_numeric or not_positive; null if valid."""
    return reason_from_number(cell, parse_price_number(cell))
