"""Column expressions shared by the jobs: price text, period labels, levels, dates.

All of them are built from Spark's native functions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from pricelens.functions.levels import is_national, wide_row_level
from pricelens.functions.periods import parse_period, period_grain
from pricelens.functions.prices import (
    PRICE_PREFIX_PATTERN,
    parse_price_number,
    price_reject_reason,
    valid_price,
)
from pricelens.functions.text import trim_ws

__all__ = [
    "PRICE_PREFIX_PATTERN", "is_national", "parse_period", "parse_price_number",
    "period_grain", "price_reject_reason", "trim_ws", "valid_price", "wide_row_level",
]
