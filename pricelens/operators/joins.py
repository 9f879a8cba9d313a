"""Size-checked lookup joins.

A lookup table is broadcast only after counting its rows against a bound;
beyond the bound the same join runs as a regular shuffled join, so a lookup
that unexpectedly grows with the data never gets shipped to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup table is broadcast (a few MB for narrow tables).
DEFAULT_BROADCAST_ROWS = 200_000


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it has at most ``max_rows`` rows."""
    fits = small.limit(max_rows + 1).count() <= max_rows
    return big.join(F.broadcast(small) if fits else small, on, how)
