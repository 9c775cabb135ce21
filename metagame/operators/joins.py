"""Size-checked broadcast for lookup tables.

Deck lines are joined to card-level lookups (the catalog, set ranks) whose size is bounded by the
number of printed cards, not by the tournament data; the hottest card sits in nine decks of ten, so
a shuffle join on the card would send most lines to one task. ``broadcast_checked`` counts the
lookup first and broadcasts it only below ``max_rows``; above that the join is left to adaptive
execution (sort-merge with skew splitting). The count is of the lookup itself, or of a table whose
row count bounds it (the card catalog has at most one row per fetched card page).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000


def broadcast_checked(lookup: DataFrame, small: bool | None = None,
                      max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    ``small`` is the caller's already-checked answer (for example from the row count of the
    table the lookup is derived from, which bounds it); when None the lookup itself is counted.
    """
    if small is None:
        small = lookup.count() <= max_rows
    return F.broadcast(lookup) if small else lookup


def bounded_by(table: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> bool:
    """True when ``table`` has at most ``max_rows`` rows (a Parquet scan counts from metadata)."""
    return table.count() <= max_rows
