"""Long-form results from wide one-row aggregates.

Checks and profiles compute many counters in a single aggregation pass and then
turn the one wide row into one row per counter with ``inline``. The whole table
is read once, whatever the number of counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_from_structs(df: DataFrame, structs: list[Column], keep: list[str] | None = None) -> DataFrame:
    """Explode a list of struct expressions (same fields) into rows."""
    cols = [F.col(c) for c in (keep or [])]
    return df.select(*cols, F.inline(F.array(*structs)))
