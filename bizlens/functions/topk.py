"""Deterministic top-k.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
its own best k rows and only those reach the final merge, so no full sort or
single-partition window is needed. Callers pass a complete order (value, then
a unique tie-breaker) so the k rows are always the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """The first k rows of ``df`` in ``order`` (which must be a total order)."""
    return df.orderBy(*order).limit(k)
