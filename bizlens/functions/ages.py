"""Cardholder age and age bands.

Age is the transaction year minus the birth year; birthdays are ignored, so a
holder born 2000-12-31 paying on 2019-01-01 is 19. Bands are right-closed:
(10, 18], (18, 35], (35, 60] and (60, 100]. The first band keeps the label
``14-18`` that the analysis gives it although it covers 11 to 18.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges and labels of the age grouping.
AGE_EDGES = (10, 18, 35, 60, 100)
AGE_LABELS = ("14-18", "18-35", "35-60", "60+")


def transaction_year(ts: Column) -> Column:
    """Calendar year of the transaction time."""
    return F.year(ts)


def age_in_years(ts: Column, dob: Column) -> Column:
    """Transaction year minus birth year; NULL when either is NULL."""
    return (F.year(ts) - F.year(dob)).cast("int")


def age_group(age: Column, edges=AGE_EDGES, labels=AGE_LABELS) -> Column:
    """The band label for ages in (lo, hi] of consecutive edges; NULL outside all bands."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (age > lo) & (age <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
