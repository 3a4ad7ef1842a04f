"""Whole-table data-quality checks: required values, text limits, keys, references.

A database enforces these one row at a time while loading. Here each check is
one distributed pass: counters for many columns are computed in a single
aggregation and reshaped to one row per column; key and reference checks
aggregate by key before any join, so a hot key is reduced inside each task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.reshape import rows_from_structs


def _missing(df: DataFrame, name: str, nan_is_missing: bool) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType
    if nan_is_missing and isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, table_name: str | None = None, nan_is_missing: bool = False) -> DataFrame:
    """One row per column with the number of NULL values (NaN too, if asked)."""
    counters = df.agg(*[F.count_if(_missing(df, c, nan_is_missing)).alias(f"_{i}")
                        for i, c in enumerate(df.columns)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("violations"))
               for i, c in enumerate(df.columns)]
    out = rows_from_structs(counters, structs)
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "column_name", "violations")
    return out


def value_domain(df: DataFrame, table_name: str, limits: dict[str, int]) -> DataFrame:
    """Per listed column: values (non-NULL) longer than the declared length."""
    items = list(limits.items())
    counters = df.agg(*[F.count_if(F.length(F.col(c)) > n).alias(f"_{i}")
                        for i, (c, n) in enumerate(items)])
    structs = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                        F.lit(n).cast("int").alias("max_length"), F.col(f"_{i}").alias("violations"))
               for i, (c, n) in enumerate(items)]
    return rows_from_structs(counters, structs)


def primary_key_violations(df: DataFrame, keys) -> DataFrame:
    """Key values that are repeated or have a NULL part, with their row counts."""
    keys = list(keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .where((F.col("row_count") > 1) | any_null))


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                relation: str, none_values=()) -> DataFrame:
    """Child values with no parent row, with the number of child rows using each.

    NULL (and any value in ``none_values``) is never an orphan. Child rows are
    counted per value first; only distinct values meet the parent keys.
    """
    values = child.where(F.col(child_col).isNotNull())
    if none_values:
        values = values.where(~F.col(child_col).isin(list(none_values)))
    per_value = values.groupBy(F.col(child_col).alias("_k")).agg(F.count(F.lit(1)).alias("orphan_rows"))
    parents = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return (per_value.join(parents, "_k", "left_anti")
            .select(F.lit(relation).alias("relation"),
                    F.col("_k").cast("string").alias("key_value"), "orphan_rows"))
