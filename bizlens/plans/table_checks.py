"""Data-quality check jobs over the shop and workforce tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bizlens.operators import checks
from bizlens.sources.schemas import PRIMARY_KEYS, SCHEMAS, SHOP_REFERENCES, TEXT_LIMITS
from bizlens.sources.tables import read_table


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts for every column of the order and staff tables."""
    return _union([checks.null_counts(read_table(spark, base_dir, t), t)
                   for t in ("shop_orders", "staff")])


NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS violations FROM {t}"
    for t in ("shop_orders", "staff") for f in SCHEMAS[t].fields)


def check_value_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values longer than the declared text length, per listed column."""
    by_table: dict[str, dict[str, int]] = {}
    for table, column, limit in TEXT_LIMITS:
        by_table.setdefault(table, {})[column] = limit
    return _union([checks.value_domain(read_table(spark, base_dir, t), t, cols)
                   for t, cols in by_table.items()])


VALUE_DOMAIN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
    f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {t}"
    for t, c, n in TEXT_LIMITS)


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-line keys that repeat or have a NULL part."""
    return checks.primary_key_violations(read_table(spark, base_dir, "order_lines"),
                                         PRIMARY_KEYS["order_lines"])


PRIMARY_KEY_SQL = """
SELECT order_id, product_id, count(*) AS row_count FROM order_lines
GROUP BY order_id, product_id
HAVING count(*) > 1 OR order_id IS NULL OR product_id IS NULL
"""


def check_foreign_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reference values in the shop tables that match no parent row."""
    tables = {}

    def t(name):
        if name not in tables:
            tables[name] = read_table(spark, base_dir, name)
        return tables[name]

    return _union([
        checks.orphan_keys(t(child), ccol, t(parent), pcol, f"{child}.{ccol}")
        for child, ccol, parent, pcol in SHOP_REFERENCES])


FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS relation, CAST(x.{cc} AS VARCHAR) AS key_value, count(*) AS orphan_rows "
    f"FROM {c} x WHERE x.{cc} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc}) GROUP BY x.{cc}"
    for c, cc, p, pc in SHOP_REFERENCES)
