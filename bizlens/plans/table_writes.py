"""Typed catalog tables filled from raw tables.

``table_append`` creates an empty typed table in a new folder, appends a raw
table's rows to it (cast to the declared types, declared defaults for absent
columns) and returns the table as read back from the catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bizlens.session import new_run_path
from bizlens.sources import catalog
from bizlens.sources.schemas import SCHEMAS, defaults_of
from bizlens.sources.tables import read_table


def append_into_new_table(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Create a fresh typed catalog table with ``table``'s schema, append ``rows``, read it back."""
    name = f"{table}_{uuid.uuid4().hex[:12]}"
    catalog.create_table(spark, name, SCHEMAS[table], new_run_path(spark, "tables", table))
    return catalog.append_rows(spark, name, rows, SCHEMAS[table], defaults_of(table))


def table_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw staff rows appended to a new typed staff table, read back."""
    return append_into_new_table(spark, read_table(spark, base_dir, "staff"), "staff")


TABLE_APPEND_SQL = "SELECT * FROM staff"
