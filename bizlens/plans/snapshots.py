"""Table updates written as new snapshots.

Parquet files are never changed in place. An update writes the changed table
to a fresh folder, leaving the source untouched, and then points the catalog
table at the new folder, so readers of the table name see the new snapshot.
An existing table is moved with ``ALTER TABLE ... SET LOCATION``
(``point_table``), so the name never goes missing in between; DataFrames
resolved earlier keep reading the snapshot they started with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import history, sales, workforce
from bizlens.session import new_run_path
from bizlens.sources.catalog import point_table
from bizlens.sources.tables import read_table

STAFF_TABLE = "staff"


def publish_snapshot(spark: SparkSession, df: DataFrame, table: str, root_parts) -> str:
    """Write ``df`` to a new folder and make it the current version of ``table``."""
    path = new_run_path(spark, *root_parts)
    df.write.mode("errorifexists").parquet(path)
    point_table(spark, table, path)
    return path


def hr_rewrite_phone_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace 123 with 888 in staff phone numbers as a new current staff snapshot."""
    updated = workforce.rewrite_phone_numbers(read_table(spark, base_dir, "staff"))
    publish_snapshot(spark, updated, STAFF_TABLE, ("snapshots", STAFF_TABLE))
    return spark.table(STAFF_TABLE)


REWRITE_PHONE_NUMBERS_SQL = """
SELECT employee_id, first_name, last_name, email, replace(phone_number, '123', '888') AS phone_number,
       hire_date, job_id, salary, commission_pct, manager_id, department_id
FROM staff
"""


STAFF_HISTORY = "staff_history"
HISTORY_COLUMNS = "employee_id bigint, start_date date, end_date date, job_id string, department_id bigint, salary decimal(8,2)"


def update_staff_history(spark: SparkSession, snapshot: DataFrame, on: dt.date, table: str = STAFF_HISTORY) -> DataFrame:
    """Take a staff snapshot dated ``on`` into the history table, creating it if new; returns the table.

    The new version is written beside the old one before the table's name moves to it.
    """
    known = spark.table(table) if spark.catalog.tableExists(table) else spark.createDataFrame([], HISTORY_COLUMNS)
    updated = history.take_in(known, snapshot, on, "employee_id", ["job_id", "department_id", "salary"])
    publish_snapshot(spark, updated, table, ("snapshots", table))
    return spark.table(table)


COUNTRY_REPORT = "sales_country_report"


def refresh_country_report(spark: SparkSession, orders: DataFrame, changed: DataFrame, table: str = COUNTRY_REPORT) -> DataFrame:
    """Bring the stored country report up to date with new, changed and cancelled orders; returns the table.

    ``orders`` are the orders as they stand now. ``changed`` names in ``ship_country``
    every country that an order joined, left or changed in. Only their orders are
    read; all other rows of the report are taken over. Taking in the same changes
    again changes nothing. The first report covers all orders.
    """
    if spark.catalog.tableExists(table):
        affected = changed.select(F.col("ship_country").alias("affected")).distinct()
        is_affected = F.col("ship_country").eqNullSafe(F.col("affected"))
        renewed = sales.country_report(orders.join(affected, is_affected, "left_semi"), exact_freight=True)
        report = spark.table(table).join(affected, is_affected, "left_anti").unionByName(renewed)
    else:
        report = sales.country_report(orders, exact_freight=True)
    publish_snapshot(spark, report, table, ("snapshots", table))
    return spark.table(table)
