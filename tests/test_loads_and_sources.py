"""Load jobs on planted faults, CSV ingest round trip, snapshots and plan shape."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bizlens.operators import checks
from bizlens.plans.snapshots import publish_snapshot
from bizlens.sources.card_csv import read_card_csv


def test_key_and_reference_checks(spark):
    lines = spark.createDataFrame([(1, 1), (1, 1), (1, None), (2, 2)], "order_id long, product_id long")
    got = {tuple(r) for r in checks.primary_key_violations(lines, ["order_id", "product_id"]).collect()}
    assert got == {(1, None, 1), (1, 1, 2)}
    parent = spark.createDataFrame([(1,), (2,)], "order_id long")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,), (0,)], "order_id long")
    got = [tuple(r) for r in checks.orphan_keys(child, "order_id", parent, "order_id", "c.order_id", (0,)).collect()]
    assert got == [("c.order_id", "3", 2)]


def test_value_domain_counts_characters(spark):
    df = spark.createDataFrame([("é" * 15,), ("x" * 16,), (None,)], "city string")
    assert checks.value_domain(df, "t", {"city": 15}).first().violations == 1


def test_snapshot_leaves_source_and_moves_table(spark):
    src = spark.createDataFrame([(1, "555.123")], "employee_id long, phone_number string")
    path = publish_snapshot(spark, src.withColumn("phone_number", F.lit("x")), "snap_test", ("snaps", "t"))
    assert spark.table("snap_test").first().phone_number == "x"
    before = spark.table("snap_test")
    path2 = publish_snapshot(spark, src, "snap_test", ("snaps", "t"))
    assert path2 != path and spark.table("snap_test").first().phone_number == "555.123"
    assert spark.read.parquet(path).first().phone_number == "x"
    assert before.first().phone_number == "x"
    path3 = publish_snapshot(spark, src.withColumn("extra", F.lit(1)), "snap_test", ("snaps", "t"))
    assert path3 not in (path, path2) and spark.table("snap_test").columns == ["employee_id", "phone_number", "extra"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_as_take_ordered_without_python(spark, sf_dir):
    from bizlens.plans import sales_reports
    plan = _plan(sales_reports.sales_top_customers(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    from bizlens.plans import sales_reports
    plan = _plan(sales_reports.sales_discontinued(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(discontinued), EqualTo(discontinued,1)]" in plan
    assert "ReadSchema: struct<product_id:bigint,product_name:string,discontinued:int>" in plan


def test_csv_files_keep_their_own_column_order_and_quoting(spark, tmp_path):
    from pyspark.sql import types as T

    schema = T.StructType().add("row_id", "long").add("merchant", "string").add("category", "string")
    (tmp_path / "a.csv").write_text(',merchant,category\n1,"A ""B"", C","two\nlines"\n')
    (tmp_path / "b.csv").write_text(',category,merchant\n2,food,back\\slash\n')
    got = sorted(tuple(r) for r in read_card_csv(spark, str(tmp_path), schema).collect())
    assert got == [(1, 'A "B", C', "two\nlines"), (2, "back\\slash", "food")]
