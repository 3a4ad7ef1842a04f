"""Every report that SQL can state is compared with that SQL run on DuckDB."""

import os

import pytest

from bizlens.plans import (card_profiles as C,
                           table_checks as T
                           )
from tests.compare import assert_same, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS
            if os.path.isdir(os.path.join(data_root, f))}


ORDERED = ("sales_orders_by_country", "sales_orders_by_year", "sales_order_totals", "sales_products_per_category",
           "fraud_counts_by_category")


def test_split_publishes_the_genuine_rows(spark, data_root, connections):
    C.fraud_split_by_label(spark, os.path.join(data_root, "odd"))
    assert_same(spark.table(C.GENUINE_TABLE), connections["odd"], "SELECT * FROM card_txns WHERE is_fraud = 0")


def test_feature_matrix_matches_sql(spark, data_root, connections):
    base = os.path.join(data_root, "sf0.01")
    got = sorted((r.row_id, r.split, r.label, tuple(r.features))
                 for r in C.feature_matrix(spark, base).collect())
    want = sorted((r[0], r[1], r[2], tuple(r[3]))
                  for r in connections["sf0.01"].execute(C.FEATURE_MATRIX_SQL).fetchall())
    assert got == want


def test_cardinality_estimate_within_error(spark, data_root, connections):
    base = os.path.join(data_root, "sf0.01")
    est = {r.column_name: r.distinct_estimate for r in C.profile_cardinality_approx(spark, base).collect()}
    con = connections["sf0.01"]
    for col in ("job", "merchant", "cc_num"):
        exact = con.execute(f"SELECT count(DISTINCT {col}) FROM card_txns").fetchall()[0][0]
        assert abs(est[col] - exact) <= 0.1 * exact
