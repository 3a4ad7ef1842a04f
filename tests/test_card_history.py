"""Features of a card's earlier transactions on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from bizlens.operators.card_history import card_history

COLUMNS = "row_id long, cc_num long, merchant string, amt double, trans_date_trans_time timestamp_ntz, is_fraud int"
START = dt.datetime(2024, 3, 1)


def _expected(rows):
    out = {}
    for i, card, shop, _, at, _ in set(rows):
        earlier = [r for r in set(rows) if r[1] == card and r[4] < at]
        near = [r[3] for r in earlier if r[4] >= at - dt.timedelta(hours=24)]
        last = max((r[4] for r in earlier), default=None)
        out[i] = (len(near), round(sum(near), 6), last and (at - last) // dt.timedelta(seconds=1), all(r[2] != shop for r in earlier))
    return out


def _found(df):
    return {r.row_id: (r.prior_24h_count, round(r.prior_24h_amount, 6), r.seconds_since_previous, r.new_merchant) for r in card_history(df).collect()}


def test_history_equals_brute_force_on_a_busy_card(spark):
    draw = random.Random(1)
    rows = []
    for i in range(700):
        card = 1 if i % 3 == 0 else draw.randint(2, 60)
        at = START + dt.timedelta(hours=draw.choice([0, 12, 24, 36, draw.randint(0, 900)]), microseconds=draw.choice([0, 0, 1, 999_999]))
        rows.append((i, card, f"shop{draw.randint(0, 9)}", draw.randint(1, 99999) / 100, at, i % 2))
    rows += rows[:40] + [rows[0]] * 50
    df = spark.createDataFrame(rows, COLUMNS)
    assert _found(df) == _expected(rows)
    # Labels, order and later rows make no difference.
    later = df.withColumn("row_id", F.col("row_id") + 10_000).withColumn("trans_date_trans_time", F.expr("trans_date_trans_time + INTERVAL 100 DAYS"))
    more = _found(df.withColumn("is_fraud", F.lit(0)).orderBy(F.desc("row_id")).union(later))
    assert {i: row for i, row in more.items() if i < 10_000} == _expected(rows)


def test_a_busy_card_is_spread_over_its_days(spark):
    rows = spark.range(3000).selectExpr("id AS row_id", "7L AS cc_num", "'shop' AS merchant", "1D AS amt",
                                        "timestamp_ntz'2024-03-01 00:00:00' + make_dt_interval(0, CAST(id AS INT)) AS trans_date_trans_time")
    plan = card_history(rows)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(cc_num" in plan and ", day" in plan.split("Window")[1]
    assert {r.prior_24h_count for r in card_history(rows).where("row_id > 24").collect()} == {24}


def test_rows_with_missing_values(spark):
    rows = [(1, None, "a", 1.0, START, 0), (2, None, "a", 2.0, START + dt.timedelta(days=8), 0), (3, 5, None, 4.0, START, 0),
            (4, 5, None, None, START + dt.timedelta(hours=1), 0), (5, 5, "a", 8.0, START + dt.timedelta(hours=24), 0),
            (6, 5, "a", 16.0, None, 0), (None, 5, "b", 32.0, START + dt.timedelta(days=20), 0)]
    df = spark.createDataFrame(rows + rows, COLUMNS)
    assert _found(df) == {
        1: (0, 0.0, None, False), 2: (0, 0.0, 8 * 86400, False), 3: (0, 0.0, None, False), 4: (1, 4.0, 3600, False),
        5: (1, 4.0, 23 * 3600, True), 6: (2, 32.0, None, False), None: (0, 0.0, 19 * 86400, True)}
    assert _found(df.limit(0)) == {}


def test_transactions_are_shuffled_once_after_copies_are_removed(spark):
    plan = card_history(spark.createDataFrame([(1, 7, "shop", 1.0, START, 0)], COLUMNS))._jdf.queryExecution().executedPlan().toString()
    # Copies, first purchases, weeks and the weeks before them; then all of it by card and week.
    assert plan.count("Exchange hashpartitioning") == 5 and "Join" not in plan
    assert plan.count("REPARTITION_BY_NUM") == 1  # its parts are not merged into larger ones
