"""Quantiles from stored daily summaries against the rows themselves."""

import bisect
import datetime as dt
import os

import pytest

from bizlens.operators import daily_quantiles
from bizlens.plans import card_profiles


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_ranks_are_within_a_hundredth(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = spark.read.parquet(os.path.join(base, "card_txns.parquet")).selectExpr("to_date(trans_date_trans_time) AS day", "amt").collect()
    of_day = {}
    for row in rows:
        of_day.setdefault(row.day, []).append(row.amt)
    got = card_profiles.profile_quantiles(spark, base).orderBy("day", "probability").collect()
    assert [(r.day, r.probability) for r in got] == [(day, p) for day in sorted(of_day) for p in (0.5, 0.9, 0.99)]
    for day in sorted(of_day):
        window = sorted(a for back in range(30) for a in of_day.get(day - dt.timedelta(back), ()))
        answers, got = got[:3], got[3:]
        assert [r.amount for r in answers] == sorted(r.amount for r in answers)
        for r in answers:
            assert r.transactions == len(window)
            assert bisect.bisect_left(window, r.amount) <= (r.probability + 0.01) * len(window)
            assert bisect.bisect_right(window, r.amount) >= (r.probability - 0.01) * len(window)


def test_later_rows_join_the_summaries_of_their_days(spark):
    rows = spark.createDataFrame([(dt.datetime(2024, 1, d), float(v)) for d, v in ((1, 1), (1, 2), (2, 9), (2, "nan"))], "t timestamp_ntz, v double")
    days = daily_quantiles.summarise_days(rows, "t", "v")
    both = daily_quantiles.add_rows(days, daily_quantiles.summarise_days(rows.where("v = 2"), "t", "v"))
    got = daily_quantiles.rolling_quantiles(both, 1, [0.5]).orderBy("day").collect()
    assert [(r.transactions, r.amount) for r in got] == [(3, 2.0), (1, 9.0)]
