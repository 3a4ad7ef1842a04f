"""The stored country report takes in changed orders; the orders are made up for the test."""

import datetime as dt
import uuid

from bizlens.plans.snapshots import refresh_country_report

COLUMNS = "order_id long, ship_country string, order_date date, required_date date, shipped_date date, freight double"


def test_only_affected_countries_are_computed_anew(spark):
    day = lambda n: dt.date(2025, 1, 1) + dt.timedelta(n)
    order = lambda i, country, at, freight: (i, country, day(at), day(at + 10), day(at + 4), freight)
    frame = lambda rows: spark.createDataFrame(rows, COLUMNS)
    table = f"report_{uuid.uuid4().hex}"
    countries = lambda names: spark.createDataFrame([(name,) for name in names], "ship_country string")
    rows = lambda: {r.ship_country: tuple(r)[1:] for r in spark.table(table).collect()}

    kept, gone, lone = order(1, "Chile", 5, 2.5), order(2, "Chile", 1, 9.0), order(3, None, 2, 1.0)
    refresh_country_report(spark, frame([kept, gone, lone, order(4, "Peru", 3, 7.0)]), countries([]), table)
    assert rows()["Chile"] == (2, day(1), 6, 0, 4.0)
    # The first order of Chile is cancelled and the one without a country moves. Peru is not named, so its new order waits.
    now = frame([kept, order(3, "Cuba", 2, 3.5), order(4, "Peru", 3, 7.0), order(5, "Peru", 0, 7.0)])
    want = {"Chile": (1, day(5), 2, 0, 4.0), "Cuba": (1, day(2), 4, 0, 4.0), "Peru": (1, day(3), 7, 0, 4.0)}
    for _ in range(2):
        refresh_country_report(spark, now, countries(["Chile", None, "Cuba"]), table)
        assert rows() == want
