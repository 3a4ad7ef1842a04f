"""Typed tables in the catalog: create, append with defaults, drop; generic CSV scan."""

import datetime as dt
import decimal
import os
import tempfile
import uuid
from bizlens.sources.card_csv import scan_csv


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_scan_csv_declared_and_inferred(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write("id,amount,note\n1,2.5,a\n2,,\n3,4.0,c\n")
    declared = scan_csv(spark, folder, "id bigint, amount double, note string")
    assert [tuple(r) for r in declared.orderBy("id").collect()] == [(1, 2.5, "a"), (2, None, None), (3, 4.0, "c")]
    inferred = scan_csv(spark, folder)
    assert dict(inferred.dtypes) == {"id": "int", "amount": "double", "note": "string"}
    assert inferred.count() == 3
