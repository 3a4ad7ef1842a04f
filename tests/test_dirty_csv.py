"""CSV exports with missing and unreadable fields; all lines are made up."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.sources.card_csv import _typed, files_with_line_breaks, ingest_dirty_card_csv, read_card_csv, scan_csv

GOOD = {"": "1", "trans_date_trans_time": "2024-03-01 10:20:30", "cc_num": "42", "merchant": "shop", "category": "travel", "amt": "1.5",
        "first": "A", "last": "B", "gender": "F", "street": '"1, ""Long"" Rd"', "city": "C", "state": "NY", "zip": "10001", "lat": "1.0",
        "long": "2.0", "city_pop": "7", "job": "NA", "dob": "1990-01-02", "trans_num": "t", "unix_time": "5", "merch_lat": '"NA"',
        "merch_long": "", "is_fraud": "0"}


def _write(folder, name, lines, order=list(GOOD)):
    folder.mkdir(exist_ok=True)
    rows = [",".join(order)] + [line if isinstance(line, str) else ",".join((GOOD | line)[column] for column in order) for line in lines]
    (folder / name).write_text("\n".join(rows) + "\n")


def test_exports_without_faults_leave_an_empty_table(spark, tmp_path):
    _write(tmp_path / "in", "a.csv", [{}, {}])
    loaded, faulty = ingest_dirty_card_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"), multi_line=False)
    assert (loaded.count(), faulty.count()) == (2, 0)


def test_only_files_with_line_breaks_in_fields_are_read_whole(spark, tmp_path):
    _write(tmp_path / "in", "a.csv", [{"": str(number), "job": "cook", "merch_lat": "3.0", "merch_long": "4.0"} for number in range(2000)])
    _write(tmp_path / "in", "b.csv", [{"": "2000", "job": '"two\nlines"', "merch_lat": "3.0"}])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = read_card_csv(spark, str(tmp_path / "in"))
        parts = rows.select("row_id", "job", F.spark_partition_id().alias("part")).collect()
        alone = scan_csv(spark, str(tmp_path / "in" / "a.csv"))
        assert alone.count() == 2000 and alone.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(row.row_id for row in parts) == list(range(2001))
    assert len({row.part for row in parts}) > 4
    assert [row.job for row in parts if row.row_id == 2000] == ["two\nlines"]


def test_line_breaks_are_found_by_quotes_and_carriage_returns(spark, tmp_path):
    texts = {"plain": b'1,"a ""b"""\n', "windows": b'1,"a"\r\n2,b\r\n', "latin": b'1,"caf\xe9"\n', "empty": b"", "blank": b"\n\r\n",
             "quoted": b'1,"a\nb"\n', "returns": b"1,a\r2,b\r", "return_at_end": b'1,a\r\r\n', "stray": b'1,5" pipe\n'}
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_bytes(text)
    found = {file.rpartition("/")[2].removesuffix(".csv") for file in files_with_line_breaks(spark, str(tmp_path))}
    assert found == {"quoted", "returns", "return_at_end", "stray"}


def test_only_fractions_are_searched_for_a_type_suffix(spark):
    texts = ["7", " 7", "7d", "7F", "7L", "7.5", "7.5d", "1e2", "1e2f", "", None, "9223372036854775808"]
    numbers = spark.createDataFrame([(text,) for text in texts], "number string").coalesce(1)
    whole, fraction = numbers.select(_typed("number", T.LongType())), numbers.select(_typed("number", T.DoubleType()))
    assert [row[0] for row in whole.collect()] == [7, 7] + [None] * 10
    assert [row[0] for row in fraction.collect()] == [7.0, 7.0, None, None, None, 7.5, None, 100.0, None, None, None, 9223372036854775808.0]
    assert "RLIKE" not in whole._jdf.queryExecution().optimizedPlan().toString().upper()
