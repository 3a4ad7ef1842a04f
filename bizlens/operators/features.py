"""Feature engineering for the fraud models.

Transactions are split by time: rows before the cut-off train the models, the
rest test them. One-hot levels are learned on training rows only and reused
for test rows, so both sides get the same feature positions; a value unseen in
training, a NULL, or the dropped first level encode as all zeros.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.functions.ages import AGE_LABELS, age_group, age_in_years, transaction_year
from bizlens.functions.regions import region_of

# Columns removed before modelling: identifiers, weak numerics and wide text.
DROPPED_COLUMNS = ("row_id", "cc_num", "merchant", "first", "last", "street", "city", "zip",
                   "lat", "long", "city_pop", "job", "trans_num", "unix_time", "merch_lat",
                   "merch_long")

ENCODED_COLUMNS = ("category", "gender", "region", "age_group")
TEST_FROM = dt.datetime(2026, 1, 1)
TIME_COL = "trans_date_trans_time"


def drop_columns(df: DataFrame, cols=DROPPED_COLUMNS) -> DataFrame:
    """The table without identifiers, weak numeric columns and wide text columns."""
    return df.drop(*cols)


def with_age(df: DataFrame) -> DataFrame:
    """Adds the transaction year and the age in whole years (birthdays ignored)."""
    return (df.withColumn("trans_year", transaction_year(F.col(TIME_COL)))
            .withColumn("age", age_in_years(F.col(TIME_COL), F.col("dob"))))


def with_age_group(df: DataFrame) -> DataFrame:
    """Adds the right-closed age band (and the age if missing)."""
    if "age" not in df.columns:
        df = df.withColumn("age", age_in_years(F.col(TIME_COL), F.col("dob")))
    return df.withColumn("age_group", age_group(F.col("age")))


def with_region(df: DataFrame, mapping=None) -> DataFrame:
    """Adds the US region of the state code; NULL when unmapped."""
    return df.withColumn("region", region_of(F.col("state"), mapping))


def derive(df: DataFrame) -> DataFrame:
    """Adds age, age_group and region."""
    return with_region(with_age_group(df))


def _cutoff(df: DataFrame) -> Column:
    return F.lit(TEST_FROM.strftime("%Y-%m-%d %H:%M:%S")).cast(df.schema[TIME_COL].dataType)


def is_train(df: DataFrame) -> Column:
    """True for rows before the train/test cut-off."""
    return F.col(TIME_COL) < _cutoff(df)


def is_test(df: DataFrame) -> Column:
    """True for rows at or after the train/test cut-off."""
    return F.col(TIME_COL) >= _cutoff(df)


def train_rows(df: DataFrame) -> DataFrame:
    """Rows before the cut-off, repeats kept."""
    return df.where(is_train(df))


def test_rows(df: DataFrame) -> DataFrame:
    """Rows at or after the cut-off, repeats kept."""
    return df.where(is_test(df))


@dataclass(frozen=True)
class Levels:
    """Kept one-hot levels per encoded column, in feature order."""

    columns: tuple[tuple[str, tuple[str, ...]], ...]

    def features(self) -> list[tuple[str, str, str, int]]:
        """(column, level, feature name, position); amt holds position 0."""
        out, pos = [], 1
        for col, levels in self.columns:
            for level in levels:
                out.append((col, level, f"{col}_{level}", pos))
                pos += 1
        return out

    def names(self) -> list[str]:
        return ["amt"] + [f[2] for f in self.features()]


def fit_levels(train: DataFrame, cols=ENCODED_COLUMNS) -> Levels:
    """Distinct non-NULL values of each column on training rows, first one dropped.

    Text levels sort by code point, age bands by band order. The distinct
    (column, value) pairs are computed in one pass over the rows. They come to
    the driver because each is a feature of its own, as the columns of a table
    do: encode columns that stand for categories, not names or ids.
    """
    derived = derive(train) if not set(cols) <= set(train.columns) else train
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
    found: dict[str, list[str]] = {c: [] for c in cols}
    for row in derived.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct().collect():
        found[row["c"]].append(row["v"])
    ordered = []
    for c in cols:
        values = found[c]
        if c == "age_group":
            values = [b for b in AGE_LABELS if b in values]
        else:
            values = sorted(values)
        ordered.append((c, tuple(values[1:])))
    return Levels(tuple(ordered))


def level_table(spark, levels: Levels) -> DataFrame:
    """One row per kept level: column, level, feature name and feature position."""
    schema = "column_name string, level string, feature_name string, position int"
    return spark.createDataFrame(levels.features(), schema)


def levels_from_table(level_rows, cols=ENCODED_COLUMNS) -> Levels:
    """The ``Levels`` written by ``level_table`` (rows with column, level and position)."""
    kept: dict[str, list[tuple[int, str]]] = {c: [] for c in cols}
    for row in level_rows:
        kept[row["column_name"]].append((row["position"], row["level"]))
    return Levels(tuple((c, tuple(level for _, level in sorted(kept[c]))) for c in cols))


def indicator_columns(levels: Levels) -> list[Column]:
    """One 0/1 column per kept level; NULL, unseen and dropped levels give 0."""
    return [F.when(F.col(col) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0)).alias(name)
            for col, level, name, _ in levels.features()]


def feature_array(levels: Levels) -> Column:
    """amt followed by the 0/1 indicators, as array<double>."""
    return F.array(F.col("amt").cast("double"), *indicator_columns(levels))


def _split(d: DataFrame) -> Column:
    return F.when(is_train(d), F.lit("train")).when(is_test(d), F.lit("test")).alias("split")


def compact(df: DataFrame) -> DataFrame:
    """row_id, split, label, amt and the four encoded text columns of every row.

    This is what the model jobs write: a handful of narrow columns per row
    instead of the dense indicator array, which is rebuilt as a (mostly sparse)
    vector when the models read the table.
    """
    d = derive(df)
    return d.select("row_id", _split(d), F.col("is_fraud").alias("label"),
                    F.col("amt").cast("double").alias("amt"), *ENCODED_COLUMNS)


def matrix(df: DataFrame, levels: Levels) -> DataFrame:
    """row_id, split, label and features for every row."""
    d = derive(df)
    return d.select("row_id", _split(d), F.col("is_fraud").alias("label"),
                    feature_array(levels).alias("features"))
