"""Profiling of the card-transaction table: preview, columns, missing values,
correlation, cardinality and fraud counts by segment.

Every profile is one or two passes over the table. Counters for all columns
are computed inside one aggregation; segment counts stack the segment columns
into (dimension, value) pairs and aggregate them together, so low-cardinality
segments collapse in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.ages import AGE_LABELS, age_group, age_in_years
from bizlens.functions.regions import region_of
from bizlens.functions.reshape import rows_from_structs

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)


def preview(df: DataFrame, order_by: str = "row_id", k: int = 10) -> DataFrame:
    """First k rows in file order (``order_by`` gives that order)."""
    return df.orderBy(order_by).limit(k)


def columns(df: DataFrame) -> list[tuple[int, str, bool]]:
    """(1-based position, name, is numeric) of every column."""
    return [(i + 1, f.name, isinstance(f.dataType, NUMERIC)) for i, f in enumerate(df.schema.fields)]


def column_table(df: DataFrame) -> DataFrame:
    """1-based position, name and numeric flag of every column."""
    schema = "position int, column_name string, is_numeric boolean"
    return df.sparkSession.createDataFrame(columns(df), schema)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in column order."""
    return [name for _, name, numeric in columns(df) if numeric]


def _present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL for floating columns."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, FLOATING):
        return F.when(~F.isnan(c), c)
    return c


def missing_counts(df: DataFrame) -> DataFrame:
    """NULL (or NaN in a floating column) count per column."""
    counters = df.agg(*[F.count_if(_present(df, c).isNull()).alias(f"_{i}")
                        for i, c in enumerate(df.columns)])
    return rows_from_structs(counters, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_count"))
        for i, c in enumerate(df.columns)])


def _shifted(df: DataFrame, cols: list[str]) -> dict[str, Column]:
    """Each column minus a value of its own magnitude, as double.

    Correlation does not change under a shift, but co-moments of values with a
    large common offset (card numbers near 4e15) lose most of their digits in
    floating point. The shift is the column's minimum over the whole table, so
    it doesn't depend on the order of rows; the minima come to the driver as one
    row. Integral columns are shifted exactly before the cast.
    """
    lows = df.agg(*[F.min(_present(df, c)).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        low = lows[f"_{i}"]
        v = _present(df, c)
        if low is None:
            out[c] = v.cast("double")
        elif isinstance(df.schema[c].dataType, FLOATING):
            out[c] = v.cast("double") - F.lit(float(low))
        else:
            out[c] = (v.cast("decimal(38,0)") - F.lit(low).cast("decimal(38,0)")).cast("double")
    return out


def correlation(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns.

    Each pair uses the rows where both values are present. A constant column,
    or fewer than two rows, gives NULL. Every row is expanded into its
    (i, j) value pairs by two small generators and the co-moments of all
    pairs are aggregated together; partial aggregation keeps one buffer per
    pair in each task, so the shuffle carries only those buffers.
    """
    cols = cols or numeric_columns(df)
    vals = _shifted(df, cols)
    values = df.select(F.array(*[vals[c] for c in cols]).alias("a"))
    pairs = (values.select(F.posexplode("a").alias("i", "x"), "a")
             .select("i", "x", F.posexplode("a").alias("j", "y"))
             .where(F.col("j") >= F.col("i")))
    moments = pairs.groupBy("i", "j").agg(
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"))
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    value = F.when(F.col("i") == F.col("j"), F.when(sxx > 0, F.lit(1.0))).otherwise(
        F.when((sxx > 0) & (syy > 0),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / F.sqrt(sxx * syy)))))
    both_orders = F.when(F.col("i") == F.col("j"), F.array(F.struct(F.col("i").alias("p"), F.col("j").alias("q")))) \
        .otherwise(F.array(F.struct(F.col("i").alias("p"), F.col("j").alias("q")),
                           F.struct(F.col("j").alias("p"), F.col("i").alias("q"))))
    names = F.array(*[F.lit(c) for c in cols])
    return (moments.select(F.explode(both_orders).alias("o"), value.cast("double").alias("correlation"))
            .select(F.element_at(names, F.col("o.p") + 1).alias("column_x"),
                    F.element_at(names, F.col("o.q") + 1).alias("column_y"), "correlation"))


def cardinality(df: DataFrame, cols=("job", "merchant")) -> DataFrame:
    """Exact number of distinct non-NULL values per listed column."""
    counts = _stacked_counts(df, list(cols))
    names = F.array(*[F.lit(c) for c in cols])
    return counts.select(F.element_at(names, F.col("position")).alias("column_name"), "distinct_count")


def cardinality_estimate(df: DataFrame, cols=("job", "merchant", "cc_num"),
                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values (relative error ``rsd``).

    The sketch is merged, never sorted, so the estimate does not depend on row
    order or on repeated rows.
    """
    est = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_{i}") for i, c in enumerate(cols)])
    return rows_from_structs(est, [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").cast("long").alias("distinct_estimate"))
        for i, c in enumerate(cols)])


def _distinct_key(df: DataFrame, name: str) -> Column:
    """The value as text that is equal exactly when the values are equal.

    NaN counts as missing (NULL) and -0.0 as 0.0, as in Spark's own grouping.
    """
    v = _present(df, name)
    if isinstance(df.schema[name].dataType, FLOATING):
        v = F.when(v == 0, F.lit(0.0).cast(df.schema[name].dataType)).otherwise(v)
    return v.cast("string")


def _stacked_counts(df: DataFrame, names: list[str]) -> DataFrame:
    """position (1-based in ``names``), null_count and distinct_count of each column.

    Every row is stacked into narrow (position, value) pairs, counted per
    distinct pair (combined inside each task before the shuffle), then per
    position: one pass over the table and one shuffle of the distinct values,
    without widening every row once per column as several distinct
    aggregates in one ``agg`` would.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(pos).alias("position"), _distinct_key(df, name).alias("v"))
        for pos, name in enumerate(names, start=1)])))
    per_value = pairs.groupBy("position", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("position").agg(
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("v").alias("distinct_count"))


def summary(df: DataFrame) -> DataFrame:
    """Position, numeric flag, missing count and exact distinct count of every column."""
    cols = columns(df)
    per_column = _stacked_counts(df, [name for _, name, _ in cols])
    names = F.array(*[F.lit(name) for _, name, _ in cols])
    numeric = F.array(*[F.lit(flag) for _, _, flag in cols])
    return per_column.select(
        F.col("position").cast("int").alias("position"),
        F.element_at(names, F.col("position")).alias("column_name"),
        F.element_at(numeric, F.col("position")).alias("is_numeric"),
        "null_count", "distinct_count")


def split_by_label(df: DataFrame, label: str = "is_fraud") -> tuple[DataFrame, DataFrame]:
    """(rows with label 1, rows with label 0); other values belong to neither."""
    return df.where(F.col(label) == 1), df.where(F.col(label) == 0)


def with_segments(df: DataFrame) -> DataFrame:
    """Adds the derived segments: age, age_group and region."""
    age = age_in_years(F.col("trans_date_trans_time"), F.col("dob"))
    return (df.withColumn("age", age)
            .withColumn("age_group", age_group(F.col("age")))
            .withColumn("region", region_of(F.col("state"))))


def counts_by(df: DataFrame, column: str, label: str = "is_fraud") -> DataFrame:
    """Rows per (label, value); NULL in either is left out."""
    return (df.where(F.col(label).isNotNull() & F.col(column).isNotNull())
            .groupBy(label, column).agg(F.count(F.lit(1)).alias("counts")))


def counts_by_category(df: DataFrame) -> DataFrame:
    """Rows per (fraud class, category), largest first within a class."""
    return counts_by(df, "category").orderBy("is_fraud", F.desc("counts"), "category")


def counts_by_gender(df: DataFrame) -> DataFrame:
    """Rows per (fraud class, gender as stored)."""
    return counts_by(df, "gender")


def counts_by_region(df: DataFrame) -> DataFrame:
    """Rows per (fraud class, region); unmapped states are left out."""
    return counts_by(with_segments(df), "region")


def counts_by_age_group(df: DataFrame, labels=AGE_LABELS) -> DataFrame:
    """All class x band cells, empty ones as 0, from one global aggregation."""
    seg = with_segments(df)
    cells = [(cls, band) for cls in (0, 1) for band in labels]
    counters = seg.agg(*[
        F.count_if((F.col("is_fraud") == cls) & (F.col("age_group") == band)).alias(f"_{k}")
        for k, (cls, band) in enumerate(cells)])
    return rows_from_structs(counters, [
        F.struct(F.lit(cls).cast("int").alias("is_fraud"), F.lit(band).alias("age_group"),
                 F.col(f"_{k}").alias("counts"))
        for k, (cls, band) in enumerate(cells)])


def fraud_rate_by_segment(df: DataFrame, dims=("category", "gender", "age_group", "region")) -> DataFrame:
    """Volume, frauds and fraud percentage per (dimension, segment value)."""
    seg = with_segments(df)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
                      for d in dims])
    stacked = seg.select(F.inline(pairs), "is_fraud").where(F.col("segment").isNotNull())
    return (stacked.groupBy("dimension", "segment")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("is_fraud") == 1).alias("frauds"))
            .withColumn("fraud_pct", F.lit(100.0) * F.col("frauds") / F.col("transactions")))


def fraud_rate_by_hour(df: DataFrame, time_col: str = "trans_date_trans_time",
                       label: str = "is_fraud") -> DataFrame:
    """Transactions, frauds and fraud percentage for each hour of the day, 0 to 23.

    Rows are aggregated per hour (at most 24 groups, combined inside each task
    before the shuffle) and then placed on the full 24-hour grid, so quiet
    hours show zero transactions and a NULL percentage.
    """
    per_hour = (df.where(F.col(time_col).isNotNull())
                .groupBy(F.hour(time_col).alias("hour"))
                .agg(F.count(F.lit(1)).alias("transactions"),
                     F.count_if(F.col(label) == 1).alias("frauds")))
    grid = df.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return (grid.join(per_hour, "hour", "left")
            .select("hour",
                    F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                    F.coalesce("frauds", F.lit(0)).cast("long").alias("frauds"),
                    (F.lit(100.0) * F.col("frauds") / F.col("transactions")).alias("fraud_pct"))
            .orderBy("hour"))


def amount_by_label(df: DataFrame, amount: str = "amt", label: str = "is_fraud") -> DataFrame:
    """Transactions, total, mean, smallest, largest and standard deviation of the amount per class.

    All statistics are algebraic, so they are combined inside each task before
    the shuffle; NaN amounts count as missing.
    """
    amt = F.when(~F.isnan(F.col(amount)), F.col(amount))
    return (df.where(F.col(label).isNotNull())
            .groupBy(label)
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(amt).alias("total_amount"),
                 F.avg(amt).alias("mean_amount"),
                 F.min(amt).alias("min_amount"),
                 F.max(amt).alias("max_amount"),
                 F.stddev_samp(amt).alias("stddev_amount"))
            .orderBy(label))


# Upper bounds of the amount bands (the last band is open-ended).
AMOUNT_BAND_EDGES = (10, 50, 100, 250, 500, 1000)


def band_labels(edges=AMOUNT_BAND_EDGES) -> list[str]:
    """Labels of the amount bands: "0-10", "10-50", ..., "1000+"."""
    lows = (0,) + tuple(edges)
    return [f"{lo}-{hi}" for lo, hi in zip(lows, edges)] + [f"{edges[-1]}+"]


def fraud_rate_by_amount_band(df: DataFrame, edges=AMOUNT_BAND_EDGES, amount: str = "amt",
                              label: str = "is_fraud") -> DataFrame:
    """Transactions, frauds and fraud percentage per amount band, every band shown.

    Bands are [0, e1), [e1, e2), ... and [last, inf); a negative, NULL or NaN
    amount belongs to no band. Rows are counted per band (a handful of groups,
    combined inside each task) and placed on the full band list.
    """
    labels = band_labels(edges)
    amt = F.col(amount)
    band = F.when(amt.isNull() | F.isnan(amt) | (amt < 0), F.lit(None))
    for hi, name in zip(edges, labels):
        band = band.when(amt < hi, F.lit(name))
    band = band.otherwise(F.lit(labels[-1]))
    per_band = (df.select(band.alias("amount_band"), label).where(F.col("amount_band").isNotNull())
                .groupBy("amount_band")
                .agg(F.count(F.lit(1)).alias("transactions"),
                     F.count_if(F.col(label) == 1).alias("frauds")))
    grid = df.sparkSession.createDataFrame(list(enumerate(labels)), "band_order int, amount_band string")
    return (grid.join(per_band, "amount_band", "left")
            .select("amount_band",
                    F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                    F.coalesce("frauds", F.lit(0)).cast("long").alias("frauds"),
                    (F.lit(100.0) * F.col("frauds") / F.col("transactions")).alias("fraud_pct"),
                    "band_order")
            .orderBy("band_order").drop("band_order"))
