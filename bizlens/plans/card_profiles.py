"""Profiling, segment counts and feature jobs over the card-transaction table.

Each job takes ``(spark, base_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL over a table named
``card_txns``; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.ages import AGE_EDGES, AGE_LABELS
from bizlens.functions.regions import STATE_REGIONS
from bizlens.operators import features, profiling
from bizlens.operators.card_history import card_history
from bizlens.operators.daily_quantiles import rolling_quantiles, summarise_days
from bizlens.session import new_run_path
from bizlens.sources.catalog import point_table
from bizlens.sources.schemas import CARD_TXNS
from bizlens.sources.tables import CARD_TABLE, read_table


def _cards(spark, base_dir):
    return read_table(spark, base_dir, CARD_TABLE)


# SQL pieces shared by the statements below.
AGE_SQL = "CAST(year(trans_date_trans_time) - year(dob) AS INTEGER)"
AGE_GROUP_SQL = "CASE " + " ".join(
    f"WHEN {AGE_SQL} > {lo} AND {AGE_SQL} <= {hi} THEN '{label}'"
    for lo, hi, label in zip(AGE_EDGES[:-1], AGE_EDGES[1:], AGE_LABELS)) + " END"
REGION_SQL = "CASE " + " ".join(
    f"WHEN state IN ({', '.join(repr(s) for s in codes)}) THEN '{region}'"
    for region, codes in STATE_REGIONS.items()) + " END"
TRAIN_SQL = "trans_date_trans_time < TIMESTAMP '2026-01-01 00:00:00'"
TEST_SQL = "trans_date_trans_time >= TIMESTAMP '2026-01-01 00:00:00'"
_FLOATING = {f.name for f in CARD_TXNS.fields if f.dataType.typeName() in ("double", "float")}


def _present_sql(c):
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _FLOATING else c


def profile_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten transactions in file (row_id) order."""
    return profiling.preview(_cards(spark, base_dir))


PREVIEW_SQL = "SELECT * FROM card_txns ORDER BY row_id LIMIT 10"


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the table with their positions and a numeric flag."""
    return profiling.column_table(_cards(spark, base_dir))


COLUMNS_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
         OR data_type LIKE 'DECIMAL%' AS is_numeric
FROM information_schema.columns WHERE table_name = 'card_txns'
"""


def profile_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) per column."""
    return profiling.missing_counts(_cards(spark, base_dir))


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE ({_present_sql(f.name)}) IS NULL) "
    f"AS null_count FROM card_txns" for f in CARD_TXNS.fields)


def profile_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return profiling.correlation(_cards(spark, base_dir))


CORRELATION_COLUMNS = ("row_id", "cc_num", "amt", "zip", "lat", "long", "city_pop", "unix_time",
                       "merch_lat", "merch_long", "is_fraud")


def _corr_sql(x, y):
    vx = f"CAST({_present_sql(x)} - m.low_{x} AS DOUBLE)"
    vy = f"CAST({_present_sql(y)} - m.low_{y} AS DOUBLE)"
    if x == y:
        return f"CASE WHEN regr_sxx({vx}, {vx}) > 0 THEN 1.0 END"
    return (f"CASE WHEN regr_sxx({vy}, {vx}) > 0 AND regr_syy({vy}, {vx}) > 0 THEN "
            f"greatest(-1.0, least(1.0, regr_sxy({vy}, {vx}) / "
            f"sqrt(regr_sxx({vy}, {vx}) * regr_syy({vy}, {vx})))) END")


CORRELATION_SQL = (
    "WITH m AS (SELECT "
    + ", ".join(f"min({_present_sql(c)}) AS low_{c}" for c in CORRELATION_COLUMNS)
    + " FROM card_txns)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{x}' AS column_x, '{y}' AS column_y, CAST({_corr_sql(x, y)} AS DOUBLE) AS correlation "
        f"FROM card_txns, m" for x in CORRELATION_COLUMNS for y in CORRELATION_COLUMNS))


def profile_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct jobs and merchants."""
    return profiling.cardinality(_cards(spark, base_dir), ("job", "merchant"))


CARDINALITY_SQL = """
SELECT 'job' AS column_name, count(DISTINCT job) AS distinct_count FROM card_txns
UNION ALL SELECT 'merchant', count(DISTINCT merchant) FROM card_txns
"""


def profile_cardinality_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct jobs, merchants and cards (about 1% relative error)."""
    return profiling.cardinality_estimate(_cards(spark, base_dir), ("job", "merchant", "cc_num"))


def profile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, numeric flag, missing and exact distinct counts of every column."""
    return profiling.summary(_cards(spark, base_dir))


SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, "
    f"{'true' if f.dataType.typeName() in ('long', 'integer', 'double', 'float') else 'false'} AS is_numeric, "
    f"count(*) FILTER (WHERE ({_present_sql(f.name)}) IS NULL) AS null_count, "
    f"count(DISTINCT {_present_sql(f.name)}) AS distinct_count FROM card_txns"
    for i, f in enumerate(CARD_TXNS.fields))


#: Catalog name of the non-fraud rows of the last split.
GENUINE_TABLE = "genuine_card_txns"


def fraud_split_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rows; the non-fraud rows become the catalog table ``genuine_card_txns``."""
    frauds, others = profiling.split_by_label(_cards(spark, base_dir))
    path = new_run_path(spark, "fraud_split", "non_fraud")
    others.write.mode("errorifexists").parquet(path)
    point_table(spark, GENUINE_TABLE, path)
    return frauds


SPLIT_BY_LABEL_SQL = "SELECT * FROM card_txns WHERE is_fraud = 1"


def fraud_counts_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per fraud class and category, largest first within a class."""
    return profiling.counts_by_category(_cards(spark, base_dir))


COUNTS_BY_CATEGORY_SQL = """
SELECT is_fraud, category, count(*) AS counts FROM card_txns
WHERE is_fraud IS NOT NULL AND category IS NOT NULL
GROUP BY is_fraud, category ORDER BY is_fraud, counts DESC, category
"""


def fraud_counts_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per fraud class and gender."""
    return profiling.counts_by_gender(_cards(spark, base_dir))


COUNTS_BY_GENDER_SQL = """
SELECT is_fraud, gender, count(*) AS counts FROM card_txns
WHERE is_fraud IS NOT NULL AND gender IS NOT NULL GROUP BY is_fraud, gender
"""


def fraud_counts_by_age_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per fraud class and age band, all eight cells."""
    return profiling.counts_by_age_group(_cards(spark, base_dir))


COUNTS_BY_AGE_GROUP_SQL = f"""
WITH cells AS (
  SELECT c.is_fraud, b.age_group
  FROM (VALUES (0), (1)) c(is_fraud),
       (VALUES {', '.join(f"('{b}')" for b in AGE_LABELS)}) b(age_group)),
g AS (SELECT is_fraud, {AGE_GROUP_SQL} AS age_group, count(*) AS n FROM card_txns GROUP BY 1, 2)
SELECT CAST(cells.is_fraud AS INTEGER) AS is_fraud, cells.age_group, coalesce(g.n, 0) AS counts
FROM cells LEFT JOIN g ON g.is_fraud = cells.is_fraud AND g.age_group = cells.age_group
"""


def fraud_counts_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per fraud class and region; unmapped states left out."""
    return profiling.counts_by_region(_cards(spark, base_dir))


COUNTS_BY_REGION_SQL = f"""
SELECT is_fraud, {REGION_SQL} AS region, count(*) AS counts FROM card_txns
WHERE is_fraud IS NOT NULL AND ({REGION_SQL}) IS NOT NULL GROUP BY 1, 2
"""


def fraud_rate_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume and fraud percentage per segment of four dimensions."""
    return profiling.fraud_rate_by_segment(_cards(spark, base_dir))


RATE_BY_SEGMENT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dimension, {expr} AS segment, count(*) AS transactions, "
    f"count(*) FILTER (WHERE is_fraud = 1) AS frauds, "
    f"100.0::DOUBLE * count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_pct "
    f"FROM card_txns WHERE ({expr}) IS NOT NULL GROUP BY 2"
    for name, expr in (("category", "category"), ("gender", "gender"),
                       ("age_group", AGE_GROUP_SQL), ("region", REGION_SQL)))


def feature_drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions without identifiers, weak numerics and wide text columns."""
    return features.drop_columns(_cards(spark, base_dir))


DROP_COLUMNS_SQL = """
SELECT trans_date_trans_time, category, amt, gender, state, dob, is_fraud FROM card_txns
"""


def feature_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction year and cardholder age per transaction."""
    return features.with_age(_cards(spark, base_dir)).select("row_id", "trans_year", "age")


AGE_FEATURE_SQL = f"""
SELECT row_id, CAST(year(trans_date_trans_time) AS INTEGER) AS trans_year, {AGE_SQL} AS age
FROM card_txns
"""


def feature_age_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cardholder age band per transaction."""
    return features.with_age_group(_cards(spark, base_dir)).select("row_id", "age", "age_group")


AGE_GROUP_FEATURE_SQL = f"SELECT row_id, {AGE_SQL} AS age, {AGE_GROUP_SQL} AS age_group FROM card_txns"


def feature_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """US region of the cardholder's state per transaction."""
    return features.with_region(_cards(spark, base_dir)).select("row_id", "state", "region")


REGION_FEATURE_SQL = f"SELECT row_id, state, {REGION_SQL} AS region FROM card_txns"


def feature_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hot levels learned on training rows, first level of each column dropped."""
    cards = _cards(spark, base_dir)
    return features.level_table(spark, features.fit_levels(features.train_rows(cards)))


ONE_HOT_SQL = f"""
WITH t AS (
  SELECT category, gender, {REGION_SQL} AS region, {AGE_GROUP_SQL} AS age_group
  FROM card_txns WHERE {TRAIN_SQL}),
lv AS (
  SELECT DISTINCT 1 AS ci, 'category' AS column_name, category AS level, 0 AS bo FROM t WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 2, 'gender', gender, 0 FROM t WHERE gender IS NOT NULL
  UNION ALL SELECT DISTINCT 3, 'region', region, 0 FROM t WHERE region IS NOT NULL
  UNION ALL SELECT DISTINCT 4, 'age_group', age_group,
    CASE age_group {' '.join(f"WHEN '{b}' THEN {i}" for i, b in enumerate(AGE_LABELS))} END
    FROM t WHERE age_group IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ci ORDER BY bo, level) AS rn FROM lv)
SELECT column_name, level, column_name || '_' || level AS feature_name,
       CAST(row_number() OVER (ORDER BY ci, bo, level) AS INTEGER) AS position
FROM r WHERE rn > 1
"""


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model input for train and test rows: amt plus one-hot indicators, with the label."""
    cards = _cards(spark, base_dir)
    levels = features.fit_levels(features.train_rows(cards))
    return features.matrix(cards, levels)


FEATURE_MATRIX_SQL = f"""
WITH lv AS ({ONE_HOT_SQL}),
t AS (
  SELECT row_number() OVER () AS rid, row_id,
         CASE WHEN {TRAIN_SQL} THEN 'train' WHEN {TEST_SQL} THEN 'test' END AS split,
         is_fraud AS label, CAST(amt AS DOUBLE) AS amt, category, gender,
         {REGION_SQL} AS region, {AGE_GROUP_SQL} AS age_group
  FROM card_txns),
ind AS (
  SELECT t.rid, list(CASE WHEN (lv.column_name = 'category' AND t.category = lv.level)
                            OR (lv.column_name = 'gender' AND t.gender = lv.level)
                            OR (lv.column_name = 'region' AND t.region = lv.level)
                            OR (lv.column_name = 'age_group' AND t.age_group = lv.level)
                          THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END ORDER BY lv.position) AS bits
  FROM t, lv GROUP BY t.rid)
SELECT t.row_id, t.split, t.label, list_prepend(t.amt, ind.bits) AS features
FROM t JOIN ind ON ind.rid = t.rid
"""


def fraud_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions, frauds and fraud percentage per hour of the day, all 24 hours shown."""
    return profiling.fraud_rate_by_hour(_cards(spark, base_dir))


RATE_BY_HOUR_SQL = """
WITH per_hour AS (
  SELECT CAST(hour(trans_date_trans_time) AS INTEGER) AS hour, count(*) AS n,
         count(*) FILTER (WHERE is_fraud = 1) AS f
  FROM card_txns WHERE trans_date_trans_time IS NOT NULL GROUP BY 1)
SELECT g.hour, coalesce(p.n, 0) AS transactions, coalesce(p.f, 0) AS frauds,
       CASE WHEN p.n > 0 THEN 100.0::DOUBLE * p.f / p.n END AS fraud_pct
FROM (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) g
LEFT JOIN per_hour p ON p.hour = g.hour
ORDER BY 1
"""


def fraud_amount_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, total, mean, range and spread of the transaction amount per fraud class."""
    return profiling.amount_by_label(_cards(spark, base_dir))


AMOUNT_BY_LABEL_SQL = """
SELECT is_fraud, count(*) AS transactions, sum(a) AS total_amount, avg(a) AS mean_amount,
       min(a) AS min_amount, max(a) AS max_amount, stddev_samp(a) AS stddev_amount
FROM (SELECT is_fraud, CASE WHEN isnan(amt) THEN NULL ELSE amt END AS a FROM card_txns)
WHERE is_fraud IS NOT NULL GROUP BY is_fraud ORDER BY is_fraud
"""


def fraud_rate_by_amount_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions, frauds and fraud percentage per amount band, every band shown."""
    return profiling.fraud_rate_by_amount_band(_cards(spark, base_dir))


def _amount_band_sql():
    edges = profiling.AMOUNT_BAND_EDGES
    labels = profiling.band_labels(edges)
    whens = " ".join(f"WHEN amt < {hi} THEN '{name}'" for hi, name in zip(edges, labels))
    grid = " UNION ALL ".join(f"SELECT {i} AS o, '{name}' AS amount_band" for i, name in enumerate(labels))
    return f"""
WITH b AS (
  SELECT CASE WHEN amt IS NULL OR isnan(amt) OR amt < 0 THEN NULL {whens} ELSE '{labels[-1]}' END AS amount_band,
         is_fraud
  FROM card_txns),
per_band AS (
  SELECT amount_band, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS f
  FROM b WHERE amount_band IS NOT NULL GROUP BY amount_band)
SELECT g.amount_band, coalesce(p.n, 0) AS transactions, coalesce(p.f, 0) AS frauds,
       CASE WHEN p.n > 0 THEN 100.0::DOUBLE * p.f / p.n END AS fraud_pct
FROM ({grid}) g LEFT JOIN per_band p ON p.amount_band = g.amount_band
ORDER BY g.o
"""


RATE_BY_AMOUNT_BAND_SQL = _amount_band_sql()


def feature_card_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each transaction's card did before it: fraud features that use no later knowledge."""
    return card_history(read_table(spark, base_dir, CARD_TABLE))


CARD_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT row_id, cc_num, merchant, amt, trans_date_trans_time AS paid FROM card_txns)
SELECT row_id, count(*) OVER day AS prior_24h_count, coalesce(sum(amt) OVER day, 0) AS prior_24h_amount,
       (epoch_us(paid) - epoch_us(max(paid) OVER (PARTITION BY cc_num ORDER BY paid
          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))) // 1000000 AS seconds_since_previous,
       paid = min(paid) OVER (PARTITION BY cc_num, merchant) AS new_merchant
FROM t
WINDOW day AS (PARTITION BY cc_num ORDER BY paid RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


AMOUNT_DAYS_TABLE = "card_amount_days"


def profile_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical and extreme amounts over rolling 30-day windows, answered from one stored summary per day."""
    path = new_run_path(spark, AMOUNT_DAYS_TABLE)
    summarise_days(_cards(spark, base_dir), "trans_date_trans_time", "amt").write.parquet(path)
    return rolling_quantiles(point_table(spark, AMOUNT_DAYS_TABLE, path), days=30, probabilities=[0.5, 0.9, 0.99])
