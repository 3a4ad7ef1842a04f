"""Fraud model jobs: class weights, logistic models, forest, scoring and the
end-to-end detection job.

Each run writes into a new folder below the shared output folder (features,
saved models, scored rows); nothing is overwritten. The feature table is
written once per job and read back, which cuts the lineage before the many passes of model training and
lets a lost executor recompute from the written table instead of the raw
scan. Train and test rows are split by transaction time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import evaluation, features, models
from bizlens.session import new_run_path, output_path
from bizlens.sources.catalog import point_table
from bizlens.sources.tables import CARD_TABLE, read_table


def build_feature_table(spark: SparkSession, base_dir: str, path: str):
    """Fit levels on train rows, write the compact model input of all rows to ``path``.

    Returns (levels, written table). The table holds amt and the four encoded
    text columns in one folder for train and one for test rows; the indicator
    vector is assembled when it is read.
    """
    cards = read_table(spark, base_dir, CARD_TABLE)
    levels = features.fit_levels(features.train_rows(cards))
    features.compact(cards).write.mode("errorifexists").partitionBy("split").parquet(path)
    return levels, spark.read.parquet(path)


def _prepared(spark, base_dir, run_root):
    levels, table = build_feature_table(spark, base_dir, f"{run_root}/features")
    train = models.in_bounded_parts(table.where(F.col("split") == "train"))
    test = table.where(F.col("split") == "test")
    return levels, models.assemble(train, levels), models.assemble(test, levels)


def model_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balancing weight of each fraud class on training rows."""
    cards = read_table(spark, base_dir, CARD_TABLE)
    return models.class_weights(features.train_rows(cards), "is_fraud")


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT is_fraud, count(*) AS class_rows FROM card_txns
           WHERE trans_date_trans_time < TIMESTAMP '2026-01-01 00:00:00' GROUP BY is_fraud)
SELECT is_fraud, class_rows,
       CAST(sum(class_rows) OVER () AS DOUBLE) / (count(*) OVER () * class_rows) AS weight
FROM c
"""


def _fit_logistic(spark, train, balanced: bool):
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if balanced:
            weight, total = models.weight_expression(train)
            weighted = train.withColumn("weight", weight)
            return models.fit_logistic(weighted, weight_col="weight", total_weight=total)
        return models.fit_logistic(train)
    finally:
        train.unpersist()


def model_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic fraud model without intercept."""
    levels, train, _ = _prepared(spark, base_dir, new_run_path(spark, "model_logistic"))
    return models.coefficients(_fit_logistic(spark, train, False), levels.names(), spark)


def model_logistic_balanced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the class-balanced logistic fraud model."""
    levels, train, _ = _prepared(spark, base_dir, new_run_path(spark, "model_logistic_balanced"))
    return models.coefficients(_fit_logistic(spark, train, True), levels.names(), spark)


def model_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear score and 0/1 prediction of the balanced logistic model for every test row."""
    _, train, test = _prepared(spark, base_dir, new_run_path(spark, "model_predict"))
    model = _fit_logistic(spark, train, True)
    scored = models.predict(model, test, score="score")
    return scored.select("row_id", F.col("label").alias("is_fraud"), "score",
                         F.when(F.col("score") > 0, 1).otherwise(0).alias("prediction"))


def _fit_forest(train, **kwargs):
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weight, _ = models.weight_expression(train)
        return models.fit_random_forest(train.withColumn("weight", weight), **kwargs)
    finally:
        train.unpersist()


REGISTRY = "model_registry"


def save_levels(spark: SparkSession, levels, run_root: str) -> str:
    """Write the one-hot levels a run's models were trained with; returns the folder."""
    path = f"{run_root}/levels"
    features.level_table(spark, levels).write.mode("errorifexists").parquet(path)
    return path


def save_model(spark: SparkSession, name: str, model, model_path: str, levels_path: str) -> None:
    """Save a fitted model and register it, with its levels, as the latest ``name``.

    The registry is an append-only table below the shared output folder with
    the model name, model folder, levels folder and time of saving.
    """
    model.write().save(model_path)
    (spark.createDataFrame([(name, model_path, levels_path)],
                           "model string, model_path string, levels_path string")
     .withColumn("saved_at", F.current_timestamp())
     .write.mode("append").parquet(output_path(spark, REGISTRY)))


def latest_model(spark: SparkSession, name: str):
    """(model folder, levels) of the most recently saved model called ``name``."""
    rows = (spark.read.parquet(output_path(spark, REGISTRY)).where(F.col("model") == name)
            .orderBy(F.desc("saved_at")).limit(1).collect())
    if not rows:
        raise LookupError(f"no saved model called {name!r}")
    levels = features.levels_from_table(spark.read.parquet(rows[0]["levels_path"]).collect())
    return rows[0]["model_path"], levels


def score_with_latest_forest(spark: SparkSession, cards: DataFrame) -> DataFrame:
    """row_id and 0/1 fraud prediction of the latest saved forest for new card transactions."""
    path, levels = latest_model(spark, "random_forest")
    forest = RandomForestClassificationModel.load(path)
    rows = models.assemble(features.compact(cards), levels)
    return models.predict(forest, rows).select("row_id", "prediction")


def model_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-balanced random forest; the fitted model is saved and registered for later scoring."""
    run_root = new_run_path(spark, "model_random_forest")
    levels, train, test = _prepared(spark, base_dir, run_root)
    forest = _fit_forest(train)
    save_model(spark, "random_forest", forest, f"{run_root}/model", save_levels(spark, levels, run_root))
    scored = models.predict(forest, test)
    return scored.select("row_id", F.col("label").alias("is_fraud"), "prediction")


MODEL_NAMES = ("logistic", "logistic_balanced", "random_forest")
#: Catalog name of the test rows as the last detection job scored them.
SCORED_TABLE = "scored_card_txns"


def fraud_detection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features, three fitted models, scored test rows and a side-by-side comparison.

    The three models are fitted as concurrent Spark jobs over the same
    persisted training rows.

    The scored test rows (one prediction column per model) become the
    catalog table ``scored_card_txns``; the comparison is computed from it in
    one pass (rows counted per label and predictions).
    """
    run_root = new_run_path(spark, "fraud_detection_job")
    levels, train, test = _prepared(spark, base_dir, run_root)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weight, total = models.weight_expression(train)
        weighted = train.withColumn("weight", weight)
        fits = {
            "logistic": lambda: models.fit_logistic(train),
            "logistic_balanced": lambda: models.fit_logistic(weighted, weight_col="weight", total_weight=total),
            "random_forest": lambda: models.fit_random_forest(weighted),
        }
        with ThreadPoolExecutor(max_workers=len(fits)) as pool:
            futures = {name: pool.submit(fit) for name, fit in fits.items()}
            fitted = {name: futures[name].result() for name in MODEL_NAMES}
    finally:
        train.unpersist()
    levels_path = save_levels(spark, levels, run_root)
    for name, model in fitted.items():
        save_model(spark, name, model, f"{run_root}/models/{name}", levels_path)
    scored = test.select("row_id", "label", "features_vec")
    for name, model in fitted.items():
        scored = models.predict(model, scored, prediction=f"prediction_{name}")
    path = f"{run_root}/scored"
    scored.drop("features_vec").write.mode("errorifexists").parquet(path)
    written = point_table(spark, SCORED_TABLE, path)
    return evaluation.compare_predictions(written, {name: f"prediction_{name}" for name in MODEL_NAMES})


def fraud_model_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the balanced logistic model before each calendar quarter and test it on that quarter.

    Levels, weights and coefficients come from earlier rows only. Quarters not
    preceded by rows of both classes have no model. The features are written
    once, one folder for each quarter, so each fit reads only what lies before.
    """
    path = new_run_path(spark, "fraud_model_backtest")
    (features.derive(read_table(spark, base_dir, CARD_TABLE))
     .select(F.trunc(features.TIME_COL, "quarter").alias("quarter"), F.col("is_fraud").alias("label"),
             F.col("amt").cast("double").alias("amt"), *features.ENCODED_COLUMNS)
     .write.mode("errorifexists").partitionBy("quarter").parquet(path))
    table = spark.read.schema("label int, amt double, category string, gender string, region string, "
                              "age_group string, quarter date").parquet(path)
    firsts = table.groupBy("label").agg(F.min("quarter").alias("first")).where("label IN (0, 1)").collect()
    quarters = [r.quarter for r in table.where("quarter IS NOT NULL").select("quarter").distinct().collect()]
    tested = [q for q in sorted(quarters) if len(firsts) == 2 and all(r["first"] < q for r in firsts)]

    def test(quarter) -> DataFrame:
        train = table.where(F.col("quarter") < F.lit(quarter))
        levels = features.fit_levels(train)
        model = _fit_logistic(spark, models.assemble(models.in_bounded_parts(train), levels), True)
        rows = models.assemble(table.where(F.col("quarter") == F.lit(quarter)), levels)
        flagged, label = F.col("score") > 0, F.col("label")
        return models.predict(model, rows, score="score").agg(
            F.lit(quarter).alias("quarter"), F.lit(train.count()).cast("bigint").alias("train_rows"),
            F.count(F.lit(1)).alias("test_rows"), F.count_if(label == 1).alias("frauds"),
            F.count_if((label == 1) & flagged).alias("frauds_caught"),
            F.count_if((label == 0) & flagged).alias("false_positives"))

    none = spark.createDataFrame([], "quarter date, train_rows bigint, test_rows bigint, frauds bigint, "
                                     "frauds_caught bigint, false_positives bigint")
    with ThreadPoolExecutor(max_workers=4) as pool:
        return reduce(DataFrame.union, pool.map(test, tested), none)
