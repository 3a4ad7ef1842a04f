"""Model fits: logistic coefficients against a NumPy Newton solution, forest quality."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.operators import evaluation, models


def _data(spark, n=400, seed=1):
    rnd = np.random.default_rng(seed)
    x = np.column_stack([rnd.normal(0, 2, n), rnd.integers(0, 2, n), rnd.integers(0, 2, n)]).astype(float)
    logits = 1.2 * x[:, 0] - 1.5 * x[:, 1] + 0.5 * x[:, 2] - 1.0
    y = (rnd.random(n) < 1 / (1 + np.exp(-logits))).astype(int)
    rows = [(i, int(y[i]), [float(v) for v in x[i]]) for i in range(n)]
    df = spark.createDataFrame(rows, "row_id long, label int, features array<double>")
    return models.as_training_input(df), x, y


def _newton(x, y, w, C=1.0):
    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ b)))
        g = C * x.T @ (w * (p - y)) + b
        h = C * (x * (w * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        step = np.linalg.solve(h, g)
        b -= step
        if np.abs(step).max() < 1e-14:
            break
    return b


def test_logistic_matches_newton(spark):
    df, x, y = _data(spark)
    got = models.fit_logistic(df).coefficients.toArray()
    assert np.allclose(got, _newton(x, y, np.ones(len(y))), atol=1e-5)


def test_balanced_logistic_matches_weighted_newton(spark):
    df, x, y = _data(spark, seed=2)
    weight, total = models.weight_expression(df)
    got = models.fit_logistic(df.withColumn("weight", weight), weight_col="weight",
                              total_weight=total).coefficients.toArray()
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    assert np.allclose(got, _newton(x, y, w), atol=1e-5)


def test_forest_recovers_amount_threshold(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(3000):
        amt = rnd.uniform(0, 300)
        label = int(amt > 200 and rnd.random() < 0.9) if i % 5 else int(rnd.random() < 0.02)
        rows.append((i, label, [amt, float(rnd.randrange(2))]))
    df = models.as_training_input(spark.createDataFrame(rows, "row_id long, label int, features array<double>"))
    train, test = df.where(F.col("row_id") % 3 != 0), df.where(F.col("row_id") % 3 == 0)
    weight, _ = models.weight_expression(train)
    forest = models.fit_random_forest(train.withColumn("weight", weight), trees=20, max_depth=6)
    scored = models.predict(forest, test).select("label", "prediction")
    c = {(r.actual, r.predicted): r.counts for r in evaluation.confusion_matrix(scored).collect()}
    balanced = (c[(1, 1)] / (c[(1, 1)] + c[(1, 0)]) + c[(0, 0)] / (c[(0, 0)] + c[(0, 1)])) / 2
    assert balanced > 0.8


def test_predict_score_sign_gives_prediction(spark):
    df, _, _ = _data(spark, seed=3)
    model = models.fit_logistic(df)
    scored = models.predict(model, df, score="score").collect()
    assert all((r.score > 0) == (r.prediction == 1) for r in scored if abs(r.score) > 1e-9)


def test_weights_balance_the_two_classes_and_skip_other_labels(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,), (7,), (None,)], "label int")
    weight, total = models.weight_expression(df)
    got = {r.label: r.w for r in df.withColumn("w", weight).collect()}
    assert total == 4 and got == {0: 4 / 6, 1: 2.0, 7: None, None: None}


def test_compact_table_gives_the_same_vectors_as_the_matrix(spark, data_root):
    import os

    from pyspark.ml.functions import vector_to_array

    from bizlens.operators import features
    from bizlens.sources.tables import read_table

    cards = read_table(spark, os.path.join(data_root, "odd"), "card_txns")
    levels = features.fit_levels(features.train_rows(cards))
    dense = {r.row_id: (r.split, r.label, tuple(r.features))
             for r in features.matrix(cards, levels).collect()}
    compact = features.compact(cards)
    assert set(compact.columns) == {"row_id", "split", "label", "amt", "category", "gender", "region", "age_group"}
    assembled = models.assemble(compact, levels).select(
        "row_id", "split", "label", vector_to_array("features_vec").alias("v"))
    got = {r.row_id: (r.split, r.label, tuple(r.v)) for r in assembled.collect()}
    assert got == dense


def test_saved_forest_scores_later_rows_like_the_fit(spark, data_root):
    import os

    from bizlens.operators import features
    from bizlens.plans import fraud_models
    from bizlens.sources.tables import read_table

    base = os.path.join(data_root, "sf0.001")
    fitted = {r.row_id: r.prediction for r in fraud_models.model_random_forest(spark, base).collect()}
    later = features.test_rows(read_table(spark, base, "card_txns"))
    rescored = {r.row_id: r.prediction for r in fraud_models.score_with_latest_forest(spark, later).collect()}
    assert rescored == fitted
    _, levels = fraud_models.latest_model(spark, "random_forest")
    assert levels == features.fit_levels(features.train_rows(read_table(spark, base, "card_txns")))
    with pytest.raises(LookupError):
        fraud_models.latest_model(spark, "no_such_model")


def test_logistic_job_matches_newton_on_its_feature_matrix(spark, data_root):
    import os

    from bizlens.plans import card_profiles, fraud_models

    base = os.path.join(data_root, "sf0.001")
    rows = [r for r in card_profiles.feature_matrix(spark, base).collect() if r.split == "train"]
    x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    weights = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    for job, w in ((fraud_models.model_logistic, np.ones(len(y))), (fraud_models.model_logistic_balanced, weights)):
        got = [r.coefficient for r in job(spark, base).collect()]
        assert np.allclose(got, _newton(x, y, w), atol=1e-4)


def test_detection_report_counts_the_scores_it_publishes(spark, data_root):
    import os

    from bizlens.operators import features
    from bizlens.plans import fraud_models
    from bizlens.sources.tables import read_table

    base = os.path.join(data_root, "sf0.01")
    report = fraud_models.fraud_detection_job(spark, base).collect()
    assert sorted(r.model for r in report) == sorted(fraud_models.MODEL_NAMES)
    scored = spark.table(fraud_models.SCORED_TABLE).toPandas()
    assert len(scored) == features.test_rows(read_table(spark, base, "card_txns")).count()
    for r in report:
        predicted = scored[f"prediction_{r.model}"]
        assert predicted.isin([0, 1]).all()
        assert r.false_positives == ((predicted == 1) & (scored.label == 0)).sum()
        assert r.false_negatives == ((predicted == 0) & (scored.label == 1)).sum()
        assert abs(r.accuracy - (1 - (r.false_positives + r.false_negatives) / len(scored))) < 1e-12


def test_backtest_matches_newton_in_each_quarter(spark, data_root):
    import os

    from bizlens.functions.ages import AGE_LABELS
    from bizlens.operators import features
    from bizlens.plans import fraud_models
    from bizlens.sources.tables import read_table

    base = os.path.join(data_root, "sf0.001")
    rows = features.derive(read_table(spark, base, "card_txns")).select(
        F.trunc(features.TIME_COL, "quarter").alias("quarter"), "is_fraud", "amt", *features.ENCODED_COLUMNS).toPandas()
    got = {r.quarter: r for r in fraud_models.fraud_model_backtest(spark, base).collect()}
    assert set(got) == {q for q in rows.quarter.unique() if rows[rows.quarter < q].is_fraud.nunique() == 2}
    for quarter, r in got.items():
        train, test = rows[rows.quarter < quarter], rows[rows.quarter == quarter]
        found = {c: sorted(train[c].dropna().unique()) for c in features.ENCODED_COLUMNS}
        found["age_group"].sort(key=list(AGE_LABELS).index)
        vectors = lambda part: np.column_stack(
            [part.amt, *((part[c] == v).astype(float) for c in found for v in found[c][1:])])
        y = train.is_fraud.to_numpy()
        weights = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
        score = vectors(test) @ _newton(vectors(train), y, weights)
        fraud = test.is_fraud.to_numpy() == 1
        assert (r.train_rows, r.test_rows, r.frauds) == (len(train), len(test), fraud.sum())
        assert (fraud & (score > 1e-3)).sum() <= r.frauds_caught <= (fraud & (score > -1e-3)).sum()
        assert (~fraud & (score > 1e-3)).sum() <= r.false_positives <= (~fraud & (score > -1e-3)).sum()


def test_training_rows_are_held_in_bounded_parts(spark):
    rows = spark.range(0, 10_000, 1, 2)
    assert models.in_bounded_parts(rows, 5_000) is rows
    parts = models.in_bounded_parts(rows, 1_000)
    sizes = [r["count"] for r in parts.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) <= 1_100
    assert models.in_bounded_parts(rows.where("id < 0"), 10).count() == 0


def test_jobs_train_on_bounded_parts(spark, tmp_path, monkeypatch):
    from functools import partial

    from bizlens.plans import fraud_models

    spark.range(3000).selectExpr(
        "id AS row_id", "TIMESTAMP_NTZ '2025-01-01 00:00:00' AS trans_date_trans_time", "1.0D AS amt", "'travel' AS category",
        "'F' AS gender", "'NY' AS state", "DATE '1990-01-01' AS dob", "int(id % 2) AS is_fraud",
    ).write.parquet(str(tmp_path / "card_txns.parquet"))
    monkeypatch.setattr(models, "in_bounded_parts", partial(models.in_bounded_parts, most=100))
    _, train, _ = fraud_models._prepared(spark, str(tmp_path), str(tmp_path / "run"))
    sizes = [r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 150
