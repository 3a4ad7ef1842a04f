"""Evaluation of scored rows: accuracy, frauds caught, confusion matrix, ROC and AUC.

A scored frame has a 0/1 ``label`` and a ``prediction`` (and optionally a
continuous score). Counters come from single global aggregations. The ROC
curve groups rows by distinct score and accumulates the class counts in
descending score order with distributed running totals, so a continuous score
with millions of distinct values never meets in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.functions.cumulative import running_totals
from bizlens.functions.reshape import rows_from_structs
from bizlens.session import ensure_checkpoint_dir


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label; NULL when there are none."""
    return scored.agg(
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def frauds_caught(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Actual frauds and true positives; 0, not NULL, when there are none."""
    return scored.agg(
        F.count_if(F.col(label) == 1).alias("actual_fraud"),
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("pred_fraud"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     classes=(0, 1)) -> DataFrame:
    """Rows per (actual, predicted) class pair, empty cells as 0."""
    cells = [(a, p) for a in classes for p in classes]
    counters = scored.agg(*[
        F.count_if((F.col(label) == a) & (F.col(prediction) == p)).alias(f"_{k}")
        for k, (a, p) in enumerate(cells)])
    return rows_from_structs(counters, [
        F.struct(F.lit(a).cast("int").alias("actual"), F.lit(p).cast("int").alias("predicted"),
                 F.col(f"_{k}").alias("counts"))
        for k, (a, p) in enumerate(cells)])


def _per_score(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Rows of each class per distinct score, checkpointed: the one pass over the scored rows.

    Everything after this reads the per-score table, which has one row per
    distinct score, however many rows were scored.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    return (scored.where(F.col(score).isNotNull())
            .groupBy(F.col(score).cast("double").alias("threshold"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg"))
            .checkpoint())


def _class_totals(per_score: DataFrame) -> tuple[int, int]:
    row = per_score.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("p"),
                        F.coalesce(F.sum("neg"), F.lit(0)).alias("n")).first()
    return int(row["p"]), int(row["n"])


def _points(per_score: DataFrame) -> DataFrame:
    return running_totals(per_score, [F.desc("threshold")], ["pos", "neg"])


def _rate(count, total: int):
    return (count / F.lit(float(total))) if total > 0 else F.lit(None).cast("double")


def roc_curve(scored: DataFrame, score: str = "prediction", label: str = "label") -> DataFrame:
    """False- and true-positive rate at each distinct score t (rows scoring >= t), plus the origin.

    Without rows of one class there is no curve: both rates are NULL except at the origin.
    """
    per_score = _per_score(scored, label, score)
    p, n = _class_totals(per_score)
    if not p or not n:
        p = n = 0
    pts = _points(per_score).select(
        "threshold", _rate(F.col("cum_neg"), n).alias("fpr"), _rate(F.col("cum_pos"), p).alias("tpr"))
    origin = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(pts)


def precision_recall_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows flagged, frauds caught, precision and recall at each distinct score t (rows scoring >= t)."""
    ensure_checkpoint_dir(scored.sparkSession)
    per_score = (scored.where(F.col(score).isNotNull())
                 .groupBy(F.col(score).cast("double").alias("threshold"))
                 .agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col(label) == 1).alias("pos"))
                 .checkpoint())
    frauds = per_score.agg(F.sum("pos")).first()[0] or 0
    flagged, caught = F.col("cum_all").cast("long"), F.col("cum_pos").cast("long")
    return running_totals(per_score, [F.desc("threshold")], ["all", "pos"]).select(
        "threshold", flagged.alias("flagged"), caught.alias("frauds_caught"),
        (caught / flagged).alias("precision"), _rate(caught, frauds).alias("recall"))


def _auc_of(per_score: DataFrame) -> DataFrame:
    """Trapezoid area from counts per distinct score; NULL when a class is absent.

    Each curve point adds the trapezoid back to the previous point, whose
    cumulative counts are the current ones minus this score's own counts.
    """
    p, n = _class_totals(per_score)
    if p == 0 or n == 0:
        return per_score.sparkSession.createDataFrame([(None,)], "auc double")
    area = (F.col("neg") / F.lit(float(n))) * (F.col("cum_pos") * 2 - F.col("pos")) / F.lit(2.0 * p)
    return _points(per_score).agg(F.coalesce(F.sum(area), F.lit(0.0)).alias("auc"))


def auc(scored: DataFrame, score: str = "prediction", label: str = "label") -> DataFrame:
    """Trapezoid area under the ROC curve; NULL when a class is absent."""
    return _auc_of(_per_score(scored, label, score))


def _share(part, whole):
    return F.when(whole > 0, part / whole)


def model_summary(scored: DataFrame, model: str, label: str = "label", prediction: str = "prediction",
                  score: str | None = None, weight: str | None = None) -> DataFrame:
    """accuracy, false positives, false negatives and AUC of one scored predictor.

    The scored rows are read once, into a checkpointed table of row counts per
    (score, label, prediction); the counters and the curve come from it. With
    ``weight`` each row stands for that many scored rows (rows already
    counted per cell).
    """
    ensure_checkpoint_dir(scored.sparkSession)
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    cells = (scored.groupBy(F.col(score or prediction).cast("double").alias("threshold"),
                            F.col(label).alias("_label"), F.col(prediction).alias("_prediction"))
             .agg(rows.cast("long").alias("n"))
             .checkpoint())
    lab, pred, n = F.col("_label"), F.col("_prediction"), F.col("n")
    counts = cells.agg(
        _share(F.sum(F.when(lab == pred, n).otherwise(0)).cast("double"),
               F.sum(F.when(lab.isNotNull() & pred.isNotNull(), n).otherwise(0))).alias("accuracy"),
        F.coalesce(F.sum(F.when((lab == 0) & (pred == 1), n)), F.lit(0)).cast("long").alias("false_positives"),
        F.coalesce(F.sum(F.when((lab == 1) & (pred == 0), n)), F.lit(0)).cast("long").alias("false_negatives"))
    per_score = (cells.where(F.col("threshold").isNotNull()).groupBy("threshold")
                 .agg(F.coalesce(F.sum(F.when(lab == 1, n)), F.lit(0)).cast("long").alias("pos"),
                      F.coalesce(F.sum(F.when(lab == 0, n)), F.lit(0)).cast("long").alias("neg")))
    area = _auc_of(per_score).first()["auc"]
    return counts.select(F.lit(model).alias("model"), "accuracy", "false_positives", "false_negatives",
                         F.lit(area).cast("double").alias("auc"))


def compare_models(scored_by_model: dict[str, DataFrame], label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """One row per named scored frame, side by side."""
    return reduce(lambda a, b: a.unionByName(b),
                  [model_summary(df, name, label, prediction) for name, df in scored_by_model.items()])


def compare_predictions(scored: DataFrame, predictions: dict[str, str], label: str = "label") -> DataFrame:
    """One row per model for a table holding every model's 0/1 prediction column.

    The table is read once: rows are counted per (label, every prediction),
    at most 3 x 3^k cells for k models with 0, 1 or NULL, and each model is
    summarised from those weighted cells.
    """
    cols = list(predictions.values())
    cells = scored.groupBy(label, *cols).agg(F.count(F.lit(1)).alias("_rows"))
    if len(cols) > 1:
        ensure_checkpoint_dir(scored.sparkSession)
        cells = cells.checkpoint()
    return reduce(lambda a, b: a.unionByName(b),
                  [model_summary(cells, name, label, col, weight="_rows") for name, col in predictions.items()])
