"""Fraud classifiers trained with MLlib: weighted logistic regression and a forest.

The logistic objective is C x sum of (weighted) log loss + 1/2 |beta|^2 without
intercept and without feature scaling. MLlib minimises
(1/W) sum w * loss + regParam/2 |beta|^2, where W is the total weight, so
regParam = 1 / (C x W) gives the same minimiser; ``standardization=False``
keeps the penalty on the original feature scale.

Class weights follow the usual balanced rule: rows / (classes x rows in the
class), so every class carries the same total weight.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.operators import features
from bizlens.session import ensure_checkpoint_dir

#: Training rows in one partition. MLlib holds close to a kilobyte of memory for each row of a forest.
PART_ROWS = 1 << 18


def in_bounded_parts(rows: DataFrame, most: int = PART_ROWS) -> DataFrame:
    """``rows`` in partitions of about ``most`` rows; as they are if none is larger.

    Encoded rows take a few bytes in a file, so a partition of ordinary file size
    can hold millions of them.
    """
    sizes = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"))
    found = sizes.agg(F.max("n").alias("largest"), F.sum("n").alias("total")).first()
    if (found["largest"] or 0) <= most:
        return rows
    return rows.repartition(-(-found["total"] // most))


def class_counts(train: DataFrame, label: str = "label") -> DataFrame:
    """Training rows per class."""
    return train.groupBy(label).agg(F.count(F.lit(1)).alias("class_rows"))


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """label, class_rows and the balancing weight of each class present."""
    counts = class_counts(train, label)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("class_rows").over(everything)
    classes = F.count(F.lit(1)).over(everything)
    return counts.select(label, "class_rows",
                         (total.cast("double") / (classes * F.col("class_rows"))).alias("weight"))


def weight_expression(train: DataFrame, label: str = "label") -> tuple[Column, int]:
    """A column expression giving each row its class weight, and the train row count.

    The label is 0 or 1; rows with any other label get no weight. One row with
    both counts comes to the driver and becomes literals.
    """
    found = train.agg(*[F.count_if(F.col(label) == c).alias(f"_{c}") for c in (0, 1)]).first()
    rows = [(c, found[f"_{c}"]) for c in (0, 1) if found[f"_{c}"]]
    total = sum(n for _, n in rows)
    expr = F.lit(None).cast("double")
    for c, n in rows:
        w = total / (len(rows) * n)
        expr = F.when(F.col(label) == F.lit(c), F.lit(w)).otherwise(expr)
    return expr, total


def assemble(df: DataFrame, levels, label: str = "label") -> DataFrame:
    """amt and the 0/1 indicators of ``levels`` as an MLlib vector, the label as double.

    ``df`` holds amt and the encoded text columns (``features.compact``), so the
    stored table stays narrow; the dense vector is built on read, in the JVM.
    Dense rather than sparse: with a few dozen features MLlib's blocked
    solvers fit dense vectors faster (measured on the card data).
    """
    return (df.withColumn("features_vec", array_to_vector(features.feature_array(levels)))
            .withColumn("label_d", F.col(label).cast("double")))


def as_training_input(df: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """Features as an MLlib vector and the label as double."""
    return df.withColumn("features_vec", array_to_vector(F.col(features))) \
             .withColumn("label_d", F.col(label).cast("double"))


def fit_logistic(train: DataFrame, C: float = 1.0, weight_col: str | None = None,
                 total_weight: float | None = None, max_iter: int = 500,
                 tol: float = 1e-10) -> LogisticRegressionModel:
    """L2 logistic regression without intercept on unscaled features."""
    if total_weight is None:
        total_weight = (train.agg(F.sum(weight_col)).first()[0] if weight_col
                        else train.count())
    lr = LogisticRegression(
        featuresCol="features_vec", labelCol="label_d", family="binomial",
        fitIntercept=False, standardization=False, elasticNetParam=0.0,
        regParam=1.0 / (C * float(total_weight)), maxIter=max_iter, tol=tol)
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    model = lr.fit(train)
    if model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"logistic regression did not converge in {max_iter} iterations")
    return model


def fit_random_forest(train: DataFrame, trees: int = 100, max_depth: int = 8, max_bins: int = 32,
                      seed: int = 42, weight_col: str | None = "weight",
                      max_memory_mb: int = 1024) -> RandomForestClassificationModel:
    """Bootstrapped Gini trees on sqrt-sized feature subsets, rows weighted by class.

    Depth 8 with 32 quantile bins held out better (balanced accuracy) than
    deeper trees on the card data and trains about three times faster.
    ``max_memory_mb`` bounds the split statistics gathered per pass; a larger
    bound means fewer passes over the data. Node ids are cached (and
    checkpointed to the session's checkpoint folder) so deep levels do not
    re-walk every tree for every row.
    """
    ensure_checkpoint_dir(train.sparkSession)
    rf = RandomForestClassifier(
        featuresCol="features_vec", labelCol="label_d", numTrees=trees, maxDepth=max_depth,
        maxBins=max_bins, featureSubsetStrategy="sqrt", bootstrap=True, impurity="gini",
        seed=seed, subsamplingRate=1.0, maxMemoryInMB=max_memory_mb, cacheNodeIds=True,
        checkpointInterval=10)
    if weight_col:
        rf = rf.setWeightCol(weight_col)
    return rf.fit(train)


def coefficients(model: LogisticRegressionModel, names: list[str], spark) -> DataFrame:
    """The fitted coefficients as (feature name, coefficient) rows."""
    values = [float(v) for v in model.coefficients.toArray()]
    return spark.createDataFrame(list(zip(names, values)), "feature_name string, coefficient double")


def predict(model, df: DataFrame, prediction: str = "prediction", score: str | None = None) -> DataFrame:
    """Adds a 0/1 prediction (and the model's raw margin as ``score`` if asked)."""
    out = model.transform(df)
    cols = [c for c in df.columns]
    extra = [F.col("prediction").cast("int").alias(prediction)]
    if score:
        raw = vector_to_array(F.col("rawPrediction"))
        extra.append((raw[1] - raw[0]).alias(score) if isinstance(model, RandomForestClassificationModel)
                     else raw[1].alias(score))
    return out.select(*cols, *extra)
