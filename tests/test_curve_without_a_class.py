"""The ROC curve when a class is absent."""

import pytest

from bizlens.operators.evaluation import roc_curve


@pytest.mark.parametrize("label", [0, 1])
def test_rates_are_null_without_one_class(spark, label):
    scored = spark.createDataFrame([(label, 0), (label, 1), (label, 1)], "label int, prediction int")
    assert {tuple(r) for r in roc_curve(scored).collect()} == {(None, 0.0, 0.0), (0.0, None, None), (1.0, None, None)}
