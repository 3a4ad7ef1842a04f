"""Calibrated rates against the definition, by the means over all ranges of scores."""

import random
from fractions import Fraction

import pytest

from bizlens.operators.calibration import calibrated_rates


def _steps(calibration, test):
    scores = sorted({s for s, _ in calibration})
    labels = {s: [y for t, y in calibration if t == s] for s in scores}
    mean = lambda a, b: Fraction(sum(sum(labels[s]) for s in scores[a:b + 1]), sum(len(labels[s]) for s in scores[a:b + 1]))
    steps = []
    for i, score in enumerate(scores):
        rate = max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1))
        if not steps or steps[-1][1] != rate:
            steps.append([score, rate, 0, 0, 0])
        steps[-1][2] += len(labels[score])
    for score, label in test:
        step = [s for s in steps if s[0] <= score][-1:] or steps[:1]
        step[0][3] += 1
        step[0][4] += label
    return [(s, float(r), *counts) for s, r, *counts in steps]


@pytest.mark.parametrize("seed", range(4))
def test_steps_equal_the_definition(spark, seed):
    rng = random.Random(seed)
    draw = lambda n, low: [(float(rng.randrange(low, 40)), int(rng.random() < 0.4)) for _ in range(n)]
    calibration, test = draw((1, 20, 60, 150)[seed], 5), draw(80, 0)
    frames = [spark.createDataFrame(rows, "score double, label int") for rows in (calibration, test)]
    got = [tuple(r) for r in calibrated_rates(*frames).orderBy("score_from").collect()]
    assert got == _steps(calibration, test)


def test_no_calibration_rows_give_no_steps(spark):
    rows = spark.createDataFrame([(1.0, 1), (None, 0)], "score double, label int")
    assert calibrated_rates(rows.where("false"), rows).count() == 0
    assert [tuple(r) for r in calibrated_rates(rows, rows.where("false")).collect()] == [(1.0, 1.0, 1, 0, 0)]
