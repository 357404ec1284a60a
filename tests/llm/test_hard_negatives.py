import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives


def brute(rows, positives=5, negatives=3):
    """All scores of every anchor, sorted."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, vector) in rows.items():
        if anchor % 3:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in rows.items() if i != anchor)
        for p, positive, _ in [x for x in ranked if x[2] == label][:positives]:
            fit = [(n, i) for n, i, other in ranked if other != label and 50 * -p <= 100 * -n <= 95 * -p][:negatives]
            out += [(anchor, positive, k, i, -p, -n) for k, (n, i) in enumerate(fit, 1)]
    return sorted(out)


def rows_of(kind):
    r = random.Random(kind)
    if kind == "clusters":  # dense groups far apart, so that whole blocks are left out
        centres = [[r.uniform(-1, 1) for _ in range(6)] for _ in range(12)]
        return [(k, k * 7 % 5, [x + r.gauss(0, 0.02) for x in centres[k % 12]]) for k in range(400)]
    if kind == "ties":
        return [(k, k % 2, [float(k % 3), 1.0]) for k in range(120)]
    return [(k, r.choice([0, 0, 0, 1, 2]), [r.gauss(0, 1) for _ in range(8)]) for k in range(300)]


@pytest.mark.parametrize("kind", ["clusters", "ties", "even"])
def test_equals_all_scores(spark, monkeypatch, kind):
    monkeypatch.setattr(hard_negatives, "ROWS", 16)
    monkeypatch.setattr(hard_negatives, "ZONES", 5)
    odd = [(None, 1, [1.0]), (1001, None, [1.0]), (1002, 1, None), (1003, 1, [float("nan")]), (1004, 1, [None, 1.0]),
           (1005, 1, [float("-inf")]), (1006, 1, []), (1008, 1, [0.5])]
    rows = rows_of(kind) + odd
    given = spark.createDataFrame(rows + rows[:5], "id long, label int, vector array<double>").repartition(3)
    got = hard_negatives.hard_negatives(given, F.col("id") % 3 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows)


def test_no_rows(spark):
    none = spark.createDataFrame([], "id long, label int, vector array<float>")
    assert hard_negatives.hard_negatives(none, F.col("id") % 3 == 0).count() == 0
    alone = spark.createDataFrame([(0, 1, [1e30])], "id long, label int, vector array<double>")
    assert hard_negatives.hard_negatives(alone, F.col("id") % 3 == 0).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = [k.tobytes() for k in hard_negatives.hilbert_keys(grid, 3)]
    steps = np.abs(np.diff(grid[sorted(range(512), key=keys.__getitem__)], axis=0)).sum(1)
    assert len(set(keys)) == 512 and (steps == 1).all()
