"""Held-out ratings against plain NumPy fits over the same rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordscale.operators import models
from ordscale.plans import model_jobs


def _ridge(x, y, alpha=1.0):
    x, y = np.array(x, dtype=float), np.array(y, dtype=float)
    centred = x - x.mean(axis=0)
    w = np.linalg.solve(centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    return lambda v: float(y.mean() + (np.array(v) - x.mean(axis=0)) @ w)


def _embeddings(spark, path):
    """Usable vectors by post id."""
    rows = model_jobs.read_post_embeddings(spark, path).collect()
    return {r[0]: r[2] for r in rows if r[2] is not None and len(r[2]) == 24 and not np.isnan(r[2]).any()}


def _metrics(pairs):
    t, p = np.array(pairs).T
    f1 = [2 * np.sum((t == k) & (p == k)) / max(1, np.sum(t == k) + np.sum(p == k)) for k in range(5)]
    gap = p - t
    return [np.mean(gap == 0), np.mean(abs(gap) <= 1), np.mean(abs(gap)), np.mean(gap), np.mean(f1)]


def _label(score):
    return min(4, max(0, round(score)))


@pytest.fixture(params=["sf001", "odd"])
def path(request):
    return request.getfixturevalue(request.param)


def test_own_labels_never_enter_a_held_out_score(spark):
    # Points and labels made up for the test; fold 2 alone gets other labels the second time.
    rng = np.random.default_rng(1)
    rows = [(i % 3, rng.normal(size=4).tolist(), int(rng.integers(5))) for i in range(90)]
    changed = [(f, x, (y + 3) % 5 if f == 2 else y) for f, x, y in rows]
    scores = []
    for data in (rows, changed):
        df = spark.createDataFrame(data, "fold int, x array<double>, label int").coalesce(1)
        scored = models.held_out_scores(df, "fold").orderBy("x").collect()
        scores.append({tuple(r["x"]): (r["score"], r["fit_rows"]) for r in scored if r["fold"] == 2})
    assert scores[0] == scores[1] and {n for _, n in scores[0].values()} == {60}
    alone = spark.createDataFrame(rows[:1], "fold int, x array<double>, label int")
    assert [(r["score"], r["fit_rows"]) for r in models.held_out_scores(alone, "fold").collect()] == [(None, 0)]
