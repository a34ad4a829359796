import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordscale.operators.calibration import fit_thresholds, fit_thresholds_local
from ordscale.plans import scoring_jobs


def brute_force(scores, labels, k=5):
    """Enumerate every placement of K-1 cuts; ties prefer the latest cut earliest."""
    order = sorted(range(len(scores)), key=lambda i: (scores[i], i))
    s = [scores[i] for i in order]
    y = [labels[i] for i in order]
    n = len(s)
    best = None
    for cuts in itertools.combinations(range(1, n), k - 1):
        b = (0,) + cuts + (n,)
        c = sum(1 for j in range(k) for r in range(b[j], b[j + 1]) if y[r] == j)
        key = (c, tuple(-x for x in reversed(cuts)))
        if best is None or key > best[0]:
            best = (key, cuts)
    return [(s[c - 1] + s[c]) / 2 for c in best[1]], best[0][0]


# Small hand-made score tables with known cuts (made up for the test).
CASES = [
    ([0.25, 0.5, 1, 1.25, 2, 2.25, 3, 3.25, 3.5, 4], [0, 0, 1, 1, 2, 2, 3, 3, 4, 4], [0.75, 1.625, 2.625, 3.375], 10),
    ([0.5, 1, 1.25, 1.5, 1.75, 2, 2.25, 2.5, 3, 3.5], [0, 1, 0, 1, 2, 3, 2, 3, 4, 4], [0.75, 1.625, 1.875, 2.75], 8),
    ([0, 1, 2, 3, 3.5, 4], [0, 0, 0, 4, 4, 4], [0.5, 1.5, 2.5, 3.25], 3),
    ([0, 0, 0, 0, 4, 4], [0, 1, 2, 3, 4, 4], [0, 0, 0, 2], 6),
]


@pytest.mark.parametrize("scores,labels,cuts,correct", CASES)
def test_known_cases(scores, labels, cuts, correct):
    got, c = fit_thresholds_local(scores, labels)
    assert np.allclose(got, cuts) and c == correct


def test_too_few_rows():
    got, _ = fit_thresholds_local([1.0, 2.0], [0, 4])
    assert np.allclose(got, [0.999999] * 4)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 0.5, 1, 1.25, 2, 2.5, 3, 3.5, 4]), st.integers(0, 4)),
                min_size=5, max_size=10))
def test_local_equals_brute_force(rows):
    scores = [r[0] for r in rows]
    labels = [r[1] for r in rows]
    got, c = fit_thresholds_local(scores, labels)
    want, wc = brute_force(scores, labels)
    assert np.allclose(got, want) and c == wc


@pytest.mark.parametrize("parts", [1, 4, 17])
def test_distributed_equals_local(spark, parts):
    rng = random.Random(parts)
    rows, truth = [], {}
    for g in range(12):
        n = rng.randint(1, 40)
        sc = [rng.choice([0, 0.25, 0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4]) for _ in range(n)]
        lb = [rng.randint(0, 4) for _ in range(n)]
        rows += [(f"m{g}", float(sc[i]), i, lb[i]) for i in range(n)]
        truth[f"m{g}"] = fit_thresholds_local(sc, lb)
    df = spark.createDataFrame(rows, "model string, score double, post_id long, label int")
    got = {}
    for r in fit_thresholds(df, partitions=parts).collect():
        got.setdefault(r["model"], []).append((r["threshold"], r["value"], r["search_correct"]))
    for g, (cuts, c) in truth.items():
        vals = [v for _, v, _ in sorted(got[g])]
        assert np.allclose(vals, cuts)
        assert got[g][0][2] == c


def test_calibrated_accuracy_bounded_by_search(spark, sf001):
    for r in scoring_jobs.calibrated_accuracy(spark, sf001).collect():
        assert r["correct"] <= r["search_correct"] <= r["rows"]
        assert r["exact_accuracy"] == pytest.approx(r["correct"] / r["rows"])


def test_approx_thresholds_within_one_percent(spark, sf001):
    exact = {r["model"]: (r["search_correct"], r["rows"]) for r in scoring_jobs.calibrated_accuracy(spark, sf001).collect()}
    for r in scoring_jobs.approx_thresholds(spark, sf001).collect():
        c, n = exact[r["model"]]
        assert r["correct"] >= c - 0.01 * n
        assert list(r["cuts"]) == sorted(r["cuts"])
