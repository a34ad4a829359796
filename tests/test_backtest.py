"""Replayed monthly recalibration against a separate fit for every month."""

import random
from collections import defaultdict

import numpy as np
import pytest

from ordscale.functions.times import month_start, parse_collected_at
from ordscale.operators.calibration import fit_thresholds, fit_thresholds_local
from ordscale.plans import scoring_jobs


def _local(rows):
    """Cuts of (score, id, label) rows in order."""
    rows = sorted(rows)
    return fit_thresholds_local([r[0] for r in rows], [r[2] for r in rows])


@pytest.mark.parametrize("parts", [1, 5])
def test_each_period_is_fitted_on_earlier_rows_only(spark, parts):
    # Scores made up for the test: few distinct values, so that ties cross months.
    rng = random.Random(9)
    rows = [("ab"[i % 2], rng.randrange(9) / 2, i // 3, rng.randrange(5), rng.choice([3, 4, 7, 20])) for i in range(400)]
    rows += [("late", 1.0, 1, 1, 5), ("late", 2.0, 2, 1, 6), ("once", 1.0, 1, 1, 5), ("a", None, 1, 1, 3), ("a", 1.0, 1, 1, None)]
    df = spark.createDataFrame(rows, "model string, score double, post_id long, label int, period int")
    got = defaultdict(list)
    for r in fit_thresholds(df, period="period", partitions=parts).orderBy("threshold").collect():
        got[r["model"], r["period"]].append((r["value"], r["search_correct"]))
    fits = [(m, p) for m in "ab" for p in (4, 7, 20)] + [("late", 6)]
    assert sorted(got) == sorted(fits)
    for m, p in fits:
        cuts, correct = _local([(s, i, y) for g, s, i, y, q in rows if g == m and s is not None and q is not None and q < p])
        assert np.allclose([v for v, _ in got[m, p]], cuts) and got[m, p][0][1] == correct


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backtest_equals_one_fit_per_month(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = scoring_jobs.calibration_rows(spark, path).withColumn("month", month_start(parse_collected_at("collected_at")))
    by_model = defaultdict(list)
    for r in rows.collect():
        if r["month"]:
            by_model[r["model"]].append((r["month"], r["score"], r["post_id"], r["label"]))
    expect = {}
    for model, own in by_model.items():
        for month in {r[0] for r in own}:
            before, now = [r[1:] for r in own if r[0] < month], [r[1:] for r in own if r[0] == month]
            if before:
                cuts = _local(before)[0]
                calibrated = [abs(sum(c <= s for c in cuts) - y) for s, _, y in now]
                rounded = [abs(min(4, max(0, round(s))) - y) for s, _, y in now]
                share = [np.mean([e == 0 for e in x]) for x in (calibrated, rounded)]
                expect[model, month] = (len(before), len(now), *share, np.mean(calibrated), np.mean(rounded))
    got = {(r["model"], r["month"]): tuple(r)[2:] for r in scoring_jobs.backtest_thresholds(spark, path).collect()}
    assert got.keys() == expect.keys() and len(got) > 20
    assert all(np.allclose(got[k], expect[k]) for k in got)
