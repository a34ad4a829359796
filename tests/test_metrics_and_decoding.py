import pytest
from pyspark.sql import functions as F

from ordscale.functions import (
    clip_score,
    cumulative_score,
    cumulative_vote,
    expected_label,
    label_by_thresholds,
    monotone_probs,
    round_to_label,
)
from ordscale.operators import metrics
from ordscale.plans import scoring_jobs


def test_metric_example(spark):
    t = [0, 0, 1, 1, 2, 2, 3, 3]
    p = [0, 1, 1, 1, 1, 3, 3, 0]
    df = spark.createDataFrame([("m", a, b) for a, b in zip(t, p)], "model string, t int, p int")
    m = metrics.evaluate(df).first()
    assert (m["exact_accuracy"], m["within_one_accuracy"], m["mae"], m["signed_bias"]) == (0.5, 0.875, 0.75, -0.25)
    assert m["macro_f1"] == pytest.approx(1 / 3)
    f1 = [r["f1"] for r in metrics.per_class_f1(df).orderBy("label").collect()]
    assert f1 == pytest.approx([0.5, 2 / 3, 0, 0.5, 0])
    cells = metrics.confusion_matrix(df).collect()
    assert len(cells) == 25 and sum(r["n"] for r in cells) == 8


def test_decoders(spark):
    df = spark.createDataFrame([(v,) for v in [-0.7, 0.5, 1.5, 2.5, 3.5, 4.6, None, float("nan")]], "s double")
    assert [r[0] for r in df.select(round_to_label("s")).collect()] == [0, 0, 2, 2, 4, 4, None, None]
    assert [r[0] for r in df.select(clip_score("s")).collect()][:6] == [0.0, 0.5, 1.5, 2.5, 3.5, 4.0]
    cuts = spark.createDataFrame([(v,) for v in [0.5, 1.0, 2.0, 3.0]], "s double")
    assert [r[0] for r in cuts.select(label_by_thresholds("s", [1, 1, 2, 3])).collect()] == [0, 2, 3, 4]
    probs = spark.createDataFrame([([0.125, 0.125, 0.25, 0.25, 0.25], [0.875, 0.375, 0.625, 0.125])],
                                  "p array<double>, c array<double>")
    r = probs.select(expected_label("p").alias("e"), monotone_probs("c").alias("m"),
                     cumulative_score("c").alias("s"), cumulative_vote("c").alias("v")).first()
    assert r["e"] == 2.375 and r["m"] == [0.875, 0.375, 0.375, 0.125] and r["s"] == 1.75 and r["v"] == 1


def test_model_metrics_consistent_with_confusion(spark, sf001):
    cells = scoring_jobs.confusion_matrix(spark, sf001).groupBy("model").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("t") == F.col("p"), F.col("n"))).alias("hits"))
    got = {r["model"]: r for r in scoring_jobs.model_metrics(spark, sf001).collect()}
    for r in cells.collect():
        assert got[r["model"]]["rows"] == r["n"]
        assert got[r["model"]]["exact_accuracy"] == pytest.approx(r["hits"] / r["n"])


def test_model_agreement_symmetric_counts(spark, sf001):
    rows = scoring_jobs.model_agreement(spark, sf001).collect()
    assert rows and all(r["model_a"] < r["model_b"] and r["agree"] <= r["within_one"] <= r["posts"] for r in rows)


def test_quantiles_rise(spark, sf001):
    by = {}
    for r in scoring_jobs.approx_score_quantiles(spark, sf001).collect():
        by.setdefault(r["model"], []).append((r["q"], r["value"]))
    for vals in by.values():
        v = [x for _, x in sorted(vals)]
        assert v == sorted(v) and len(v) == 9
