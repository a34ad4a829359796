import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordscale.operators import features, models
from ordscale.plans import model_jobs


def test_leakage_check_passes(spark, sf001):
    got = {r["check"]: r["rows"] for r in model_jobs.split_leakage_check(spark, sf001).collect()}
    assert got["text_overlap"] == 0 and got["id_overlap"] == 0


def test_tfidf_example(spark):
    # Four short posts (made up for the test); 'the' is in every post.
    posts = [(1, "The good good film"), (2, "good film, the end"), (3, "good plot the"), (4, "the I bad")]
    df = spark.createDataFrame(posts, "post_id long, text string")
    counts = features.term_counts(df)
    vocab = features.fit_vocabulary(counts, 4, min_df=2)
    w = {(r["post_id"], r["term"]): r["weight"] for r in features.tfidf_long(counts, vocab).collect()}
    assert set(t for _, t in w) == {"film", "good", "good film"}
    assert w[(1, "film")] == pytest.approx(0.507742, abs=1e-6)
    assert w[(1, "good")] == pytest.approx(0.695986, abs=1e-6)
    assert w[(2, "good film")] == pytest.approx(0.613667, abs=1e-6)
    assert w[(3, "good")] == pytest.approx(1.0)
    assert not any(pid == 4 for pid, _ in w)
    # The vector form gives the same weights, and a zero vector for post 4.
    vecs = features.tfidf_vectors(df, features.Vocabulary.from_frame(vocab)).collect()
    terms = features.Vocabulary.from_frame(vocab).terms
    for r in vecs:
        for i, v in zip(r["features"].indices, r["features"].values):
            assert w[(r["post_id"], terms[i])] == pytest.approx(v)
        if r["post_id"] == 4:
            assert r["features"].numNonzeros() == 0


def test_tfidf_rows_are_unit(spark, sf001):
    w = model_jobs.tfidf_weights(spark, sf001)
    norms = w.groupBy("post_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in norms)


def test_ridge_gram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 5))
    y = x @ np.array([1.0, -2.0, 0.5, 0.0, 3.0]) + 0.7 + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(list(map(float, a)), float(b)) for a, b in zip(x, y)], "x array<double>, y double")
    w, b = models.gram(df, "x", "y").solve(1.0)
    xc = x - x.mean(0)
    w_np = np.linalg.solve(xc.T @ xc + np.eye(5), xc.T @ (y - y.mean()))
    assert np.allclose(w, w_np, atol=1e-9)
    assert b == pytest.approx(y.mean() - x.mean(0) @ w_np)


def test_penalised_logistic_matches_newton(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(200):
        v = rng.normal(size=3)
        rows.append((i, [float(a) for a in v], int(v[0] + rng.normal() > 0)))
    df = spark.createDataFrame(rows, "post_id long, x array<double>, label int")
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.linalg import SparseVector, VectorUDT

    sign = models.flip_sign()
    df = df.withColumn("_sign", sign)
    to_vec = F.udf(lambda x, s: SparseVector(4, [0, 1, 2, 3], [s * a for a in x] + [s]), VectorUDT())
    df = df.withColumn("features_signed", to_vec("x", "_sign"))
    c = 0.5
    problems = [(F.col("label") == 1, F.when(F.col("label") == 1, F.lit(2.0)).otherwise(F.lit(1.0)))]
    coef = models.fit_penalized_logistic(df, problems, c, 4, tol=1e-12)[0]
    x = np.array([r[1] + [1.0] for r in rows])
    t = np.array([r[2] for r in rows], dtype=float)
    sw = np.where(t == 1, 2.0, 1.0)
    w = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        g = w + c * x.T @ (sw * (p - t))
        h = np.eye(4) + c * (x.T * (sw * p * (1 - p))) @ x
        w -= np.linalg.solve(h, g)
    assert np.allclose(coef, w, rtol=1e-5, atol=1e-6)


def test_scoring_udfs_match_numpy(spark):
    from pyspark.ml.linalg import DenseVector, SparseVector

    rng = np.random.default_rng(5)
    coefs = rng.normal(size=(3, 7))  # 6 features and an intercept
    vecs = [SparseVector(6, [0, 4], [0.5, -2.0]), SparseVector(6, [], []), DenseVector(rng.normal(size=6)),
            None, SparseVector(6, [5], [3.0])]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vecs)], ["i", "v"])
    got = df.select(
        "i", models.margins_udf(coefs, 6)(F.col("v")).alias("m"), models.sparse_dot_udf(coefs[0, :6], 1.5)(F.col("v")).alias("d")
    ).orderBy("i").collect()
    for r, v in zip(got, vecs):
        if v is None:
            assert r["m"] is None and r["d"] is None
            continue
        x = v.toArray()
        assert np.allclose(r["m"], coefs[:, :6] @ x + coefs[:, 6], atol=1e-12)
        assert r["d"] == pytest.approx(coefs[0, :6] @ x + 1.5, abs=1e-12)


def test_term_counts_take_more_tasks_for_more_text(spark, monkeypatch):
    # Posts made up for the test, of about 20 characters each.
    posts = spark.range(1000).selectExpr("id as post_id", "concat('post number ', id, ' of many') as text")
    monkeypatch.setattr(features, "TEXT_BYTES_PER_TASK", 500)
    counts = features.term_counts(posts)
    assert counts.rdd.getNumPartitions() >= 40
    assert counts.count() == 9 * 990 + 7 * 10
