"""Posts that share an id, prediction files with repeated rows, labels that never occur.

All rows are made up for the tests.
"""

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ordscale.operators import calibration, features, models, scoring
from ordscale.plans.scoring_jobs import validate_predictions


def test_terms_of_posts_with_one_id_are_counted_apart(spark):
    rows = [(1, "good good day", 3), (1, "bad day", 1), (2, "good night", 3)]
    corpus = spark.createDataFrame(rows, "post_id long, text string, label int")
    counts = features.term_counts(corpus)
    df = {r["term"]: (r["df"], r["total"]) for r in features.fit_vocabulary(counts, 3, 1, 1.0).collect()}
    assert df["day"] == (2, 2) and df["good"] == (2, 3)
    norms = features.tfidf_long(counts, features.fit_vocabulary(counts, 3, 1, 1.0)).agg(F.sum(F.col("weight") ** 2))
    assert abs(norms.first()[0] - 3) < 1e-9
    top = {(r["label"], r["term"]): (r["posts"], r["share"]) for r in features.top_terms_per_class(corpus).collect()}
    assert top == {(3, "good"): (2, 1.0), (3, "day"): (1, 0.5), (3, "night"): (1, 0.5), (1, "bad"): (1, 1.0), (1, "day"): (1, 1.0)}


def test_a_repeated_row_does_not_hide_a_missing_one(spark):
    posts = spark.createDataFrame([(0, 10), (1, 11), (2, 12)], "row_pos long, post_id long")
    file = [("f", 0, 10, 1), ("f", 0, 10, 1), ("f", 1, 11, 2)]
    preds = spark.createDataFrame(file, "submission string, row_pos long, post_id long, label int")
    got = {r["check"]: (r["passed"], r["bad_rows"]) for r in validate_predictions(preds, posts).collect()}
    assert got["ids_match"] == (False, 1) and got["row_count"] == (True, 0)


def test_thresholds_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    rows = [("m", float(s), int(i), int(y)) for s, i, y in zip(rng.integers(0, 8, 400) / 2, rng.integers(0, 40, 400), rng.integers(0, 5, 400))]
    df = spark.createDataFrame(rows, "model string, score double, post_id long, label int")
    runs = [calibration.fit_thresholds(df.repartition(n), partitions=p).orderBy("threshold").collect() for n, p in ((1, 2), (7, 5))]
    assert runs[0] == runs[1]


def test_a_label_that_never_occurs_is_never_predicted(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=300)
    y = np.digitize(x + rng.normal(size=300) / 3, [-1, 0, 0, 1])
    rows = [(Vectors.sparse(1, [0], [float(a)]), int(b)) for a, b in zip(x, y)]
    w, cuts = models.fit_immediate_threshold(spark.createDataFrame(rows, ["features", "label"]), 1, 5, max_iter=200, tol=1e-6)
    assert 2 not in y and (np.diff(cuts) >= 0).all() and cuts[1] == cuts[2]
    assert 2 not in (x[:, None] * w[0] >= cuts).sum(axis=1)


def test_many_models_agree(spark):
    scores = spark.range(2).select(F.col("id").alias("post_id"), F.explode(F.sequence(F.lit(1), F.lit(300))).alias("m"))
    scores = scores.select("post_id", F.format_string("m%03d", "m").alias("model"), (F.col("m") % 2).cast("double").alias("score"))
    got = scoring.model_agreement(scores.withColumn("cum_probs", F.lit(None).cast("array<double>")))
    assert got.count() == 300 * 299 // 2
    row = got.where("model_a = 'm001' and model_b = 'm002'").first()
    assert (row["posts"], row["agree"], row["within_one"], row["mean_diff"]) == (2, 0, 2, -1.0)
