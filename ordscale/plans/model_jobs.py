"""Table-level jobs for splits, text features, embeddings and model fits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordscale.functions.scores import clip_score, label_by_thresholds
from ordscale.functions.scores import cumulative_targets as cumulative_target_array
from ordscale.functions.text import normalize_text
from ordscale.operators import calibration, embeddings, features, metrics, models, profiling, splits
from ordscale.operators.models import dense_score
from ordscale.plans.cleaning_jobs import CLEAN_CORPUS_CTE
from ordscale.plans.common import corpus
from ordscale.scale import DEFAULT_SCALE
from ordscale.session import materialize, run_folder
from ordscale.sources.tables import read_eval_posts, read_table

ALPHA_GRID = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0, 100.0)


def read_post_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embeddings.read_embeddings(read_table(spark, tables_dir, "post_embeddings"))


# --- splits -----------------------------------------------------------------


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.balanced_weights(corpus(spark, tables_dir))



# Reference SQL (DuckDB; needs html5_unescape registered, see cleaning_jobs).
BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH {CLEAN_CORPUS_CTE}
SELECT label, CAST(count(*) AS BIGINT) AS rows,
  (SELECT count(*) FROM corpus) / ((SELECT count(DISTINCT label) FROM corpus) * count(*)) AS weight
FROM corpus GROUP BY label
"""

def stratified_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = materialize(corpus(spark, tables_dir).select("post_id", "label"), spark, "corpus")
    return splits.holdout_split(c).select("post_id", "label", "split")


def three_way_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = materialize(corpus(spark, tables_dir).select("post_id", "label"), spark, "corpus")
    return splits.three_way_split(c).select("post_id", "label", "split")


def cumulative_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four rows per corpus post: t = 0..3 and target = 1 when the label exceeds t."""
    c = corpus(spark, tables_dir)
    return c.select("post_id", F.posexplode(cumulative_target_array("label")).alias("t", "target")).select(
        "post_id", F.col("t").cast("int"), F.col("target").cast("int")
    )


def split_leakage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = materialize(corpus(spark, tables_dir), spark, "corpus")
    return splits.leakage_check(materialize(splits.three_way_split(c), spark, "splits"))



CUMULATIVE_TARGETS_SQL = f"""
WITH {CLEAN_CORPUS_CTE}
SELECT post_id, CAST(c.t AS INTEGER) AS t, CAST(label > c.t AS INTEGER) AS target
FROM corpus CROSS JOIN range(4) AS c(t)
"""

# --- text features ------------------------------------------------------------


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = materialize(corpus(spark, tables_dir).select("post_id", "text"), spark, "corpus")
    return features.term_counts(c).drop("text_hash")


def _vocab(spark, tables_dir, min_df=3, max_terms=30_000):
    """The written corpus, its lazy per-post term counts and the vocabulary.

    The counts stay lazy: every use starts from the same hash partitioning of
    the written corpus by post id, which Spark shuffles once and reuses.
    """
    c = materialize(corpus(spark, tables_dir), spark, "corpus")
    counts = features.term_counts(c)
    return c, counts, features.fit_vocabulary(counts, c.count(), min_df=min_df, max_terms=max_terms)


def tfidf_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _vocab(spark, tables_dir)[2]


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The post-id partitioning of the counts carries through the broadcast
    # vocabulary join and the per-post norm: the corpus is shuffled once, and
    # the larger (post, term) rows are never shuffled or written.
    _, counts, vocab = _vocab(spark, tables_dir)
    return features.tfidf_long(counts, vocab)


def top_terms_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = materialize(corpus(spark, tables_dir).select("text", "label"), spark, "corpus")
    return features.top_terms_per_class(c)


# --- embeddings ---------------------------------------------------------------


def embedding_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = corpus(spark, tables_dir).select("post_id").distinct().withColumn("set", F.lit("corpus"))
    e = read_eval_posts(spark, tables_dir).select("post_id").distinct().withColumn("set", F.lit("eval"))
    return embeddings.coverage(c.unionByName(e), read_post_embeddings(spark, tables_dir)).select(
        "set", "encoder", "status", "posts"
    )


def class_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = embeddings.usable(corpus(spark, tables_dir), read_post_embeddings(spark, tables_dir))
    return embeddings.centroids(rows)


def embed_posts(spark: SparkSession, tables_dir: str, encoder_factory=None, batch_size: int = 32) -> DataFrame:
    """Embed every corpus and eval post in batches with a frozen encoder.

    Without an encoder factory a deterministic hashing encoder stands in (no
    pretrained weights ship with the library); pass a factory that loads a real
    sentence encoder on the workers to use one.
    """
    factory = encoder_factory or (lambda: features.hashing_encoder(embeddings.DIM))
    c = corpus(spark, tables_dir).select(F.lit("corpus").alias("set"), "post_id", "text")
    e = read_eval_posts(spark, tables_dir).select(
        F.lit("eval").alias("set"), "post_id", F.coalesce(normalize_text("text"), F.lit("")).alias("text")
    )
    return features.embed_texts(c.unionByName(e), factory, batch_size=batch_size).select("set", "post_id", "embedding")


# --- fits ---------------------------------------------------------------------


def ridge_fit(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    rows = embeddings.usable(corpus(spark, tables_dir), read_post_embeddings(spark, tables_dir))
    w, b = models.gram(rows, "x", "label").solve(alpha)
    data = [(i, float(v)) for i, v in enumerate(w)] + [(-1, float(b))]
    return spark.createDataFrame(data, "feature int, coefficient double")


def frozen_embedding_model(spark: SparkSession, tables_dir: str, alpha: float = 1.0):
    """Ridge weights over the whole corpus and exact cuts on its clipped scores."""
    rows = materialize(
        embeddings.usable(corpus(spark, tables_dir), read_post_embeddings(spark, tables_dir)), spark, "frozen"
    )
    w, b = models.gram(rows, "x", "label").solve(alpha)
    scored = rows.select("post_id", "label", clip_score(dense_score(w, b)).alias("score")).withColumn(
        "model", F.lit("ridge")
    )
    th = calibration.fit_thresholds(scored).orderBy("threshold").collect()
    return w, b, [r["value"] for r in th]


def score_corpus_posts(spark: SparkSession, tables_dir: str, w=None, b=None, cuts=None) -> DataFrame:
    """Label every corpus post with frozen weights and cuts (fitted on the corpus
    when not given); posts without a usable embedding get NULL."""
    if w is None:
        w, b, cuts = frozen_embedding_model(spark, tables_dir)
    emb = read_post_embeddings(spark, tables_dir)
    j = embeddings.with_embeddings(corpus(spark, tables_dir).select("post_id", "label"), emb)
    s = F.when(F.col("status") == "ok", clip_score(dense_score(w, b, "embedding")))
    return j.select("post_id", "label", s.alias("score"), label_by_thresholds(s, cuts).alias("predicted"))


def _tfidf_training(spark, tables_dir, min_df=3, max_terms=30_000):
    c, counts, vocab_df = _vocab(spark, tables_dir, min_df, max_terms)
    vocab = features.Vocabulary.from_frame(vocab_df)
    return c, vocab


def _signed_features(c: DataFrame, vocab, spark, name):
    df = c.withColumn("_sign", models.flip_sign())
    df = features.tfidf_vectors(df, vocab, out_col="features_signed", sign_col="_sign", extra=1)
    return materialize(df.select("post_id", "label", "_sign", "features_signed"), spark, name)


def _coef_rows(coefs: np.ndarray, vocab, key_name: str, key_value: int):
    out = []
    for i, v in enumerate(coefs[: vocab.size]):
        if abs(v) >= 1e-9:
            out.append((key_value, vocab.terms[i], float(v)))
    out.append((key_value, None, float(coefs[vocab.size])))
    return out


def ovr_logistic_fit(spark: SparkSession, tables_dir: str, c: float = 1.0, tol: float = 1e-9) -> DataFrame:
    """Class-balanced one-vs-rest L2 logistic coefficients over corpus TF-IDF."""
    corp, vocab = _tfidf_training(spark, tables_dir)
    feats = _signed_features(corp, vocab, spark, "ovr_features")
    weights = {r["label"]: r["weight"] for r in profiling.balanced_weights(corp).collect()}
    labels = sorted(weights)
    problems = [
        ((F.col("label") == k), F.when(F.col("label") == k, F.lit(weights[k])).otherwise(F.lit(1.0)))
        for k in labels
    ]
    coefs = models.fit_penalized_logistic(feats, problems, c, vocab.size + 1, tol=tol)
    out = []
    for i, k in enumerate(labels):
        out += _coef_rows(coefs[i], vocab, "label", k)
    return spark.createDataFrame(out, "label int, term string, coefficient double")


def cumulative_logistic_fit(spark: SparkSession, tables_dir: str, c: float = 2.0, tol: float = 1e-9) -> DataFrame:
    """Four balanced binary fits of P(rating > t), t = 0..3, over corpus TF-IDF (df >= 2, 50,000 terms)."""
    corp, vocab = _tfidf_training(spark, tables_dir, min_df=2, max_terms=50_000)
    feats = _signed_features(corp, vocab, spark, "cum_features")
    problems = cumulative_problems(feats)
    coefs = models.fit_penalized_logistic(feats, problems, c, vocab.size + 1, tol=tol)
    out = []
    for t in range(len(problems)):
        out += _coef_rows(coefs[t], vocab, "t", t)
    return spark.createDataFrame(out, "t int, term string, coefficient double")


def cumulative_problems(feats: DataFrame, k: int = DEFAULT_SCALE.k) -> list:
    """(target, weight) of the K-1 problems y > t, each balanced on both sides."""
    counts = {r["label"]: r["count"] for r in feats.groupBy("label").count().collect()}
    n = sum(counts.values())
    problems = []
    for t in range(k - 1):
        pos = sum(v for lab, v in counts.items() if lab > t)
        neg = n - pos
        target = F.col("label") > t
        wpos = n / (2.0 * pos) if pos else 0.0
        wneg = n / (2.0 * neg) if neg else 0.0
        problems.append((target, F.when(target, F.lit(wpos)).otherwise(F.lit(wneg))))
    return problems


def immediate_threshold_fit(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Weights and four cuts of the immediate-threshold ordinal model over corpus TF-IDF."""
    corp, vocab = _tfidf_training(spark, tables_dir)
    feats = materialize(features.tfidf_vectors(corp, vocab).select("post_id", "label", "features"), spark, "it")
    w, cuts = models.fit_immediate_threshold(feats, vocab.size, DEFAULT_SCALE.k, alpha)
    rows = [("weight", vocab.terms[i], float(v)) for i, v in enumerate(w) if abs(v) >= 1e-9]
    rows += [("cut", DEFAULT_SCALE.threshold_names[j], float(v)) for j, v in enumerate(cuts)]
    return spark.createDataFrame(rows, "kind string, name string, value double")


def class_probability_margins(spark: SparkSession, tables_dir: str, c: float = 1.0) -> DataFrame:
    """Per-class sigmoid probabilities of one-vs-rest margins, normalised, and the expected label."""
    from ordscale.plans import experiments

    ctx = experiments.Context.build(spark, tables_dir)
    return experiments.ovr_probabilities(ctx, ctx.split_rows(["train", "cal", "val"]), c=c)


def alpha_search(spark: SparkSession, tables_dir: str, grid=ALPHA_GRID) -> DataFrame:
    from ordscale.plans import experiments

    ctx = experiments.Context.build(spark, tables_dir)
    return experiments.search_alpha(ctx, grid)[0]
