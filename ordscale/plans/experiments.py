"""End-to-end rating experiments on shared, materialised splits.

Every experiment fits on the training rows only (calibration rows choose
thresholds or alpha; validation rows are only scored), and returns its
validation confusion counts, one row per (model, decoder) with a column for each
pair of true and predicted label.  All metrics derive from those.  Features are row-local
transforms of the corpus; fits are MLlib estimators or one Gram aggregate; the
driver only ever holds coefficients, cut points and the capped vocabulary.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordscale.functions.scores import (
    clip_score,
    cumulative_score,
    cumulative_vote,
    expected_label,
    label_by_thresholds,
    monotone_probs,
    round_to_label,
    sigmoid,
)
from ordscale.functions.text import normalize_text
from ordscale.operators import calibration, embeddings, features, metrics, models, profiling, scoring, splits
from ordscale.operators.models import dense_score
from ordscale.plans.common import corpus
from ordscale.plans.model_jobs import cumulative_problems
from ordscale.scale import DEFAULT_SCALE
from ordscale.session import materialize, run_folder
from ordscale.sources.sinks import write_table
from ordscale.sources.tables import read_eval_posts, read_table

K = DEFAULT_SCALE.k
RUN = ["model", "decoder"]
METRIC_COLUMNS = ["model", "decoder", "rows", "exact_accuracy", "within_one_accuracy", "mae", "signed_bias", "macro_f1"]
ALPHA_GRID = (0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0, 100.0)


@dataclass
class Context:
    spark: SparkSession
    tables_dir: str
    rows: DataFrame  # corpus with split column, materialised
    out: str
    fit_tol: float = 1e-6
    vocabularies: dict = field(default_factory=dict)
    text_coefs: np.ndarray | None = None
    cuts: dict = field(default_factory=dict)  # fitted cuts by model

    @classmethod
    def build(cls, spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> "Context":
        out = out_dir or run_folder(spark, "experiments")
        c = materialize(corpus(spark, tables_dir), spark, "exp_corpus")
        rows = materialize(splits.three_way_split(c), spark, "exp_splits")
        return cls(spark, tables_dir, rows, out)

    @cached_property
    def posts(self) -> DataFrame:
        """The posts to rate: row_pos, post_id, text (cleaned, NULL as '').  Opened on first use."""
        return read_eval_posts(self.spark, self.tables_dir).select(
            "row_pos", "post_id", F.coalesce(normalize_text("text"), F.lit("")).alias("text")
        )

    @cached_property
    def emb(self) -> DataFrame:
        """The ready embeddings, opened on first use."""
        return embeddings.read_embeddings(read_table(self.spark, self.tables_dir, "post_embeddings"))

    def split_rows(self, names: list[str]) -> DataFrame:
        return self.rows.filter(F.col("split").isin(*names))

    def vocabulary(self, names: list[str], min_df: int = 3, max_terms: int = 30_000) -> features.Vocabulary:
        """The TF-IDF vocabulary of these splits, fitted once per run and shared
        by every experiment that trains on the same rows."""
        key = (tuple(names), min_df, max_terms)
        if key not in self.vocabularies:
            self.vocabularies[key] = fit_vocab(self.split_rows(names), min_df, max_terms)
        return self.vocabularies[key]

    def with_text_labels(self, posts: DataFrame) -> DataFrame:
        """Add ``text_label``, the rating of the baseline model.  It is fitted once per
        run and also rates the posts that have no usable embedding."""
        vocab = self.vocabulary(["train", "cal"])
        if self.text_coefs is None:
            self.text_coefs = fit_ovr(self.spark, self.split_rows(["train", "cal"]), vocab, tol=self.fit_tol)
        return with_text_labels(posts, vocab, self.text_coefs)


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent experiments from a few driver threads.

    Each fit is a chain of small Spark jobs (one per solver iteration) whose
    stages rarely fill the cluster; submitting independent fits side by side
    lets the scheduler interleave their tasks.  Returns each task's result
    under its name; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _counts(labelled: DataFrame, model: str) -> DataFrame:
    """labelled: decoder, t, p -> this model's confusion counts per decoder."""
    return metrics.confusion_wide(labelled.withColumn("model", F.lit(model)), by=RUN)


def metric_rows(counts: DataFrame) -> DataFrame:
    """The metrics of every model and decoder, from their confusion counts."""
    return metrics.metrics_from_wide(counts, RUN).select(*METRIC_COLUMNS)


# --- one-vs-rest logistic -----------------------------------------------------------


def fit_vocab(train: DataFrame, min_df=3, max_terms=30_000) -> features.Vocabulary:
    counts = features.term_counts(train)
    return features.Vocabulary.from_frame(features.fit_vocabulary(counts, train.count(), min_df, 0.95, max_terms))


def fit_ovr(
    spark: SparkSession, train: DataFrame, vocab: features.Vocabulary, c: float = 1.0, tol: float = 1e-6
) -> np.ndarray:
    """(K, size + 1) coefficients (last column the penalised intercept)."""
    df = train.withColumn("_sign", models.flip_sign())
    df = features.tfidf_vectors(df, vocab, out_col="features_signed", sign_col="_sign", extra=1)
    feats = materialize(df.select("post_id", "label", "_sign", "features_signed"), spark, "ovr")
    weights = {r["label"]: r["weight"] for r in profiling.balanced_weights(train).collect()}
    present = sorted(weights)
    problems = [
        ((F.col("label") == k), F.when(F.col("label") == k, F.lit(weights[k])).otherwise(F.lit(1.0)))
        for k in present
    ]
    fitted = models.fit_penalized_logistic(feats, problems, c, vocab.size + 1, tol=tol)
    coefs = np.zeros((K, vocab.size + 1))
    coefs[:, vocab.size] = -1e9  # an absent class is never predicted
    for i, k in enumerate(present):
        coefs[k] = fitted[i]
    return coefs


def with_margins(df: DataFrame, vocab: features.Vocabulary, coefs: np.ndarray) -> DataFrame:
    v = features.tfidf_vectors(df, vocab)
    return v.withColumn("margins", models.margins_udf(coefs, vocab.size)(F.col("features"))).drop("features")


def argmax_label():
    m = F.col("margins")
    return (F.array_position(m, F.array_max(m)) - 1).cast("int")


def with_text_labels(posts: DataFrame, vocab: features.Vocabulary, coefs: np.ndarray) -> DataFrame:
    return with_margins(posts, vocab, coefs).withColumn("text_label", argmax_label()).drop("margins")


def ovr_probabilities(ctx: Context, rows: DataFrame, c: float = 1.0) -> DataFrame:
    train = ctx.split_rows(["train"])
    vocab = ctx.vocabulary(["train"])
    coefs = fit_ovr(ctx.spark, train, vocab, c, ctx.fit_tol)
    m = with_margins(rows, vocab, coefs)
    sig = F.transform("margins", lambda x: sigmoid(x))
    total = F.aggregate(sig, F.lit(0.0), lambda a, x: a + x)
    probs = F.transform(sig, lambda x: x / total)
    return m.select("post_id", "label", "split", "margins", probs.alias("probs")).withColumn(
        "expected", expected_label("probs")
    )


def run_baseline(ctx: Context) -> tuple[DataFrame, DataFrame]:
    """TF-IDF + class-balanced one-vs-rest logistic on train+cal; validation counts
    and a function that labels the posts to rate (row_pos, post_id, label)."""
    val = ctx.with_text_labels(ctx.split_rows(["val"]))
    m = _counts(val.select(F.lit("argmax").alias("decoder"), F.col("label").alias("t"), F.col("text_label").alias("p")),
                 "tfidf_logistic_baseline")
    return m, lambda: ctx.with_text_labels(ctx.posts).select("row_pos", "post_id", F.col("text_label").alias("label"))


def _calibrated(ctx: Context, cal: DataFrame, val: DataFrame, score_col: str, model: str) -> DataFrame:
    """Rounded and calibrated decoders of one score column; cuts fitted on cal."""
    th = calibration.fit_thresholds(cal.select(F.lit(model).alias("model"), "post_id",
                                               F.col(score_col).alias("score"), "label"))
    cuts = ctx.cuts[model] = [r["value"] for r in th.orderBy("threshold").collect()]
    lab = val.select(
        F.col("label").alias("t"),
        round_to_label(score_col).alias("p_round"),
        label_by_thresholds(score_col, cuts).alias("p_cal"),
    )
    long = lab.select("t", F.inline(F.array(
        F.struct(F.lit("rounded").alias("decoder"), F.col("p_round").alias("p")),
        F.struct(F.lit("calibrated").alias("decoder"), F.col("p_cal").alias("p")),
    )))
    return _counts(long, model)


def run_expected_value(ctx: Context, c: float = 1.0) -> DataFrame:
    rows = ovr_probabilities(ctx, ctx.split_rows(["cal", "val"]), c)
    rows = materialize(rows, ctx.spark, "ev_scores")
    return _calibrated(ctx, rows.filter(F.col("split") == "cal"), rows.filter(F.col("split") == "val"),
                       "expected", "expected_value")


def run_tfidf_ridge(ctx: Context, alpha: float = 1.0) -> DataFrame:
    train = ctx.split_rows(["train"])
    vocab = ctx.vocabulary(["train"])
    feats = materialize(features.tfidf_vectors(train, vocab).select("label", "features"), ctx.spark, "ridge_tfidf")
    model = models.fit_sparse_ridge(feats, alpha)
    w = model.coefficients.toArray()
    b = model.intercept
    dot = models.sparse_dot_udf(w, b)
    scored = features.tfidf_vectors(ctx.split_rows(["cal", "val"]), vocab).withColumn(
        "score", clip_score(dot(F.col("features")))
    ).drop("features")
    scored = materialize(scored, ctx.spark, "ridge_tfidf_scores")
    return _calibrated(ctx, scored.filter(F.col("split") == "cal"), scored.filter(F.col("split") == "val"),
                       "score", "tfidf_ridge")


def run_ordinal_logistic(ctx: Context, alpha: float = 1.0) -> DataFrame:
    train = ctx.split_rows(["train"])
    vocab = ctx.vocabulary(["train"])
    feats = materialize(features.tfidf_vectors(train, vocab).select("label", "features"), ctx.spark, "it_train")
    w, cuts = models.fit_immediate_threshold(feats, vocab.size, K, alpha, tol=ctx.fit_tol)
    dot = models.sparse_dot_udf(w)
    val = features.tfidf_vectors(ctx.split_rows(["val"]), vocab).withColumn("m", dot(F.col("features")))
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    p = F.size(F.filter(arr, lambda t: t < F.col("m"))).cast("int")
    return _counts(val.select(F.lit("direct").alias("decoder"), F.col("label").alias("t"), p.alias("p")),
                    "ordinal_logistic")


def run_cumulative(ctx: Context, c: float = 2.0) -> DataFrame:
    train = ctx.split_rows(["train"])
    vocab = ctx.vocabulary(["train"], min_df=2, max_terms=50_000)
    df = train.withColumn("_sign", models.flip_sign())
    df = features.tfidf_vectors(df, vocab, out_col="features_signed", sign_col="_sign", extra=1)
    feats = materialize(df.select("post_id", "label", "_sign", "features_signed"), ctx.spark, "cum")
    coefs = models.fit_penalized_logistic(feats, cumulative_problems(feats), c, vocab.size + 1, tol=ctx.fit_tol)
    m = with_margins(ctx.split_rows(["cal", "val"]), vocab, coefs)
    m = m.withColumn("cum_probs", F.transform("margins", lambda x: sigmoid(x)))
    m = m.withColumn("score", cumulative_score("cum_probs")).withColumn("vote", cumulative_vote("cum_probs"))
    m = materialize(m.drop("margins"), ctx.spark, "cum_scores")
    out = _calibrated(ctx, m.filter(F.col("split") == "cal"), m.filter(F.col("split") == "val"), "score",
                      "cumulative_binary")
    voted = _counts(m.filter(F.col("split") == "val").select(
        F.lit("voted").alias("decoder"), F.col("label").alias("t"), F.col("vote").alias("p")), "cumulative_binary")
    return out.unionByName(voted)


# --- embedding ridge -----------------------------------------------------------------


def search_alpha(ctx: Context, grid=ALPHA_GRID):
    """Fit ridge on train embeddings for every alpha from one Gram aggregate, then
    clip, calibrate and measure on the calibration rows, all alphas in one pass.

    Returns (alpha table, best alpha, weights, intercept, cuts)."""
    usable = embeddings.usable(ctx.rows, ctx.emb)
    train = usable.filter(F.col("split") == "train")
    g = models.gram(train, "x", "label")
    fits = [g.solve(a) for a in grid]
    cal = usable.filter(F.col("split") == "cal")
    scores = F.array(*[clip_score(dense_score(w, b)) for w, b in fits])
    long = cal.select("post_id", "label", F.posexplode(scores).alias("ai", "score"))
    long = materialize(long, ctx.spark, "alpha_scores")
    th = calibration.fit_thresholds(long.withColumn("g", F.col("ai").cast("string")), group="g")
    cuts = calibration.cuts_by_group(th, "g").select(F.col("g").cast("int").alias("ai"), "cuts")
    lab = long.join(F.broadcast(cuts), "ai").withColumn("p", label_by_thresholds("score", F.col("cuts")))
    agg = lab.groupBy("ai").agg(
        F.avg((F.col("p") == F.col("label")).cast("double")).alias("cal_exact_accuracy"),
        F.avg(F.abs(F.col("p") - F.col("label")).cast("double")).alias("cal_mae"),
    ).collect()
    res = sorted(((r["ai"], r["cal_exact_accuracy"], r["cal_mae"]) for r in agg), key=lambda t: (-t[1], t[2], t[0]))
    best = res[0][0]
    cut_map = {r["ai"]: r["cuts"] for r in cuts.collect()}
    table = ctx.spark.createDataFrame(
        [(float(grid[ai]), float(acc), float(mae), ai == best) for ai, acc, mae in sorted(res)],
        "alpha double, cal_exact_accuracy double, cal_mae double, selected boolean",
    )
    w, b = fits[best]
    return table, float(grid[best]), w, b, list(cut_map[best])


def run_embedding_ridge(ctx: Context, grid=ALPHA_GRID, name: str = "embedding_ridge"):
    """Validation counts (rounded and calibrated), a function that labels the posts to rate, and the alpha table.

    Posts without a usable embedding get the baseline's rating, in both, so that
    all experiments are measured on the same rows and every post has a label.
    """
    table, alpha, w, b, cuts = search_alpha(ctx, grid)
    ctx.cuts[name] = cuts
    val = embeddings.with_embeddings(ctx.with_text_labels(ctx.split_rows(["val"])), ctx.emb)
    s = F.when(F.col("status") == "ok", clip_score(dense_score(w, b, "embedding")))
    long = val.select(F.col("label").alias("t"), F.inline(F.array(*(
        F.struct(F.lit(decoder).alias("decoder"), F.coalesce(p, "text_label").alias("p"))
        for decoder, p in (("rounded", round_to_label(s)), ("calibrated", label_by_thresholds(s, cuts)))
    ))))
    m = _counts(long, name)
    return m, lambda: rated_posts(ctx, w, b, cuts), table


def rated_posts(ctx: Context, w, b, cuts) -> DataFrame:
    """A label for every post to rate: by the text model where no embedding is usable."""
    posts = score_posts(ctx.with_text_labels(ctx.posts), ctx.emb, w, b, cuts)
    return posts.select("row_pos", "post_id", F.coalesce("label", "text_label").alias("label"))


def score_posts(posts: DataFrame, emb: DataFrame, w, b, cuts) -> DataFrame:
    """``posts`` with ``label``; no usable embedding gives NULL."""
    j = embeddings.with_embeddings(posts, emb)
    s = F.when(F.col("status") == "ok", clip_score(dense_score(w, b, "embedding")))
    return j.select(*posts.columns, label_by_thresholds(s, cuts).alias("label"))


def run_all(ctx: Context) -> dict:
    """Run the seven experiments on the shared splits; each one's result under its name."""
    # The three TF-IDF vocabularies and the text model are shared; fit them before the threads start.
    for names, min_df, max_terms in [(["train", "cal"], 3, 30_000), (["train"], 3, 30_000), (["train"], 2, 50_000)]:
        ctx.vocabulary(names, min_df, max_terms)
    ctx.with_text_labels(ctx.rows)
    return run_concurrently({
        "baseline": lambda: run_baseline(ctx),
        "ordinal": lambda: run_ordinal_logistic(ctx),
        "expected": lambda: run_expected_value(ctx),
        "ridge": lambda: run_tfidf_ridge(ctx),
        "cumulative": lambda: run_cumulative(ctx),
        "fixed": lambda: run_embedding_ridge(ctx, grid=(1.0,), name="embedding_ridge_fixed_alpha"),
        "searched": lambda: run_embedding_ridge(ctx, name="embedding_ridge_alpha_search"),
    })


def all_counts(done: dict, ctx: Context) -> DataFrame:
    """The confusion counts of all experiments in one written table."""
    parts = [r[0] if isinstance(r, tuple) else r for r in done.values()]
    return materialize(reduce(DataFrame.unionByName, parts), ctx.spark, "exp_counts")


def write_reports(ctx: Context, counts: DataFrame, alphas: DataFrame) -> None:
    """Write what the experiments of a run found, one table of each kind for all models and decoders.

    ``metrics``, ``per_class_f1`` and ``confusion_matrix`` are partitioned by
    model, so that each experiment's report is a folder of its own;
    ``thresholds`` holds the cuts of every calibrated model.
    """
    names = DEFAULT_SCALE.threshold_names
    cuts = [(m, n, float(v)) for m, values in sorted(ctx.cuts.items()) for n, v in zip(names, values)]
    for name, table in {
        "metrics": metric_rows(counts),
        "per_class_f1": metrics.per_class_f1_from_wide(counts, RUN),
        "confusion_matrix": metrics.confusion_long(counts, RUN),
        "thresholds": ctx.spark.createDataFrame(cuts, "model string, threshold string, value double"),
    }.items():
        table.repartition("model").write.partitionBy("model").parquet(f"{ctx.out}/reports/{name}")
    write_table(alphas, f"{ctx.out}/embedding_ridge_alpha_search", order_by=["alpha"])


def compare(rows: DataFrame) -> DataFrame:
    """Stack metric rows, best exact accuracy first (then MAE, model, decoder)."""
    return rows.orderBy(F.desc("exact_accuracy"), F.asc("mae"), F.asc("model"), F.asc("decoder"))
