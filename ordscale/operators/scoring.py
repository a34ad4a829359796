"""Decoding stored model scores and rating them against the clean corpus.

A scores table has one row per model and post with a ``score`` (NULL for
cumulative models), optional ``class_probs`` (K values) and optional
``cum_probs`` (K-1 values of P(y > t)).  Decoding is row-local; evaluation
joins the corpus once on ``post_id`` and aggregates confusion cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordscale.functions.scores import (
    clip_score,
    cumulative_score,
    cumulative_vote,
    label_by_thresholds,
    round_to_label,
    valid_score,
)
from ordscale.functions.times import month_start, parse_collected_at
from ordscale.operators import metrics
from ordscale.scale import DEFAULT_SCALE, Scale

CUMULATIVE = "cumulative"
CLIPPED_MODELS = ("ridge_emb", "ridge_tfidf")


def predicted_label(cumulative_model: str = CUMULATIVE, scale: Scale = DEFAULT_SCALE):
    """Rounded score, or the majority vote of the cumulative probabilities."""
    return F.when(F.col("model") == cumulative_model, cumulative_vote("cum_probs")).otherwise(
        round_to_label("score", scale)
    )


def calibration_score(cumulative_model: str = CUMULATIVE, clipped=CLIPPED_MODELS, scale: Scale = DEFAULT_SCALE):
    """The score thresholds are fitted on: clipped for ridge models, the monotone
    sum for cumulative ones, as stored otherwise."""
    return (
        F.when(F.col("model") == cumulative_model, cumulative_score("cum_probs"))
        .when(F.col("model").isin(*clipped), clip_score("score", scale))
        .otherwise(F.col("score"))
    )


def rated(scores: DataFrame, corpus: DataFrame, cumulative_model: str = CUMULATIVE) -> DataFrame:
    """Scores joined to corpus labels: model, post_id, t, p, source, collected_at, ..."""
    c = corpus.select("post_id", F.col("label").alias("t"), "source", "collected_at")
    return scores.join(c, "post_id", "inner").withColumn("p", predicted_label(cumulative_model))


def model_list(scores: DataFrame) -> list[str]:
    """Distinct model names in order, for outputs that have one table per model."""
    return sorted(r[0] for r in scores.select("model").distinct().collect() if r[0] is not None)


def score_distribution(scores: DataFrame, cumulative_model: str = CUMULATIVE, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """Quarter-point histogram of clipped scores; invalid scores in bin NULL."""
    top_bin = 4 * scale.high - 1
    clipped = clip_score("score", scale)
    # least() skips NULLs, so invalid scores are kept out explicitly.
    b = F.when(clipped.isNotNull(), F.least(F.floor(clipped * 4), F.lit(top_bin)) / 4.0)
    return (
        scores.filter(F.col("model") != cumulative_model)
        .groupBy("model", b.cast("double").alias("bin"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def approx_score_quantiles(scores: DataFrame, accuracy: int = 10_000, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """Deciles of clipped scores per model (rank error about 1/accuracy)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    ok = scores.filter(valid_score("score")).withColumn("s", clip_score("score", scale))
    agg = ok.groupBy("model").agg(F.percentile_approx("s", qs, accuracy).alias("v"))
    return agg.select(
        "model",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))),
    )


def model_agreement(scores: DataFrame, cumulative_model: str = CUMULATIVE) -> DataFrame:
    """Agreement of every model pair on the posts both labelled.

    Each post's labels are gathered (one per model) and paired on the spot; the
    pair counts combine map-side, so any number of models fits one plan.
    """
    labels = scores.select("post_id", "model", predicted_label(cumulative_model).alias("label")).dropna()
    posts = labels.groupBy("post_id").agg(F.collect_list(F.struct("model", "label")).alias("all"))
    first = posts.select("all", F.explode("all").alias("a"))
    later = F.filter("all", lambda x: x["model"] > F.col("a.model"))
    diff = F.col("b.label") - F.col("a.label")
    return (
        first.select("a", F.explode(later).alias("b"))
        .groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(diff == 0, 1)).alias("agree"),
            F.count(F.when(F.abs(diff) <= 1, 1)).alias("within_one"),
            F.avg(diff).alias("mean_diff"),
        )
    )


def error_pairs(cells: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` most frequent wrong (t, p) cells per model, with their share."""
    totals = Window.partitionBy("model")
    ranked = cells.withColumn("total", F.sum("n").over(totals)).filter((F.col("t") != F.col("p")) & (F.col("n") > 0))
    w = Window.partitionBy("model").orderBy(F.desc("n"), "t", "p")
    return (
        ranked.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("model", "rank", "t", "p", "n", (F.col("n") / F.col("total")).alias("share"))
    )


def monthly_metrics(rated_rows: DataFrame) -> DataFrame:
    month = month_start(parse_collected_at("collected_at"))
    m = metrics.evaluate(rated_rows.withColumn("month", month), by=["model", "month"])
    return m.select("model", "month", "rows", "exact_accuracy", "mae")


def rank_models(model_metrics: DataFrame) -> DataFrame:
    w = Window.orderBy(F.desc("exact_accuracy"), F.asc("mae"), F.asc("model"))
    return model_metrics.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "model",
        "exact_accuracy",
        "within_one_accuracy",
        "mae",
        "signed_bias",
        "macro_f1",
    )


def decoder_labels(scored: DataFrame, cuts: DataFrame, cumulative_model: str = CUMULATIVE) -> DataFrame:
    """Long table of (model, decoder, t, p): rounded, calibrated, and voted labels.

    ``cuts`` has one row per model with an array of cuts; it has one row per
    model, so it is broadcast.
    """
    is_cum = F.col("model") == cumulative_model
    rounded = F.when(is_cum, round_to_label(cumulative_score("cum_probs"))).otherwise(round_to_label("score"))
    calib_score = F.when(is_cum, cumulative_score("cum_probs")).otherwise(F.col("score"))
    withcuts = scored.join(F.broadcast(cuts.select("model", "cuts")), "model", "left")
    calibrated = F.when(F.col("cuts").isNotNull(), label_by_thresholds(calib_score, F.col("cuts")))
    voted = F.when(is_cum, cumulative_vote("cum_probs"))
    decs = F.array(
        F.struct(F.lit("rounded").alias("decoder"), rounded.alias("p")),
        F.struct(F.lit("calibrated").alias("decoder"), calibrated.alias("p")),
        F.struct(F.lit("voted").alias("decoder"), voted.alias("p")),
    )
    long = withcuts.select("model", "post_id", "t", F.inline(decs))
    return long.filter((F.col("decoder") != "voted") | (F.col("model") == cumulative_model))


def bin_by_edges(edges_by_group: dict, group: str = "model", score: str = "score") -> Column:
    """Bin index per row: how many of its group's sorted edges are <= its score.

    A binary search per row (NumPy, per Arrow batch) instead of comparing the
    row with every edge; the edges (groups x bins doubles) ship with the task.
    """
    arrays = {g: np.asarray(e, dtype=float) for g, e in edges_by_group.items()}

    @F.pandas_udf("int")
    def bins(g: pd.Series, s: pd.Series) -> pd.Series:
        out = np.zeros(len(s), dtype=np.int32)
        values = s.to_numpy(dtype=float)
        codes, groups = pd.factorize(g)
        for i, name in enumerate(groups):
            at = codes == i
            out[at] = np.searchsorted(arrays[name], values[at], side="right")
        return pd.Series(out)

    return bins(F.col(group), F.col(score))


def approximate_cuts(
    counts: np.ndarray, edges: list[float], k: int, lowest: float, highest: float
) -> tuple[list[float], int]:
    """Best K-1 cuts restricted to bin edges, from per-bin label counts.

    ``counts[b, y]`` counts rows of label y in bin b, where bin b holds scores
    in [edges[b-1], edges[b]).  Cut j is an edge, or lies below ``lowest`` /
    above ``highest`` for an empty run; a score equal to an edge falls in the
    upper run.
    """
    nb = counts.shape[0]
    prefix = np.vstack([np.zeros(k), np.cumsum(counts, axis=0)])  # (nb+1, k)
    best = np.full((k, nb + 1), -np.inf)
    back = np.zeros((k, nb + 1), dtype=np.int64)
    best[0] = prefix[:, 0]
    for j in range(1, k):
        # best[j][i] = max_{m <= i} best[j-1][m] + rows of label j in bins m..i-1
        vals = best[j - 1] - prefix[:, j]
        run = np.maximum.accumulate(vals)
        arg = np.zeros(nb + 1, dtype=np.int64)
        cur = 0
        for i in range(nb + 1):
            if vals[i] > vals[cur]:
                cur = i
            arg[i] = cur
        best[j] = run + prefix[:, j]
        back[j] = arg
    i = nb
    bounds = []
    for j in range(k - 1, 0, -1):
        m = int(back[j][i])
        bounds.append(m)
        i = m
    bounds.reverse()
    cut_values = []
    for m in bounds:
        if m <= 0:
            cut_values.append(float("-inf"))
        elif m >= nb:
            cut_values.append(float("inf"))
        else:
            cut_values.append(float(edges[m - 1]))
    fixed = [lowest - 1.0 if c == float("-inf") else highest + 1.0 if c == float("inf") else c for c in cut_values]
    return fixed, int(best[k - 1][nb])
