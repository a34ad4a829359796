"""Table-level jobs over stored model scores, submissions and eval posts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordscale.functions.scores import (
    argmax_index,
    clamp_label,
    clip_score,
    cumulative_score,
    cumulative_vote,
    expected_label,
    label_by_thresholds,
    monotone_probs,
    normalize_probs,
    round_to_label,
    valid_score,
)
from ordscale.functions.times import month_start, parse_collected_at
from ordscale.operators import calibration, metrics, scoring
from ordscale.operators.ordering import numbered
from ordscale.operators.scoring import CUMULATIVE
from ordscale.plans.cleaning_jobs import CLEAN_CORPUS_CTE
from ordscale.plans.common import corpus
from ordscale.plans.profiling_jobs import parsed_time_sql
from ordscale.scale import DEFAULT_SCALE
from ordscale.session import materialize, run_folder
from ordscale.sources.sinks import read_in_file_order, write_predictions, write_table
from ordscale.sources.tables import read_eval_posts, read_table

# Cuts used when a caller names none: a repeated cut, so that the empty class
# between equal cuts is exercised.
DEFAULT_CUTS = (1.0, 1.0, 2.0, 3.0)


def read_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "model_scores")
    return df.select(
        F.col("model").cast("string"),
        F.col("post_id").cast("bigint"),
        F.col("score").cast("double"),
        F.col("class_probs").cast("array<double>"),
        F.col("cum_probs").cast("array<double>"),
    )


def read_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "submissions")
    return df.select(
        F.col("submission").cast("string"),
        F.col("row_pos").cast("bigint"),
        F.col("post_id").cast("bigint"),
        F.col("label").cast("int"),
    )


def _rated(spark, tables_dir, corpus_df=None):
    c = corpus(spark, tables_dir) if corpus_df is None else corpus_df
    return scoring.rated(read_scores(spark, tables_dir), c)


def _shared_corpus(spark, tables_dir):
    """The corpus written once, for jobs that read it in several passes."""
    return materialize(corpus(spark, tables_dir), spark, "corpus")


# --- row-local decoders ----------------------------------------------------


def clip_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_scores(spark, tables_dir).select("model", "post_id", clip_score("score").alias("score_clipped"))


def round_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_scores(spark, tables_dir).filter(F.col("model") != CUMULATIVE)
    return s.select("model", "post_id", round_to_label("score").alias("label"))


def threshold_labels(spark: SparkSession, tables_dir: str, cuts=DEFAULT_CUTS) -> DataFrame:
    s = read_scores(spark, tables_dir).filter(F.col("model") != CUMULATIVE)
    return s.select("model", "post_id", label_by_thresholds("score", list(cuts)).alias("label"))


def expected_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_scores(spark, tables_dir).filter(F.col("class_probs").isNotNull())
    e = expected_label("class_probs")
    return s.select("model", "post_id", e.alias("expected"), round_to_label(e).alias("label"))


def cumulative_decoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_scores(spark, tables_dir).filter(F.col("cum_probs").isNotNull())
    sc = cumulative_score("cum_probs")
    return s.select(
        "model",
        "post_id",
        monotone_probs("cum_probs").alias("monotone"),
        sc.alias("score"),
        round_to_label(sc).alias("label_round"),
        cumulative_vote("cum_probs").alias("label_vote"),
    )


def normalize_class_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_scores(spark, tables_dir).filter(F.col("class_probs").isNotNull())
    probs = normalize_probs("class_probs")
    return s.select("model", "post_id", probs.alias("probs"), argmax_index(probs).alias("argmax"))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_distribution(read_scores(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.approx_score_quantiles(read_scores(spark, tables_dir))


# --- evaluation against the corpus -----------------------------------------


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_rated(spark, tables_dir))


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.evaluate(_rated(spark, tables_dir))


def per_class_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.per_class_f1(_rated(spark, tables_dir))


def metrics_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.evaluate(_rated(spark, tables_dir), by=["model", "source"])


def monthly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.monthly_metrics(_rated(spark, tables_dir))


def error_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.error_pairs(metrics.confusion_matrix(_rated(spark, tables_dir)))


def model_comparison(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All models' metrics ranked by exact accuracy, then MAE, then name; written out."""
    ranked = scoring.rank_models(metrics.evaluate(_rated(spark, tables_dir)))
    path = f"{out_dir or run_folder(spark, 'comparison')}/model_comparison"
    write_table(ranked, path, order_by=["rank"])
    return spark.read.parquet(path)


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_scores(spark, tables_dir)
    return scoring.model_agreement(s)


def write_metric_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``<model>_metrics``, ``<model>_per_class_f1`` and ``<model>_confusion_matrix``.

    The confusion cells of all models come from one aggregate, written once;
    the per-model reports are small projections of it.
    """
    out = out_dir or run_folder(spark, "reports")
    wide_path = f"{out}/_confusion_wide"
    metrics.confusion_wide(_rated(spark, tables_dir)).write.mode("overwrite").parquet(wide_path)
    wide = spark.read.parquet(wide_path)
    for m in scoring.model_list(wide):
        one = wide.filter(F.col("model") == m)
        write_table(metrics.metrics_from_wide(one).drop("rows"), f"{out}/{m}_metrics")
        write_table(metrics.per_class_f1_from_wide(one).drop("model"), f"{out}/{m}_per_class_f1", order_by=["label"])
        write_table(metrics.confusion_table(metrics.confusion_long(one)), f"{out}/{m}_confusion_matrix")
    return metrics.confusion_long(wide)


# --- calibration ------------------------------------------------------------


def calibration_rows(spark: SparkSession, tables_dir: str, corpus_df: DataFrame | None = None) -> DataFrame:
    """Scores to fit thresholds on, joined to corpus labels; invalid scores dropped."""
    s = read_scores(spark, tables_dir).withColumn("cal_score", scoring.calibration_score())
    c = (corpus(spark, tables_dir) if corpus_df is None else corpus_df).select("post_id", "label", "collected_at")
    return (
        s.join(c, "post_id")
        .select("model", "post_id", F.col("cal_score").alias("score"), "label", "collected_at")
        .filter(valid_score("score"))
    )


def fit_thresholds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact best cuts per model; also writes a ``<model>_thresholds`` table each."""
    rows = calibration_rows(spark, tables_dir)
    th = calibration.fit_thresholds(rows)
    out = out_dir or run_folder(spark, "thresholds")
    th.write.mode("overwrite").parquet(f"{out}/_all_thresholds")
    th = spark.read.parquet(f"{out}/_all_thresholds")
    for m in scoring.model_list(th):
        write_table(th.filter(F.col("model") == m).select("threshold", "value"), f"{out}/{m}_thresholds",
                    order_by=["threshold"])
    return th


def calibrated_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = materialize(calibration_rows(spark, tables_dir), spark, "calibration_rows")
    cuts = calibration.cuts_by_group(calibration.fit_thresholds(rows))
    j = rows.join(F.broadcast(cuts), "model")
    p = label_by_thresholds("score", F.col("cuts"))
    return j.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(p == F.col("label"), 1).otherwise(0)).cast("bigint").alias("correct"),
        F.max("search_correct").alias("search_correct"),
    ).withColumn("exact_accuracy", F.col("correct") / F.col("rows"))


def backtest_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How monthly recalibration would have done: each month rated with cuts from all earlier ones.

    One row per model and month that has earlier rows, beside the accuracy and
    mean absolute error of plain rounding.  Posts without a readable collection
    time take no part.
    """
    rows = calibration_rows(spark, tables_dir)
    rows = rows.withColumn("month", F.unix_date(month_start(parse_collected_at("collected_at")))).filter("month is not null")
    rows = materialize(rows.drop("collected_at"), spark, "backtest")
    cuts = calibration.cuts_by_group(calibration.fit_thresholds(rows, period="month"), "model", "month")
    error, rounded = (
        F.abs(p - F.col("label")) for p in (label_by_thresholds("score", F.col("cuts")), round_to_label("score"))
    )
    # One row per model and month: the cuts may be broadcast, and one window holds a model's months.
    monthly = rows.join(F.broadcast(cuts), ["model", "month"], "left").groupBy("model", "month").agg(
        F.count("*").alias("rows"),
        F.avg((error == 0).cast("double")).alias("calibrated_accuracy"),
        F.avg((rounded == 0).cast("double")).alias("rounded_accuracy"),
        F.avg(error).alias("calibrated_mae"),
        F.avg(rounded).alias("rounded_mae"),
    )
    earlier = Window.partitionBy("model").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return monthly.withColumn("fit_rows", F.sum("rows").over(earlier)).filter("fit_rows > 0").select(
        "model",
        F.date_from_unix_date(F.col("month").cast("int")).alias("month"),
        "fit_rows",
        "rows",
        "calibrated_accuracy",
        "rounded_accuracy",
        "calibrated_mae",
        "rounded_mae",
    )


def approx_thresholds(spark: SparkSession, tables_dir: str, bins: int = 2000) -> DataFrame:
    """Cuts from per-bin label counts over approximate quantile edges.

    One pass finds ``bins`` approximate quantiles per model, one pass counts
    labels per (model, bin), the driver searches the bins (bins x K numbers),
    and one pass counts the rows the cuts decode correctly.  With bins of at
    most n/400 rows each, moving each of the K-1 optimal cuts to the nearest
    edge loses at most 1% of the rows.
    """
    k = DEFAULT_SCALE.k
    rows = materialize(calibration_rows(spark, tables_dir), spark, "approx_cuts")
    qs = [i / bins for i in range(1, bins)]
    edges_df = rows.groupBy("model").agg(
        F.percentile_approx("score", qs, 20 * bins).alias("edges"),
        F.min("score").alias("lo"),
        F.max("score").alias("hi"),
    )
    edges_df = edges_df.select("model", F.array_sort(F.array_distinct("edges")).alias("edges"), "lo", "hi")
    info = {r["model"]: (r["edges"], r["lo"], r["hi"]) for r in edges_df.collect()}
    binned = rows.withColumn("bin", scoring.bin_by_edges({m: v[0] for m, v in info.items()}))
    counts = binned.groupBy("model", "bin", "label").agg(F.count(F.lit(1)).alias("n")).collect()
    table = {}
    for r in counts:
        table.setdefault(r["model"], []).append((r["bin"], r["label"], r["n"]))
    out = []
    for m, cells in table.items():
        edges, lo, hi = info[m]
        mat = np.zeros((len(edges) + 1, k))
        for b, y, n in cells:
            mat[b, y] += n
        cuts, _ = scoring.approximate_cuts(mat, edges, k, lo, hi)
        out.append((m, [float(c) for c in cuts]))
    cuts_df = spark.createDataFrame(out, "model string, cuts array<double>")
    p = label_by_thresholds("score", F.col("cuts"))
    res = (
        rows.join(F.broadcast(cuts_df), "model")
        .groupBy("model", "cuts")
        .agg(F.sum(F.when(p == F.col("label"), 1).otherwise(0)).cast("bigint").alias("correct"))
    )
    return res.select("model", "cuts", "correct")


def decoder_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded, calibrated (fitted cuts) and voted labels of every model, rated."""
    c = _shared_corpus(spark, tables_dir)
    cuts = calibration.cuts_by_group(calibration.fit_thresholds(calibration_rows(spark, tables_dir, c)))
    long = scoring.decoder_labels(_rated(spark, tables_dir, c), cuts)
    return metrics.evaluate(long, by=["model", "decoder"])


# --- submissions and prediction files --------------------------------------


def submission_label_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = read_submissions(spark, tables_dir)
    counts = s.groupBy("submission", "label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("submission")))


def validate_predictions(preds: DataFrame, posts: DataFrame, name_col: str = "submission") -> DataFrame:
    """Check prediction rows (name, row_pos, post_id, label) against the posts to rate.

    One join on row position; every check is a conditional count, so all
    faults of all files are reported at once.
    """
    k = DEFAULT_SCALE.k
    n_posts = posts.count()
    ev = posts.select("row_pos", F.col("post_id").alias("expected_id"), F.lit(True).alias("known"))
    j = preds.join(ev, "row_pos", "left")
    agg = j.groupBy(name_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col("post_id") == F.col("expected_id"), F.col("row_pos"))).alias("matched"),
        F.sum(F.when(F.col("known").isNull(), 1).otherwise(0)).alias("unknown"),
        F.sum(F.when(F.col("label").isNull(), 1).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("label").isNotNull() & ((F.col("label") < 0) | (F.col("label") >= k)), 1).otherwise(0))
        .alias("off_scale"),
    )
    diff = F.abs(F.col("rows") - F.lit(n_posts))
    ids_bad = (F.lit(n_posts) - F.col("matched")) + F.col("unknown")
    checks = F.array(
        F.struct(F.lit("row_count").alias("check"), (diff == 0).alias("passed"), diff.alias("bad_rows")),
        F.struct(F.lit("ids_match").alias("check"), (ids_bad == 0).alias("passed"), ids_bad.alias("bad_rows")),
        F.struct(
            F.lit("labels_present").alias("check"), (F.col("nulls") == 0).alias("passed"), F.col("nulls").alias("bad_rows")
        ),
        F.struct(
            F.lit("labels_in_range").alias("check"),
            (F.col("off_scale") == 0).alias("passed"),
            F.col("off_scale").alias("bad_rows"),
        ),
    )
    return agg.select(name_col, F.inline(checks)).withColumn("bad_rows", F.col("bad_rows").cast("bigint"))


def validate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_predictions(read_submissions(spark, tables_dir), read_eval_posts(spark, tables_dir))


def write_and_check_predictions(
    spark: SparkSession, labelled: DataFrame, posts: DataFrame, path: str, complete: bool = True
) -> DataFrame:
    """Write (row_pos, post_id, label) as an ordered CSV, re-read it by file
    position and validate it; raise if any check fails.  Returns the file.
    Posts may go without a label only if ``complete`` is false."""
    write_predictions(labelled, path)
    back = read_in_file_order(spark, path, "post_id bigint, label int")
    pos = numbered(posts.select("row_pos"), ["row_pos"], "file_pos")
    checked = back.join(pos, "file_pos", "left").withColumn("submission", F.lit(path))
    report = validate_predictions(checked.select("submission", "row_pos", "post_id", "label"), posts)
    failed = [r for r in report.collect() if not r["passed"] and (complete or r["check"] != "labels_present")]
    if failed:
        raise ValueError(f"prediction file {path} failed checks: {failed}")
    return back.orderBy("file_pos").select("post_id", "label")


def write_ordered_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              submission: str = "best") -> DataFrame:
    """The named submission as a prediction file for eval_posts in delivery order."""
    posts = read_eval_posts(spark, tables_dir)
    sub = read_submissions(spark, tables_dir).filter(F.col("submission") == submission)
    labelled = posts.select("row_pos", "post_id").join(
        sub.select("row_pos", F.col("label").alias("raw_label")), "row_pos", "left"
    ).select("row_pos", "post_id", clamp_label("raw_label").alias("label"))
    path = f"{out_dir or run_folder(spark, 'predictions')}/predictions_{submission}"
    return write_and_check_predictions(spark, labelled, posts, path, complete=False)


# --- Reference SQL (DuckDB dialect) over model_scores, submissions and
# eval_posts: independent statements of the row-level decoders and checks. ---

_VALID = "score IS NOT NULL AND NOT isnan(score)"

CLIP_SCORES_SQL = f"""
SELECT model, post_id,
  CASE WHEN {_VALID} THEN least(4.0, greatest(0.0, score)) END AS score_clipped
FROM model_scores
"""

ROUND_SCORES_SQL = f"""
SELECT model, post_id,
  CAST(CASE WHEN {_VALID} THEN least(4.0, greatest(0.0, round_even(score, 0))) END AS INTEGER) AS label
FROM model_scores WHERE model <> 'cumulative'
"""

THRESHOLD_LABELS_SQL = f"""
SELECT model, post_id,
  CAST(CASE WHEN {_VALID} THEN
    CAST(score >= 1.0 AS INTEGER) + CAST(score >= 1.0 AS INTEGER)
    + CAST(score >= 2.0 AS INTEGER) + CAST(score >= 3.0 AS INTEGER) END AS INTEGER) AS label
FROM model_scores WHERE model <> 'cumulative'
"""

EXPECTED_LABELS_SQL = """
WITH e AS (
  SELECT model, post_id,
    0 * class_probs[1] + 1 * class_probs[2] + 2 * class_probs[3] + 3 * class_probs[4]
      + 4 * class_probs[5] AS expected
  FROM model_scores WHERE class_probs IS NOT NULL
)
SELECT model, post_id, expected,
  CAST(CASE WHEN expected IS NOT NULL AND NOT isnan(expected)
            THEN least(4.0, greatest(0.0, round_even(expected, 0))) END AS INTEGER) AS label
FROM e
"""

CUMULATIVE_DECODING_SQL = """
WITH m AS (
  SELECT model, post_id,
    [cum_probs[1], least(cum_probs[1], cum_probs[2]),
     least(cum_probs[1], cum_probs[2], cum_probs[3]),
     least(cum_probs[1], cum_probs[2], cum_probs[3], cum_probs[4])] AS monotone
  FROM model_scores WHERE cum_probs IS NOT NULL
), s AS (
  SELECT *, monotone[1] + monotone[2] + monotone[3] + monotone[4] AS score FROM m
)
SELECT model, post_id, monotone, score,
  CAST(CASE WHEN score IS NOT NULL AND NOT isnan(score)
            THEN least(4.0, greatest(0.0, round_even(score, 0))) END AS INTEGER) AS label_round,
  CAST(CAST(monotone[1] >= 0.5 AS INTEGER) + CAST(monotone[2] >= 0.5 AS INTEGER)
       + CAST(monotone[3] >= 0.5 AS INTEGER) + CAST(monotone[4] >= 0.5 AS INTEGER) AS INTEGER) AS label_vote
FROM s
"""

NORMALIZE_CLASS_PROBS_SQL = """
WITH s AS (
  SELECT model, post_id, class_probs AS p, list_reduce([0.0] || class_probs, lambda a, b: a + b) AS total
  FROM model_scores WHERE class_probs IS NOT NULL
), n AS (
  SELECT model, post_id, CASE WHEN total <> 0 THEN list_transform(p, lambda v: v / total) END AS probs FROM s
)
SELECT model, post_id, probs, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS argmax FROM n
"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT model,
  CASE WHEN {_VALID} THEN least(floor(4 * least(4.0, greatest(0.0, score))), 15) / 4.0 END AS bin,
  CAST(count(*) AS BIGINT) AS rows
FROM model_scores WHERE model <> 'cumulative'
GROUP BY ALL
"""

SUBMISSION_LABEL_MIX_SQL = """
WITH c AS (SELECT submission, label, count(*) AS rows FROM submissions GROUP BY submission, label)
SELECT submission, label, CAST(rows AS BIGINT) AS rows,
  rows / sum(rows) OVER (PARTITION BY submission) AS share
FROM c
"""

VALIDATE_SUBMISSIONS_SQL = """
WITH n AS (SELECT count(*) AS n FROM eval_posts),
j AS (
  SELECT s.submission, s.row_pos, s.post_id, s.label, e.post_id AS expected_id, e.row_pos IS NOT NULL AS known
  FROM submissions s LEFT JOIN eval_posts e ON s.row_pos = e.row_pos
),
a AS (
  SELECT submission, count(*) AS rows,
    count(DISTINCT CASE WHEN post_id = expected_id THEN row_pos END) AS matched,
    sum(CASE WHEN NOT known THEN 1 ELSE 0 END) AS unknown,
    sum(CASE WHEN label IS NULL THEN 1 ELSE 0 END) AS nulls,
    sum(CASE WHEN label IS NOT NULL AND (label < 0 OR label > 4) THEN 1 ELSE 0 END) AS off_scale
  FROM j GROUP BY submission
)
SELECT submission, 'row_count' AS "check", abs(rows - n) = 0 AS passed, CAST(abs(rows - n) AS BIGINT) AS bad_rows
FROM a, n
UNION ALL
SELECT submission, 'ids_match', (n - matched + unknown) = 0, CAST(n - matched + unknown AS BIGINT) FROM a, n
UNION ALL
SELECT submission, 'labels_present', nulls = 0, CAST(nulls AS BIGINT) FROM a
UNION ALL
SELECT submission, 'labels_in_range', off_scale = 0, CAST(off_scale AS BIGINT) FROM a
"""

WRITE_ORDERED_PREDICTIONS_SQL = """
SELECT e.post_id, CAST(CASE WHEN s.label IS NOT NULL THEN least(4, greatest(0, s.label)) END AS INTEGER) AS label
FROM eval_posts e
LEFT JOIN (SELECT row_pos, label FROM submissions WHERE submission = 'best') s ON e.row_pos = s.row_pos
ORDER BY e.row_pos
"""

# The statements below rate model_scores against the clean corpus and need
# html5_unescape registered (see cleaning_jobs).  decoded: p per model and post
# (rounded score, or the vote of the monotone cumulative probabilities);
# rated: rows with a prediction and a corpus label t.
RATED_CTE = f"""
{CLEAN_CORPUS_CTE},
decoded AS (
  SELECT model, post_id, label AS p FROM ({ROUND_SCORES_SQL})
  UNION ALL
  SELECT model, post_id, label_vote AS p FROM ({CUMULATIVE_DECODING_SQL}) WHERE model = 'cumulative'
),
rated AS (
  SELECT d.model, d.post_id, c.label AS t, d.p, c.source, c.collected_at
  FROM decoded d JOIN corpus c ON c.post_id = d.post_id
  WHERE d.p IS NOT NULL
)
"""


def _metrics_sql(keys: list[str]) -> str:
    """The five rating metrics per group of ``keys`` over ``rated``."""
    k = ", ".join(keys)
    on = " AND ".join(f"g.{c} IS NOT DISTINCT FROM f.{c}" for c in keys)
    return f"""
WITH {RATED_CTE},
cls AS (
  SELECT {k}, c.k, 2 * count(*) FILTER (WHERE t = c.k AND p = c.k) AS tp2,
    count(*) FILTER (WHERE t = c.k) + count(*) FILTER (WHERE p = c.k) AS denom
  FROM rated, range(5) AS c(k) GROUP BY {k}, c.k
),
f AS (
  SELECT {k}, avg(CASE WHEN denom = 0 THEN 0.0 ELSE tp2 / denom END) AS macro_f1 FROM cls GROUP BY {k}
),
g AS (
  SELECT {k}, CAST(count(*) AS BIGINT) AS rows,
    avg(CASE WHEN p = t THEN 1.0 ELSE 0.0 END) AS exact_accuracy,
    avg(CASE WHEN abs(p - t) <= 1 THEN 1.0 ELSE 0.0 END) AS within_one_accuracy,
    avg(abs(p - t)) AS mae, avg(p - t) AS signed_bias
  FROM rated GROUP BY {k}
)
SELECT {", ".join(f"g.{c}" for c in keys)}, g.rows, g.exact_accuracy, g.within_one_accuracy, g.mae,
  g.signed_bias, f.macro_f1
FROM g JOIN f ON {on}
"""


MODEL_METRICS_SQL = _metrics_sql(["model"])

METRICS_BY_SOURCE_SQL = _metrics_sql(["model", "source"])

CONFUSION_MATRIX_SQL = f"""
WITH {RATED_CTE},
cells AS (SELECT model, t, p, count(*) AS n FROM rated GROUP BY model, t, p)
SELECT m.model, CAST(tt.t AS INTEGER) AS t, CAST(pp.p AS INTEGER) AS p, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT DISTINCT model FROM rated) m CROSS JOIN range(5) AS tt(t) CROSS JOIN range(5) AS pp(p)
LEFT JOIN cells c ON c.model = m.model AND c.t = tt.t AND c.p = pp.p
"""

PER_CLASS_F1_SQL = f"""
WITH {RATED_CTE}
SELECT model, CAST(c.k AS INTEGER) AS label,
  CASE WHEN count(*) FILTER (WHERE t = c.k) + count(*) FILTER (WHERE p = c.k) = 0 THEN 0.0
       ELSE 2 * count(*) FILTER (WHERE t = c.k AND p = c.k)
            / (count(*) FILTER (WHERE t = c.k) + count(*) FILTER (WHERE p = c.k)) END AS f1
FROM rated, range(5) AS c(k) GROUP BY model, c.k
"""

ERROR_PAIRS_SQL = f"""
WITH {RATED_CTE},
cells AS (SELECT model, t, p, count(*) AS n FROM rated GROUP BY model, t, p),
totals AS (SELECT model, count(*) AS rows FROM rated GROUP BY model),
top_pairs AS (
  SELECT model, t, p, n, row_number() OVER (PARTITION BY model ORDER BY n DESC, t, p) AS rank
  FROM cells WHERE t <> p
)
SELECT r.model, CAST(r.rank AS INTEGER) AS rank, r.t, r.p, CAST(r.n AS BIGINT) AS n, r.n / o.rows AS share
FROM top_pairs r JOIN totals o ON o.model = r.model WHERE r.rank <= 5
"""

MONTHLY_METRICS_SQL = f"""
WITH {RATED_CTE},
m AS (SELECT model, CAST(date_trunc('month', {parsed_time_sql("collected_at")}) AS DATE) AS month, t, p FROM rated)
SELECT model, month, CAST(count(*) AS BIGINT) AS rows,
  avg(CASE WHEN p = t THEN 1.0 ELSE 0.0 END) AS exact_accuracy, avg(abs(p - t)) AS mae
FROM m GROUP BY model, month
"""

MODEL_AGREEMENT_SQL = f"""
WITH decoded AS (
  SELECT model, post_id, label AS p FROM ({ROUND_SCORES_SQL})
  UNION ALL
  SELECT model, post_id, label_vote AS p FROM ({CUMULATIVE_DECODING_SQL}) WHERE model = 'cumulative'
)
SELECT a.model AS model_a, b.model AS model_b, CAST(count(*) AS BIGINT) AS posts,
  CAST(count(*) FILTER (WHERE a.p = b.p) AS BIGINT) AS agree,
  CAST(count(*) FILTER (WHERE abs(a.p - b.p) <= 1) AS BIGINT) AS within_one,
  avg(b.p - a.p) AS mean_diff
FROM decoded a JOIN decoded b ON a.post_id = b.post_id AND a.model < b.model
WHERE a.p IS NOT NULL AND b.p IS NOT NULL
GROUP BY a.model, b.model
"""
