"""Model fits as distributed aggregates or MLlib estimators.

* Dense ridge (embeddings): one pass aggregates n, sums, and the Gram matrix
  X'X and X'y in doubles ((d + 2)^2 numbers, d the embedding size), formed per
  partition with NumPy; every alpha is then a d x d solve on the driver.  The
  intercept is free.
* Sparse ridge (TF-IDF): MLlib ``LinearRegression`` with L-BFGS.  MLlib
  scales the label internally, so ``regParam = alpha * sd(y) / n`` (sample sd)
  minimises sum of squares + alpha * ||w||^2.
* Binary logistic with a penalised intercept (liblinear's objective
  0.5 * ||[w, b]||^2 + C * sum of weighted log-loss): Newton's method over a
  constant feature besides the terms.  Rows may come multiplied by a fixed random
  sign, with their target flipped when negative; the log-loss of (-x, 1 - y)
  equals that of (x, y), so the objective is unchanged.
* Immediate-threshold ordinal logistic: each row of class y becomes a row at
  cut y-1 (target 1) and at cut y (target 0) whose cut column holds -1000; one
  binomial fit without intercept gives w and cuts = 1000 * coefficient.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordscale.operators import logistic, vectors

CUT_SCALE = 1000.0
# Partial sums that one matrix per partition is added up in, before these are added.
GRAM_BUCKETS = 64


# ---------------------------------------------------------------------------
# Dense ridge from one Gram aggregate
# ---------------------------------------------------------------------------


@dataclass
class Gram:
    n: float
    sx: np.ndarray
    sy: float
    sxx: np.ndarray
    sxy: np.ndarray

    def __add__(self, other: "Gram") -> "Gram":
        return Gram(*(getattr(self, f.name) + getattr(other, f.name) for f in fields(self)))

    def solve(self, alpha: float) -> tuple[np.ndarray, float]:
        """Weights and intercept minimising sum (y - b - w.x)^2 + alpha ||w||^2."""
        mx = self.sx / self.n
        my = self.sy / self.n
        cxx = self.sxx - self.n * np.outer(mx, mx)
        cxy = self.sxy - self.n * mx * my
        w = np.linalg.solve(cxx + alpha * np.eye(len(mx)), cxy)
        return w, float(my - mx @ w)


def _gram_partitions(features: str, label: str, by: str | None):
    """mapInPandas body: one augmented Gram Z'Z per (partition, group), where
    z = [1, y, x]; NumPy forms it per Arrow batch and adds the batches up."""

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            keys = pdf[by] if by else pd.Series([None] * len(pdf))
            codes, groups = pd.factorize(keys, use_na_sentinel=False)
            x = np.stack(pdf[features].to_numpy()).astype(float)
            z = np.column_stack([np.ones(len(pdf)), pdf[label].to_numpy(dtype=float), x])
            for gi, g in enumerate(groups):
                zg = z[codes == gi]
                m = zg.T @ zg
                acc[g] = m if g not in acc else acc[g] + m
        if acc:
            out = {"_m": [m.ravel() for m in acc.values()]}
            if by:
                out = {by: list(acc.keys()), **out}
            yield pd.DataFrame(out)

    return run


def gram(df: DataFrame, features: str = "x", label: str = "y", by: str | None = None) -> dict | Gram:
    """Aggregate the Gram statistics of array<double> features in one pass.

    Each partition forms Z'Z of z = [1, y, x] with NumPy over its Arrow batches
    and emits one (d+2)^2 row, so the work per row is one BLAS update and no
    per-row d x d array is built.  Spark sums those rows in two steps, so that no
    task receives one from every partition.
    With ``by``, one Gram per group value (a bounded number of groups).
    """
    cols = ([by] if by else []) + [features, label]
    src = df.select(*cols).filter(F.col(features).isNotNull() & F.col(label).isNotNull())
    schema = T.StructType(([src.schema[by]] if by else []) + [T.StructField("_m", T.ArrayType(T.DoubleType()))])
    group = [by] if by else []
    total = Summarizer.metrics("sum").summary(F.col("_v"))["sum"].alias("_v")
    rows = (
        src.mapInPandas(_gram_partitions(features, label, by), schema)
        .select(*group, array_to_vector("_m").alias("_v"), (F.spark_partition_id() % GRAM_BUCKETS).alias("_bucket"))
        .groupBy(*group, "_bucket").agg(total)
        .groupBy(*group).agg(total)
        .collect()
    )
    if by:
        return {r[by]: _unpack(r["_v"].toArray()) for r in rows}
    if not rows or rows[0]["_v"] is None:
        raise ValueError("no rows to fit")
    return _unpack(rows[0]["_v"].toArray())


def _unpack(v: np.ndarray) -> Gram:
    # v is Z'Z of z = [1, y, x] flattened: (d + 2)^2 values
    k = int(round(np.sqrt(len(v))))
    m = v.reshape(k, k)
    return Gram(n=m[0, 0], sx=m[0, 2:].copy(), sy=m[0, 1], sxx=m[2:, 2:].copy(), sxy=m[1, 2:].copy())


def dense_score(w: np.ndarray, b: float, features: str = "x"):
    """Row-local b + w.x as a JVM expression (weights are literals)."""
    x = F.col(features)
    wl = F.array(*[F.lit(float(v)) for v in w])
    return F.aggregate(F.zip_with(x, wl, lambda a, c: a * c), F.lit(float(b)), lambda acc, v: acc + v)


def sums_of_others(grams: dict) -> dict:
    """For each group the Gram of all other groups, or None if there are none.

    Adds up what comes before and after each group, so that its own rows never
    enter, not even as a rounding error.
    """
    groups = list(grams)
    before = [None, *accumulate(grams[g] for g in groups[:-1])]
    after = [None, *accumulate(grams[g] for g in groups[:0:-1])][::-1]
    return {g: b + a if b and a else b or a for g, b, a in zip(groups, before, after)}


def held_out_scores(rows: DataFrame, by: str, alpha: float = 1.0, features: str = "x", label: str = "label") -> DataFrame:
    """Add ``score``, by a ridge model fitted on the rows of all other groups, and their number, ``fit_rows``.

    One pass gives the Gram of every group, and sums of those all models.  The
    groups (values of ``by``) must be few, and not NULL.  Where the other groups
    hold no row, the score is NULL.
    """
    fitted = []
    for group, others in sums_of_others(gram(rows, features, label, by)).items():
        w, b = others.solve(alpha) if others else (None, None)
        fitted.append((group, int(others.n) if others else 0, None if w is None else w.tolist(), b))
    schema = T.StructType([rows.schema[by]])
    schema = schema.add("fit_rows", "long").add("_w", T.ArrayType(T.DoubleType())).add("_b", "double")
    products = F.zip_with(F.col(features), F.col("_w"), lambda a, c: a * c)
    return (
        rows.join(F.broadcast(rows.sparkSession.createDataFrame(fitted, schema)), by, "left")
        .withColumn("score", F.aggregate(products, F.col("_b"), lambda total, v: total + v))
        .drop("_w", "_b")
    )


# ---------------------------------------------------------------------------
# MLlib-backed fits over sparse vectors
# ---------------------------------------------------------------------------


def fit_sparse_ridge(df: DataFrame, alpha: float = 1.0, features: str = "features", label: str = "label",
                     max_iter: int = 500, tol: float = 1e-10):
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(F.col(label).cast("double")).alias("sd")).collect()[0]
    n, sd = stats["n"], stats["sd"] or 1.0
    lr = LinearRegression(
        featuresCol=features,
        labelCol=label,
        regParam=alpha * sd / n,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        solver="l-bfgs",
        maxIter=max_iter,
        tol=tol,
    )
    return lr.fit(df.withColumn(label, F.col(label).cast("double")))


def flip_sign(id_col: str = "post_id", seed: int = 7):
    """A fixed pseudo-random +1/-1 per row, from a hash of its id."""
    return F.when(F.abs(F.xxhash64(F.lit(seed), F.col(id_col))) % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0))


def fit_penalized_logistic(df: DataFrame, problems: list, c: float, size: int,
                           features: str = "features_signed", sign: str = "_sign",
                           max_iter: int = 2000, tol: float = 1e-9) -> np.ndarray:
    """Coefficients, one row [w..., b] per problem, each minimising
    0.5 * ||[w, b]||^2 + C * sum of weight * log-loss.

    ``problems`` is a list of (target, weight) Columns over the rows of ``df``.
    ``features`` (``size`` slots, the last one the constant) must already be
    multiplied by the row's ``sign``; targets are flipped on negative rows.
    All problems are solved side by side in the same passes over the rows.
    """
    signed = [F.when((t.cast("double") > 0.5) == (F.col(sign) > 0), w).otherwise(-w) for t, w in problems]
    return logistic.minimize(df, features, signed, size, 1.0 / c, max_iter, tol)


def margins_udf(coefs: np.ndarray, size: int):
    """Pandas UDF: margins x . w_k + b_k for a (K, size+1) coefficient matrix,
    one NumPy gather and K bincounts per Arrow batch."""
    w = coefs[:, :size]
    b = coefs[:, size]

    @F.pandas_udf("array<double>")
    def margins(v: pd.DataFrame) -> pd.Series:
        n = len(v)
        ok, owner, idx, val = vectors.flatten(v)
        m = np.tile(b, (n, 1))
        for k in range(w.shape[0]):
            m[:, k] += np.bincount(owner, weights=w[k, idx] * val, minlength=n)
        return pd.Series([m[r] if ok[r] else None for r in range(n)])

    return margins


def immediate_threshold_rows(df: DataFrame, k: int, features: str = "features", label: str = "label",
                             columns: list[int] | None = None) -> DataFrame:
    """Expand rows to (cut, target) pairs with the cut's column set to -1000.

    ``columns`` gives each cut's column; cuts with the same one get one value.
    """
    column = np.array(columns or range(k - 1))
    y = F.col(label)
    cuts = F.filter(
        F.array(
            F.struct((y - 1).alias("cut"), F.lit(1.0).alias("target")),
            F.struct(y.alias("cut"), F.lit(0.0).alias("target")),
        ),
        lambda s: (s["cut"] >= 0) & (s["cut"] <= k - 2),
    )
    exploded = df.select(features, F.inline(cuts))

    @F.pandas_udf(VectorUDT())
    def udf(v: pd.DataFrame, cut: pd.Series) -> pd.DataFrame:
        ok, owner, idx, val = vectors.flatten(v)
        size = int(v["size"].dropna().iloc[0]) if v["size"].notna().any() else 0
        counts = np.bincount(owner, minlength=len(v))
        cuts = column[cut.to_numpy(dtype=np.int64)]
        idx, val, counts = vectors.append_last(idx, val, counts, size + cuts, np.full(len(v), -CUT_SCALE))
        return vectors.sparse_frame(size + k - 1, idx, val, counts)

    return exploded.select(udf(F.col(features), F.col("cut")).alias("_xa"), F.col("target"))


def fit_immediate_threshold(df: DataFrame, size: int, k: int, alpha: float = 1.0, features: str = "features",
                            label: str = "label", max_iter: int = 2000, tol: float = 1e-9):
    """(w, cuts) of the immediate-threshold ordinal logistic model.

    Cuts must not decrease.  Where neighbours cross, as beside a label that no row
    has, they are merged into one and the model is fitted again.
    """
    columns = list(range(k - 1))
    while True:
        w, cuts = _fit_cuts(df, size, k, columns, alpha, features, label, max_iter, tol)
        crossed = np.flatnonzero(np.diff(cuts) < 0)
        if not len(crossed):
            return w, cuts
        for i in crossed:
            columns = [columns[i] if c == columns[i + 1] else c for c in columns]


def _fit_cuts(df, size, k, columns, alpha, features, label, max_iter, tol):
    rows = immediate_threshold_rows(df, k, features, label, columns)
    target = F.when(F.col("target") > 0.5, 1.0).otherwise(-1.0)
    coef = logistic.minimize(rows, "_xa", [target], size + k - 1, alpha, max_iter, tol)[0]
    return coef[:size], coef[size:][columns] * CUT_SCALE


def sparse_dot_udf(w: np.ndarray, b: float = 0.0):
    """Pandas UDF: x . w + b per row, one NumPy gather and bincount per batch."""

    @F.pandas_udf("double")
    def dot(v: pd.DataFrame) -> pd.Series:
        n = len(v)
        ok, owner, idx, val = vectors.flatten(v)
        out = np.bincount(owner, weights=w[idx] * val, minlength=n) + b
        return pd.Series(np.where(ok, out, np.nan))

    return dot
