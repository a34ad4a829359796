"""Ordinal rating metrics derived from confusion counts.

One grouped aggregate counts the K x K confusion cells of every group (model,
decoder, source, month...) as K^2 conditional sums, so all metrics of all
groups come from a single pass over the rated rows and no join is needed to
zero-fill absent cells.  Macro-F1 averages over *all* K labels, absent ones
included, unlike MLlib's support-weighted F1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordscale.scale import DEFAULT_SCALE, Scale


def _cell(i: int, j: int) -> str:
    return f"c_{i}_{j}"


def confusion_wide(
    rated: DataFrame, by: Sequence[str] = ("model",), t: str = "t", p: str = "p", scale: Scale = DEFAULT_SCALE
) -> DataFrame:
    """One row per group with a count column ``c_i_j`` for every truth i, prediction j.

    Rows with a NULL truth or prediction are left out.
    """
    k = scale.k
    ok = rated.filter(F.col(t).isNotNull() & F.col(p).isNotNull())
    cells = [
        F.sum(F.when((F.col(t) == i) & (F.col(p) == j), 1).otherwise(0)).cast("bigint").alias(_cell(i, j))
        for i in range(k)
        for j in range(k)
    ]
    return ok.groupBy(*by).agg(*cells)


def confusion_long(wide: DataFrame, by: Sequence[str] = ("model",), scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """Zero-filled cells as rows: group columns, t, p, n."""
    k = scale.k
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("t"), F.lit(j).alias("p"), F.col(_cell(i, j)).alias("n"))
            for i in range(k)
            for j in range(k)
        ]
    )
    return wide.select(*by, F.inline(cells))


def _row_total(i: int, k: int):
    return sum((F.col(_cell(i, j)) for j in range(k)), F.lit(0))


def _col_total(j: int, k: int):
    return sum((F.col(_cell(i, j)) for i in range(k)), F.lit(0))


def _f1(i: int, k: int):
    denom = _row_total(i, k) + _col_total(i, k)
    return F.when(denom > 0, 2.0 * F.col(_cell(i, i)) / denom).otherwise(F.lit(0.0))


def metrics_from_wide(wide: DataFrame, by: Sequence[str] = ("model",), scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """rows, exact and within-one accuracy, MAE, signed bias and macro-F1 per group."""
    k = scale.k
    cells = [(i, j) for i in range(k) for j in range(k)]
    total = sum((F.col(_cell(i, j)) for i, j in cells), F.lit(0))

    def weighted(fn):
        return sum((F.col(_cell(i, j)) * F.lit(float(fn(i, j))) for i, j in cells), F.lit(0.0))

    macro = sum((_f1(i, k) for i in range(k)), F.lit(0.0)) / F.lit(float(k))
    return wide.select(
        *by,
        total.cast("bigint").alias("rows"),
        (weighted(lambda i, j: i == j) / total).alias("exact_accuracy"),
        (weighted(lambda i, j: abs(i - j) <= 1) / total).alias("within_one_accuracy"),
        (weighted(lambda i, j: abs(i - j)) / total).alias("mae"),
        (weighted(lambda i, j: j - i) / total).alias("signed_bias"),
        macro.alias("macro_f1"),
    )


def per_class_f1_from_wide(wide: DataFrame, by: Sequence[str] = ("model",), scale: Scale = DEFAULT_SCALE) -> DataFrame:
    k = scale.k
    rows = F.array(*[F.struct(F.lit(i).alias("label"), _f1(i, k).alias("f1")) for i in range(k)])
    return wide.select(*by, F.inline(rows))


def evaluate(
    rated: DataFrame, by: Sequence[str] = ("model",), t: str = "t", p: str = "p", scale: Scale = DEFAULT_SCALE
) -> DataFrame:
    """The five scalar metrics (and row count) of every group in one pass."""
    return metrics_from_wide(confusion_wide(rated, by, t, p, scale), by, scale)


def confusion_matrix(
    rated: DataFrame, by: Sequence[str] = ("model",), t: str = "t", p: str = "p", scale: Scale = DEFAULT_SCALE
) -> DataFrame:
    return confusion_long(confusion_wide(rated, by, t, p, scale), by, scale)


def per_class_f1(
    rated: DataFrame, by: Sequence[str] = ("model",), t: str = "t", p: str = "p", scale: Scale = DEFAULT_SCALE
) -> DataFrame:
    return per_class_f1_from_wide(confusion_wide(rated, by, t, p, scale), by, scale)


def confusion_table(cells: DataFrame, scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """A report-shaped K x K matrix of one group: ``true_i`` rows, ``pred_j`` columns."""
    k = scale.k
    return (
        cells.groupBy(F.format_string("true_%d", F.col("t")).alias("true"), "t")
        .pivot("p", list(range(k)))
        .agg(F.sum("n"))
        .orderBy("t")
        .select("true", *[F.col(str(j)).alias(f"pred_{j}") for j in range(k)])
    )
