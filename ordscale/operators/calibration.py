"""Exact threshold calibration across a cluster.

Problem: sort a group's rows by (score, post_id) and cut them into K
consecutive non-empty runs labelled 0..K-1 so that as many rows as possible
carry their run's label.  Among equal optima the last cut is as early as
possible, then the one before it, and so on.  A threshold is the midpoint of
the scores on either side of its cut.

Distributed form.  Write the run assignment as a walk over states 0..K, where
state 0 means "before the first row" and state s means label s-1; each row
keeps the state or moves up by one, and gains 1 when its label matches.  For a
contiguous chunk of rows, the best gain from an entry state a to an exit state
b is a (K+1) x (K+1) matrix, and chunks combine by the max-plus product.  So:

1. rows are range-partitioned on (group, score, post_id) and sorted within
   partitions; no task sees more than its own range;
2. pass 1: every partition emits one small matrix per group segment
   (vectorised with running maxima over Arrow batches, never row loops);
3. the driver chains the matrices (O(partitions * K^3) numbers) to get each
   segment's entry vector and the optimum;
4. pass 2: every partition, given its entry vector, recomputes its exact
   prefix optima and walks backwards once per possible exit state, recording
   the state it enters with and the cuts it crosses (at most K-1);
5. the driver follows the exit state of the last segment back to the first.

The backward walk keeps the current state whenever that stays optimal, which is
exactly "latest cut first, each as early as possible".  Only state that does not
grow with the rows reaches the driver.

A replay of past calibrations fits one set of cuts per period, on all earlier
rows.  Those fits share the passes: each chunk gives one matrix per period, from
its earlier rows, so no row is sent or sorted more than once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordscale.scale import DEFAULT_SCALE, Scale
from ordscale.session import materialize

NEG = -np.inf
TOO_FEW_OFFSET = 1e-6

_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("g", T.StringType()),
        T.StructField("period", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("first_score", T.DoubleType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_score", T.DoubleType()),
        T.StructField("m", T.ArrayType(T.DoubleType())),
    ]
)

_CUT = T.StructType(
    [
        T.StructField("state", T.IntegerType()),
        T.StructField("above", T.DoubleType()),
        T.StructField("below", T.DoubleType()),
    ]
)

_WALK_SCHEMA = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("g", T.StringType()),
        T.StructField("period", T.LongType()),
        T.StructField("s_out", T.IntegerType()),
        T.StructField("s_in", T.IntegerType()),
        T.StructField("cuts", T.ArrayType(_CUT)),
    ]
)


# ---------------------------------------------------------------------------
# Local kernels (numpy, one Arrow batch of one group at a time)
# ---------------------------------------------------------------------------


def forward(entry: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Prefix optima D[s, r] for r = 0..m rows of a chunk, from entry vector D[:, 0].

    D[s, r] = c_s(r) + max(entry[s], max_{q<r} (D[s-1, q] - c_s(q))), where c_s
    counts the chunk's rows of state s.  ``entry`` may carry a leading axis of
    several entry vectors; the result then has the same leading axis.
    """
    k1 = entry.shape[-1]
    m = states.shape[0]
    lead = entry.shape[:-1]
    counts = np.zeros((k1, m + 1))
    for s in range(1, k1):
        counts[s, 1:] = np.cumsum(states == s)
    d = np.full(lead + (k1, m + 1), NEG)
    d[..., 0, 0] = entry[..., 0]
    for s in range(1, k1):
        h = d[..., s - 1, :m] - counts[s, :m]
        run = np.maximum.accumulate(h, axis=-1)
        d[..., s, 0] = entry[..., s]
        d[..., s, 1:] = counts[s, 1:] + np.maximum(entry[..., s, None], run)
    return d


def chunk_matrix(states: np.ndarray, k1: int) -> np.ndarray:
    """Max-plus transfer matrix of a chunk: best gain from entry a to exit b."""
    entries = np.full((k1, k1), NEG)
    np.fill_diagonal(entries, 0.0)
    return forward(entries, states)[:, :, -1]


def maxplus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.max(a[..., :, :, None] + b[..., None, :, :], axis=-2)


def walk_back(d: np.ndarray, s_out: int, scores: np.ndarray, prev_last: float | None):
    """From exit state ``s_out`` at the chunk's last row, walk back to its entry.

    Returns (entry state, cuts), each cut being (state entered, score of the
    first row in that state, score of the row before it or None).
    """
    t = s_out
    r = d.shape[1] - 1
    cuts = []
    while t >= 1:
        lower = d[t - 1, :r] if r > 0 else d[t - 1, :0]
        here = d[t, :r]
        steps = np.nonzero(here < lower)[0]
        if steps.size == 0:
            return t, cuts
        q = int(steps[-1])  # rows q.. are in state t; row q-1 (or the entry) is t-1
        below = float(scores[q - 1]) if q >= 1 else prev_last
        cuts.append((t, float(scores[q]), below))
        t -= 1
        r = q
    return 0, cuts


def _segments(pdf: pd.DataFrame, periods: dict | None):
    """The rows of each fit: (part, group, period) and their part of the frame.

    Without ``periods``, a group is one fit.  Else it has one for each of its
    periods, with the rows of earlier ones.
    """
    g = pdf["g"].to_numpy()
    if len(g) == 0:
        return
    part = int(pdf["part"].iloc[0])
    starts = np.concatenate([[0], np.nonzero(g[1:] != g[:-1])[0] + 1, [len(g)]])
    for a, b in zip(starts, starts[1:]):
        rows = pdf.iloc[a:b]
        if periods is None:
            yield (part, g[a], 0), rows
            continue
        own = rows["period"].to_numpy()
        for p in periods[g[a]]:
            if (own < p).any():
                yield (part, g[a], p), rows[own < p]


def _key_columns(keys: list) -> dict:
    return dict(zip(("part", "g", "period"), map(list, zip(*keys))))


def _summaries(k1: int, periods: dict | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            for key, seg in _segments(pdf, periods):
                states = seg["label"].to_numpy().astype(np.int64) + 1
                mat = chunk_matrix(states, k1)
                if key not in acc:
                    acc[key] = {
                        "n": 0,
                        "first_score": float(seg["score"].iloc[0]),
                        "first_id": int(seg["post_id"].iloc[0]),
                        "m": mat,
                    }
                else:
                    acc[key]["m"] = maxplus(acc[key]["m"], mat)
                acc[key]["n"] += len(seg)
                acc[key]["last_score"] = float(seg["score"].iloc[-1])
        if acc:
            found = acc.values()
            yield pd.DataFrame(
                _key_columns(list(acc))
                | {c: [r[c] for r in found] for c in ("n", "first_score", "first_id", "last_score")}
                | {"m": [r["m"].ravel().tolist() for r in found]}
            )

    return run


def _walks(k1: int, periods: dict | None, entries: dict):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables: dict = defaultdict(list)
        state: dict = {}
        for pdf in batches:
            for key, seg in _segments(pdf, periods):
                entry, prev_last = state.get(key) or (np.asarray(entries[key], dtype=float), None)
                states = seg["label"].to_numpy().astype(np.int64) + 1
                scores = seg["score"].to_numpy(dtype=float)
                d = forward(entry, states)
                tables[key].append({s: walk_back(d, s, scores, prev_last) for s in range(1, k1)})
                state[key] = (d[:, -1], float(scores[-1]))
        keys, out = [], []
        for key, chunks in tables.items():
            for s_out in range(1, k1):
                s = s_out
                cuts = []
                for table in reversed(chunks):
                    s, c = table[s]
                    cuts.extend(c)
                keys.append(key)
                out.append((s_out, s, [{"state": a, "above": b, "below": c} for a, b, c in cuts]))
        if out:
            yield pd.DataFrame(_key_columns(keys) | dict(zip(("s_out", "s_in", "cuts"), map(list, zip(*out)))))

    return run


# ---------------------------------------------------------------------------
# The operator
# ---------------------------------------------------------------------------


def fit_thresholds(
    rows: DataFrame,
    group: str = "model",
    score: str = "score",
    label: str = "label",
    order_id: str = "post_id",
    scale: Scale = DEFAULT_SCALE,
    partitions: int | None = None,
    period: str | None = None,
) -> DataFrame:
    """Exact accuracy-maximising cuts per group.

    ``rows`` holds a group column, a non-NULL non-NaN score, the tie-break id
    and a label in 0..K-1 (rows with a NULL or NaN score are dropped here).
    Returns one row per group and threshold: group, threshold (``t0_1`` ...),
    value, search_correct.  With 1..K-1 rows every threshold is the lowest
    score minus 1e-6.

    ``period`` names a whole-number column (rows without one are dropped).  Then
    each group has cuts for every period with earlier rows, fitted on those rows
    alone, and the result names the period too.  Groups and periods must be few:
    one small matrix for each and partition goes to the driver.
    """
    spark = rows.sparkSession
    k = scale.k
    k1 = k + 1
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared = rows.select(
        F.col(group).cast("string").alias("g"),
        F.col(score).cast("double").alias("score"),
        F.col(order_id).cast("bigint").alias("post_id"),
        F.col(label).cast("int").alias("label"),
        *([F.col(period).cast("bigint").alias("period")] if period else []),
    ).filter(F.col("score").isNotNull() & ~F.isnan("score") & F.col("label").isNotNull())
    if period:
        prepared = prepared.filter("period is not null")
    # Written once: the label check, the range-bound sampling and both passes
    # read it instead of recomputing the input.
    prepared = materialize(prepared, spark, "threshold_rows")
    bad = prepared.filter((F.col("label") < 0) | (F.col("label") >= k)).limit(1).count()
    if bad:
        raise ValueError("labels must lie on the scale to fit thresholds")
    periods = None
    if period:
        found = prepared.groupBy("g").agg(F.sort_array(F.collect_set("period")).alias("periods")).collect()
        periods = {r["g"]: r["periods"][1:] for r in found}
    ordered = (
        prepared.repartitionByRange(nparts, "g", "score", "post_id", "label")
        .sortWithinPartitions("g", "score", "post_id", "label")
        .withColumn("part", F.spark_partition_id())
        .persist()
    )
    try:
        summaries = ordered.mapInPandas(_summaries(k1, periods), _SUMMARY_SCHEMA).collect()
        by_fit: dict = defaultdict(list)
        for r in summaries:
            by_fit[r["g"], r["period"]].append(r)
        entries: dict = {}
        plans: dict = {}
        for fit, segs in by_fit.items():
            segs.sort(key=lambda r: r["part"])
            vec = np.full(k1, NEG)
            vec[0] = 0.0
            for r in segs:
                entries[(r["part"], *fit)] = vec.tolist()
                vec = np.max(vec[:, None] + np.asarray(r["m"]).reshape(k1, k1), axis=0)
            plans[fit] = (segs, vec)
        walks = {}
        if entries:
            for r in ordered.mapInPandas(_walks(k1, periods, entries), _WALK_SCHEMA).collect():
                walks[(r["part"], r["g"], r["period"], r["s_out"])] = r
    finally:
        ordered.unpersist()

    out = []
    for fit, (segs, vec) in plans.items():
        n = sum(r["n"] for r in segs)
        lowest = segs[0]["first_score"]
        if n < k:
            values = [lowest - TOO_FEW_OFFSET] * (k - 1)
            correct = None
        else:
            correct = int(vec[k])
            thresholds: dict = {}
            s = k
            for i in range(len(segs) - 1, -1, -1):
                w = walks[(segs[i]["part"], *fit, s)]
                for c in w["cuts"]:
                    below = c["below"] if c["below"] is not None else segs[i - 1]["last_score"] if i > 0 else None
                    if c["state"] >= 2:
                        thresholds[c["state"]] = (below + c["above"]) / 2.0
                s = w["s_in"]
            if s != 0 or len(thresholds) != k - 1:
                raise RuntimeError(f"threshold walk for group {fit[0]!r} did not reach the first row")
            values = [thresholds[st] for st in range(2, k1)]
        for j, v in enumerate(values):
            out.append((*(fit if period else fit[:1]), scale.threshold_names[j], float(v), correct))
    schema = T.StructType(
        [
            T.StructField(group, T.StringType()),
            *([T.StructField(period, T.LongType())] if period else []),
            T.StructField("threshold", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("search_correct", T.LongType()),
        ]
    )
    return spark.createDataFrame(out, schema)


def cuts_by_group(thresholds: DataFrame, *group: str) -> DataFrame:
    """Thresholds as one ordered ``cuts`` array per group (``model`` unless named)."""
    return thresholds.groupBy(*group or ["model"]).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("threshold", "value"))), lambda x: x["value"]).alias("cuts"),
        F.max("search_correct").alias("search_correct"),
    )


def fit_thresholds_local(scores, labels, k: int = 5) -> tuple[list[float], int]:
    """Single-machine form of the same search, for small inputs and tests."""
    order = np.lexsort((np.arange(len(scores)), np.asarray(scores, dtype=float)))
    s = np.asarray(scores, dtype=float)[order]
    states = np.asarray(labels, dtype=np.int64)[order] + 1
    n = len(s)
    if n < k:
        return [float(s[0]) - TOO_FEW_OFFSET] * (k - 1), None
    entry = np.full(k + 1, NEG)
    entry[0] = 0.0
    d = forward(entry, states)
    st, cuts = walk_back(d, k, s, None)
    vals = {c[0]: (c[2] + c[1]) / 2 for c in cuts if c[0] >= 2}
    return [vals[j] for j in range(2, k + 1)], int(d[k, -1])


def threshold_table(spark: SparkSession, cuts: list[float], scale: Scale = DEFAULT_SCALE) -> DataFrame:
    """Name a list of cuts ``t0_1`` .. ``t3_4``."""
    return spark.createDataFrame(
        [(scale.threshold_names[j], float(v)) for j, v in enumerate(cuts)], "threshold string, value double"
    )
