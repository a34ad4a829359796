"""Toxicity scores that don't depend on which group a text speaks about.

A logistic model over words and word beginnings is fitted on a bounded sample
of labelled documents.  For sampled texts that name a group, the name is swapped
for another of the same kind, and the fit is penalised for every change that the
swap makes to the score.  A group that is often insulted in the sample thus
doesn't become a sign of toxicity, and neutral mentions aren't flagged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordscale.llm import arrays

SAMPLE_PER_LABEL = 8_000
TOXIC_SCORE = 0.7
SWAP_PENALTY = 10.0
L2 = 0.02
_BEGINNINGS = (4, 6)  # bytes
_BITS = 22

#: Names of groups of people; each name may stand in for any other of its line.
IDENTITY_TERMS = (
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "gay lesbian bisexual transgender straight",
    "black white asian latino arab",
    "immigrants refugees foreigners locals",
    "old young elderly disabled deaf blind",
)


def _features(words: arrays.Words) -> np.ndarray:
    """One row per word: 32-bit hashes of the word and of its beginnings."""
    columns = [words.hashes(lower=True)]
    for k, size in enumerate(_BEGINNINGS, 1):
        end = np.minimum(words.end, words.start + size)
        columns.append(arrays.Words(words.raw, words.text_at, words.start, end, words.first).hashes(lower=True) + np.uint64(k << 32))
    return np.stack([(c >> np.uint64(32)).astype(np.uint32) for c in columns], axis=1)


def _swaps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the identity terms, and the features of each term and of its stand-in."""
    groups = [line.split() for line in IDENTITY_TERMS]
    own = _features(arrays.find_words(pa.array([t for g in groups for t in g]), arrays.ALPHANUMERIC))
    other = _features(arrays.find_words(pa.array([t for g in groups for t in [*g[1:], g[0]]]), arrays.ALPHANUMERIC))
    order = np.argsort(own[:, 0])
    return own[order, 0], own[order], other[order]


@dataclass
class ToxicityModel:
    """Weights of the features that matter, by their sorted hashes."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a feature counts once per text."""
        words, margin = arrays.find_words(texts, arrays.ALPHANUMERIC), np.full(len(texts), self.intercept)
        if len(self.features) and len(words.start):
            shift = np.uint32(32 - _BITS)
            seen = np.zeros(1 << _BITS, dtype=bool)
            seen[(self.features >> shift).astype(np.int64)] = True
            h = _features(words)
            word, kind = np.nonzero(seen[(h >> shift).astype(np.int64)])
            h = h[word, kind]
            at = np.minimum(np.searchsorted(self.features, h), len(self.features) - 1)
            real = self.features[at] == h
            text = np.searchsorted(words.first, word[real], side="right") - 1
            once = np.unique(text * len(self.features) + at[real])
            np.add.at(margin, once // len(self.features), self.weights[once % len(self.features)])
        return 1 / (1 + np.exp(-margin))


def _design(rows: list[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every chosen feature that occurs."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    flat = np.concatenate(rows) if rows else np.zeros(0, np.uint32)
    at = np.minimum(np.searchsorted(features, flat), len(features) - 1)
    real = features[at] == flat
    return row[real], at[real]


def fit(
    rows: list[np.ndarray], swapped: list[np.ndarray], y: np.ndarray, swap_penalty: float = SWAP_PENALTY
) -> ToxicityModel:
    """Fit to the features of labelled texts; ``swapped`` has each text's after the swap.

    Features enter if they are clearly more frequent in toxic texts.  With a
    single class, or none that stands out, every text gets the share of toxic ones.
    """
    toxic = y.sum()
    share = min(max((toxic + 0.5) / (len(y) + 1), 1e-3), 1 - 1e-3)
    flat_model = ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), float(np.log(share / (1 - share))))
    if toxic in (0, len(y)):
        return flat_model
    sides = [[r for r, t in zip(rows, y) if (t > 0) == side] for side in (True, False)]
    features, bad = np.unique(np.concatenate(sides[0]), return_counts=True)
    features, bad = features[bad >= 3], bad[bad >= 3]
    if not len(features):
        return flat_model
    good = np.zeros(len(features), dtype=np.int64)
    for k in range(0, len(sides[1]), 1000):
        good += np.bincount(_design(sides[1][k : k + 1000], features)[1], minlength=len(features))
    least = (bad - 1.5 * np.sqrt(bad)) / toxic
    features = features[least > 3 * (good + 1.0) / (len(y) - toxic)]
    if not len(features):
        return flat_model

    parts = [(k, _design(rows[k : k + 1000], features)) for k in range(0, len(rows), 1000)]
    row, at = np.concatenate([k + r for k, (r, _) in parts]), np.concatenate([a for _, (_, a) in parts])
    changed = [i for i, (a, b) in enumerate(zip(rows, swapped)) if a is not b]
    before, after = (_design([side[i] for i in changed], features) for side in (rows, swapped))
    w, b, n, size = np.zeros(len(features)), flat_model.intercept, len(y), len(features)
    rate_w, rate_b, moments = 0.1, 0.1, np.zeros((2, size + 1))
    for step in range(1, 401):
        p = 1 / (1 + np.exp(-(b + np.bincount(row, w[at], n))))
        error = (p - y) / n
        grad = np.append(np.bincount(at, error[row], size) + L2 / n * w, error.sum())
        if changed:
            k = len(changed)
            gap = np.bincount(before[0], w[before[1]], k) - np.bincount(after[0], w[after[1]], k)
            pull = np.bincount(before[1], gap[before[0]], size) - np.bincount(after[1], gap[after[0]], size)
            grad[:-1] += 2 * swap_penalty / k * pull
        moments[0] += 0.1 * (grad - moments[0])
        moments[1] += 0.01 * (grad**2 - moments[1])
        move = moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        w -= rate_w * move[:-1]
        b -= rate_b * move[-1]
    return ToxicityModel(features, w, float(b))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, usable: Column | None = None, sample_per_label: int = SAMPLE_PER_LABEL
) -> ToxicityModel:
    """Fit on at most ``sample_per_label`` toxic and as many other labelled documents.

    ``labels`` has doc_id and toxic (0 or 1; rows with a null are left out);
    ``usable`` tells which of its rows may be learnt from.  The sample is the
    rows with the smallest hashes of their ids, so it is the same on every run.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    if usable is not None:
        known = known.where(usable)
    order = F.xxhash64("doc_id"), "doc_id"
    sample = [known.where(F.col("toxic") == side).orderBy(*order).limit(sample_per_label) for side in (0, 1)]
    terms, own, other = _swaps()

    def run(batches):
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                words = arrays.find_words(part.column("text"), arrays.ALPHANUMERIC)
                h, out = _features(words), []
                for a, b in zip(words.first, words.first[1:]):
                    at = np.minimum(np.searchsorted(terms, h[a:b, 0]), len(terms) - 1)
                    named = terms[at] == h[a:b, 0]
                    swapped = h[a:b].copy()
                    swapped[named] = other[at[named]]
                    out.append([np.unique(h[a:b]).tobytes(), np.unique(swapped).tobytes() if named.any() else None])
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), *(pa.array(x, pa.binary()) for x in zip(*out))],
                    names=["toxic", "features", "swapped"],
                )

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample[0].union(sample[1])), "doc_id")
        .mapInArrow(run, "toxic int, features binary, swapped binary")
        .toArrow()
        .to_pydict()
    )
    features = [np.frombuffer(x, np.uint32) for x in rows["features"]]
    swapped = [a if b is None else np.frombuffer(b, np.uint32) for a, b in zip(features, rows["swapped"])]
    return fit(features, swapped, np.array(rows["toxic"], dtype=float))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and its ``score`` from 0 to 1; null and empty texts get the model's base score."""
    id_type = documents.schema[id_col].dataType.simpleString()
    return arrays.map_slices(
        documents.select(F.col(id_col), F.col(text_col).alias("text")),
        lambda part: {id_col: part.column(id_col), "score": model.score(part.column("text"))},
        f"{id_col} {id_type}, score double",
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel, limit: float = TOXIC_SCORE) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    return arrays.keep_rows(documents, lambda part: model.score(part.column("text")) < limit)
