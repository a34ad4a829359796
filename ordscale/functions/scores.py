"""Scalar decoders from scores and probabilities to ratings.

All are JVM expressions (higher-order array functions where needed), so they
run row-locally inside generated code.  A NULL or NaN score is a failed score,
not a rating: every decoder returns NULL for it rather than 0 or the top class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordscale.scale import DEFAULT_SCALE, Scale


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_score(c: Column | str) -> Column:
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def clip_score(c: Column | str, scale: Scale = DEFAULT_SCALE) -> Column:
    """Clamp a score to [low, high]; NULL and NaN give NULL."""
    x = _col(c)
    return F.when(valid_score(x), F.least(F.greatest(x, F.lit(float(scale.low))), F.lit(float(scale.high))))


def round_to_label(c: Column | str, scale: Scale = DEFAULT_SCALE) -> Column:
    """Round half to even, then clamp to the scale; NULL and NaN give NULL."""
    x = _col(c).cast("double")
    r = F.least(F.greatest(F.rint(x), F.lit(float(scale.low))), F.lit(float(scale.high)))
    return F.when(valid_score(x), r.cast("int"))


def clamp_label(c: Column | str, scale: Scale = DEFAULT_SCALE) -> Column:
    """Clamp an integer label to the scale, keeping NULL."""
    x = _col(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(scale.low)), F.lit(scale.high)).cast("int"))


def label_by_thresholds(c: Column | str, cuts: Column | Sequence[float]) -> Column:
    """Number of cuts at or below the score (a score on a cut takes the upper class).

    Cuts may repeat.  ``cuts`` is a literal list or an array column (for cuts
    that differ per group, joined in from a small per-model table).
    """
    x = _col(c).cast("double")
    arr = cuts if isinstance(cuts, Column) else F.array(*[F.lit(float(v)) for v in cuts])
    return F.when(valid_score(x), F.size(F.filter(arr, lambda t: t <= x)).cast("int"))


def expected_label(probs: Column | str) -> Column:
    """Sum over k of k * P(y = k), with the probabilities used as given."""
    p = _col(probs)
    return F.aggregate(
        F.transform(p, lambda v, i: v * i.cast("double")), F.lit(0.0), lambda acc, v: acc + v
    )


def normalize_probs(probs: Column | str) -> Column:
    """Divide per-class one-vs-rest probabilities by their sum; zero sum gives NULL."""
    p = _col(probs)
    total = F.aggregate(p, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(total != 0, F.transform(p, lambda v: v / total))


def argmax_index(probs: Column | str) -> Column:
    """Index of the largest value, ties to the smaller index; NULL array gives NULL."""
    p = _col(probs)
    top = F.array_max(p)
    return F.array_position(p, top).cast("int") - 1


def cumulative_targets(c: Column | str, scale: Scale = DEFAULT_SCALE) -> Column:
    """K-1 indicators y > t for t = 0..K-2, as an array of ints."""
    y = _col(c)
    return F.transform(F.sequence(F.lit(0), F.lit(scale.k - 2)), lambda t: (y > t).cast("int"))


def monotone_probs(probs: Column | str) -> Column:
    """Running minimum from the left, so P(y > t) never rises with t."""
    p = _col(probs)
    return F.transform(p, lambda v, i: F.array_min(F.slice(p, 1, i + 1)))


def cumulative_score(probs: Column | str) -> Column:
    """Sum of the monotone cumulative probabilities: an expected rating."""
    return F.aggregate(monotone_probs(probs), F.lit(0.0), lambda acc, v: acc + v)


def cumulative_vote(probs: Column | str) -> Column:
    """Number of monotone cumulative probabilities that are at least 0.5."""
    p = _col(probs)
    return F.when(p.isNotNull(), F.size(F.filter(monotone_probs(p), lambda v: v >= 0.5)).cast("int"))


def sigmoid(c: Column | str) -> Column:
    x = _col(c)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))
