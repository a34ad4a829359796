"""Canonical ratings from free-spelled annotator labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordscale.functions.text import strip_whitespace
from ordscale.scale import DEFAULT_SCALE, MISSING_LABELS, Scale

# ASCII decimal syntax: optional sign, digits with an optional point and
# fraction (or a bare fraction), optional exponent.  Spark would also parse
# '3d' or '0x1p1' as doubles, so the cast is guarded by this pattern.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?$"


def alias_map(aliases: dict[str, int]) -> Column:
    """A literal ``map<string,int>``; constant-folded into the plan."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(int(v))) for k, v in sorted(aliases.items())))


def canonical_label(c: Column | str, scale: Scale = DEFAULT_SCALE, aliases: dict[str, int] | None = None) -> Column:
    """Map a raw label spelling to 0..K-1, or NULL when missing or unrecognised.

    Strip Unicode white space and lower-case; missing tokens give NULL.  A
    decimal number counts only when its value is a whole number on the scale
    (never rounded or clamped).  Otherwise the word aliases apply, with inner
    spaces matched exactly.
    """
    x = F.col(c) if isinstance(c, str) else c
    s = F.lower(strip_whitespace(x))
    num = s.try_cast("double")
    is_number = s.rlike(NUMBER_PATTERN)
    whole = (num == F.floor(num)) & (num >= F.lit(scale.low)) & (num <= F.lit(scale.high))
    amap = alias_map(aliases if aliases is not None else scale.aliases)
    return (
        F.when(x.isNull() | s.isin(*MISSING_LABELS), F.lit(None).cast("int"))
        .when(is_number, F.when(whole, num.cast("int")))
        .otherwise(F.try_element_at(amap, s))
    )
