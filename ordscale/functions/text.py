"""Text normalisation of post bodies, as Column -> Column expressions.

The cleaning order is fixed: decode HTML entities once, turn backslash-slashes
into slashes, mask links, mask @handles, then collapse white space.  Case,
punctuation and stop words are kept because they carry sentiment.  Decoding is
applied exactly once, so normalisation is *not* idempotent and must never be
applied to already-clean text.

Everything but entity decoding is a JVM regular expression, so it stays inside
whole-stage code generation.  Java's ``\\s`` and ``\\w`` differ from the
Unicode classes the scale's annotators relied on, so the classes below are
spelled out explicitly.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space: tab..carriage return, the four information separators,
# NEL and every space, line and paragraph separator (no zero-width space).
SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"
SPACE_RUN = f"[{SPACE_CLASS}]+"
# A link starts with http://, https:// or www. (case-sensitive, no word
# boundary) and runs to the next white space.
URL_PATTERN = f"(?:https?://|www\\.)[^{SPACE_CLASS}]+"
# An @ followed by one or more Unicode letters, digits or underscores.
WORD_CLASS = r"\p{L}\p{N}_"
MENTION_PATTERN = f"@[{WORD_CLASS}]+"
# An HTML entity reference: & then letters, or # and digits, then ;
ENTITY_PATTERN = r"&(?:[A-Za-z]+|#[0-9]+);"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@F.pandas_udf(T.StringType())
def _html_unescape(s: pd.Series) -> pd.Series:
    # Values arrive NULL unless they hold '&'; NULL stays NULL.
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else None)


# Declared nondeterministic only so the optimizer never duplicates it: a
# filter on the cleaned text is then not pushed below the projection that
# computes it, and each value is decoded once.
_html_unescape_once = _html_unescape.asNondeterministic()


def decode_entities(c: Column | str) -> Column:
    """Decode HTML5 named and numeric entities exactly once.

    Uses the standard HTML5 unescape algorithm, so ``&amp;lt;`` becomes
    ``&lt;`` and unknown entities stay as they are.  This is the one step that
    runs in Python (an Arrow-batched pandas UDF).  Only values holding ``&``
    can change, so only those are sent: the others reach Python as NULL and
    keep their JVM value.
    """
    x = _col(c)
    return F.coalesce(_html_unescape_once(F.when(x.contains("&"), x)), x)


def unescape_slashes(c: Column | str) -> Column:
    """Turn every backslash-slash (as in ``https:\\/\\/``) into a slash."""
    return F.replace(_col(c), F.lit("\\/"), F.lit("/"))


def mask_links(c: Column | str) -> Column:
    """Replace each link with a space-padded ``URL`` token."""
    return F.regexp_replace(_col(c), URL_PATTERN, " URL ")


def mask_handles(c: Column | str) -> Column:
    """Replace each @handle (also inside e-mail addresses) with `` USER ``."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, " USER ")


def squeeze_whitespace(c: Column | str) -> Column:
    """Collapse runs of Unicode white space to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), SPACE_RUN, " "))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner runs."""
    return F.regexp_replace(_col(c), f"^{SPACE_RUN}|{SPACE_RUN}$", "")


def decode_text(c: Column | str) -> Column:
    """Entity decoding followed by slash unescaping; NULL stays NULL."""
    return unescape_slashes(decode_entities(c))


def normalize_text(c: Column | str) -> Column:
    """The full normalisation: decode, unescape, mask links and handles, squeeze."""
    return squeeze_whitespace(mask_handles(mask_links(decode_text(c))))


def has_link(c: Column | str) -> Column:
    return _col(c).rlike(URL_PATTERN)


def has_handle(c: Column | str) -> Column:
    return _col(c).rlike(MENTION_PATTERN)


def has_entity(c: Column | str) -> Column:
    return _col(c).rlike(ENTITY_PATTERN)


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(_col(c))
