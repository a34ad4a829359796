"""Documents rearranged for training on filling in a missing middle.

A text is a row of units, each a run of ASCII letters or one other character.
Two cuts between units part it into prefix, middle and suffix, and the middle
moves to the end behind marks, so that a model learns to write it from what
stands on both sides.  One match of the repeated unit keeps where every
repetition ends, which gives the number of units and both cuts at once.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordscale.llm import arrays

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SEED = 1
#: Characters that one match covers, give or take a unit: it needs some 250 bytes for each.
MATCH_CHARACTERS = 1 << 18

_UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
_OTHER = regex.compile(r"[^A-Za-z]")


def unit_ends(text: str, size: int = MATCH_CHARACTERS) -> list[int]:
    """Where each unit of ``text`` ends.  A longer text than ``size`` is matched in parts that no unit crosses."""
    out, at = [], 0
    while at < len(text):
        border = _OTHER.search(text, at + size)
        end = border.start() if border else len(text)
        out += _UNITS.fullmatch(text, at, end).ends(1)
        at = end
    return out


def rearrange(
    doc_id: int | None, text: str | None, plain_percent: int, suffix_first_percent: int, seed: int
) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters of prefix and middle, and the new text of one document."""
    text = text or ""
    ends = [0, *unit_ends(text)]
    n = len(ends) - 1
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not n or h[2] % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = sorted((ends[h[0] % (n + 1)], ends[h[1] % (n + 1)]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < suffix_first_percent:
        return n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    documents: DataFrame,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's id, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The cuts and the form depend on the seed and the id alone, so a rerun gives
    the same rows, and rows that share an id use the same numbers.  ``form`` is
    'psm' (prefix, suffix, middle), 'spm' or 'plain', which leaves the text as it
    is: for ``plain_percent`` of the documents, for empty ones, and for texts that
    hold a mark themselves.  A null text counts as empty, and a null id as an
    empty one.  Other columns are left out.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    names = [id_col, "n", "form", "prefix_chars", "middle_chars", "output"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches):
        for batch in batches:
            for part in arrays.slices(batch, "text"):
                ids = part.column("id")
                rows = [
                    rearrange(i, t, plain_percent, suffix_first_percent, seed)
                    for i, t in zip(ids.to_pylist(), part.column("text").to_pylist())
                ]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([ids, *columns], names=names)

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"`{id_col}` {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(run, schema)


def restored_text(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The original text, from a rearranged one and its form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    psm, spm = (
        f"(?s)^{a}(.*){b}(.*){MIDDLE}(.*)$" for a, b in ((PREFIX, SUFFIX), (SUFFIX, PREFIX))
    )
    return (
        F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1"))
        .otherwise(output)
    )


def infilling_digest(rearranged: DataFrame) -> DataFrame:
    """SHA-256 of the new text and of the text rebuilt from it, instead of the texts."""
    return rearranged.select(
        *[c for c in rearranged.columns if c != "output"],
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text().cast("binary"), 256).alias("restored_sha256"),
    )
