"""Drop lines that stand, up to one edited character, in an earlier place.

Two lines are within one edit exactly if deleting the same place from both
leaves the same text.  Instead of all such deletions, which for a long line cost
the square of its length, whole stretches are deleted first: halves for every
line, then shorter stretches, then single characters, each time only where some
other line still agrees.  The last step is the deletion neighbourhood proper.
All lines that share one of its variants are within one edit of each other, so
the earliest of them decides, however many they are, and no pairs are formed.

Everything is built-in DataFrame functions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordscale.llm.scratch import Scratch
from ordscale.session import materialize

MIN_NEAR_CHARS = 20


def _variant(line: Column, size: Column, start: Column, end: Column) -> Column:
    """Hash of a line without its characters from ``start`` up to ``end``.

    Counted in lines of ``size`` characters: a line that has one fewer lacks a
    character inside the stretch, so what follows is taken from the line's end.
    """
    tail = size - end
    after = F.substr(line, F.char_length(line) - tail + 1, tail)
    return F.xxhash64(size, start, F.substr(line, F.lit(1), start), after)


def _halves(line: Column) -> Column:
    """The variants without a half, for partners of the same length, one shorter or one longer."""
    out = []
    for size in (F.char_length(line), F.char_length(line) + 1):
        middle = F.ceil(size / 2).cast("int")
        for start, end in ((F.lit(0), middle), (middle, size)):
            parts = {"size": size, "start": start, "end": end, "variant": _variant(line, size, start, end)}
            out.append(F.struct(*(c.alias(n) for n, c in parts.items())))
    return F.array(*out)


def _shared(rows: DataFrame) -> DataFrame:
    """Rows whose variant another line has too."""
    groups = rows.groupBy("variant").agg(F.min("line_hash").alias("_a"), F.max("line_hash").alias("_b"))
    return rows.join(groups.where("_a <> _b").select("variant"), "variant", "left_semi")


def _narrow(rows: DataFrame, parts: Column) -> DataFrame:
    """Cut each row's stretch into ``parts`` and give each its own variant."""
    step = F.ceil((F.col("end") - F.col("start")) / parts).cast("int")
    return (
        rows.select("*", F.explode(F.sequence("start", F.col("end") - 1, step)).alias("_from"), step.alias("_step"))
        .select(
            "line_hash",
            "size",
            F.col("_from").alias("start"),
            F.least(F.col("_from") + F.col("_step"), "end").alias("end"),
            "line",
            "place",
        )
        .withColumn("variant", _variant(F.col("line"), F.col("size"), F.col("start"), F.col("end")))
    )


def _lines(documents: DataFrame) -> DataFrame:
    """Every line that isn't blank: its place, hash and text.

    A place is (doc_id, hash of the text, line number): rows that repeat both
    id and text count as one document.
    """
    return (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")))
        .where(F.trim("col") != "")
        .select(
            F.struct("doc_id", "text_hash", F.col("pos").alias("line_no")).alias("place"),
            F.xxhash64("col", F.lit(1)).alias("line_hash"),
            F.col("col").alias("line"),
        )
    )


def near_lines(
    documents: DataFrame, distinct: DataFrame, scratch: Scratch, min_chars: int = MIN_NEAR_CHARS
) -> DataFrame:
    """Hashes of distinct lines that are one edit from an earlier, different line.

    ``distinct`` has each line's hash, first place and half variants.
    """
    halves = distinct.where(F.col("chars") >= min_chars).select(
        "line_hash", "place", F.explode("halves").alias("half")
    )
    open_ = _shared(halves.select("line_hash", "place", "half.*"))
    by_document = open_.groupBy("place.doc_id", "place.text_hash").agg(
        F.collect_list(F.struct("line_hash", "place", "size", "start", "end")).alias("open")
    )
    texts = documents.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    lines = (
        texts.join(by_document, same)
        .select(F.split("text", "\n").alias("lines"), F.explode("open").alias("open"))
        .select("open.*", F.get("lines", F.col("open.place.line_no")).alias("line"))
    )
    lines = scratch.table(lines, "open-lines")
    stretch = F.ceil(F.sqrt(F.col("end") - F.col("start")))
    shorter = _shared(_narrow(lines, stretch).drop("line"))
    texts_of = lines.select("line_hash", "line").dropDuplicates(["line_hash"])
    single = _narrow(shorter.join(texts_of, "line_hash"), F.col("end") - F.col("start")).drop("line")
    earliest = single.groupBy("variant").agg(F.min(F.struct("place", "line_hash")).alias("first"))
    pairs = (
        single.join(earliest, "variant")
        .where(F.col("first.line_hash") != F.col("line_hash"))
        .select("line_hash", F.col("first.line_hash").alias("first_hash"))
        .distinct()
    )
    other = texts_of.select(F.col("line_hash").alias("first_hash"), F.col("line").alias("first_line"))
    return (
        pairs.join(texts_of, "line_hash")
        .join(other, "first_hash")
        .where(F.levenshtein("line", "first_line", 1) >= 0)
        .select("line_hash")
        .distinct()
    )


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_NEAR_CHARS) -> DataFrame:
    """``documents`` (doc_id, text and any other columns) without lines that stand earlier.

    A line goes if an equal line, or one within a single edit if both have about
    ``min_chars`` characters or more, stands earlier: in a document with a
    smaller id or above it in the same document.  Blank lines stay.  A document
    that loses all its lines goes too, since its whole text stands elsewhere;
    null, empty and blank texts stay as they are.  ``n_chars``, where present,
    is set anew.
    """
    scratch = Scratch(documents.sparkSession)
    lines = _lines(documents)
    distinct = scratch.table(
        lines.select("place", "line_hash", F.char_length("line").alias("chars"), _halves(F.col("line")).alias("halves"))
        .groupBy("line_hash")
        .agg(F.min("place").alias("place"), F.first("chars").alias("chars"), F.first("halves").alias("halves")),
        "lines",
    )
    near = near_lines(documents, distinct, scratch, min_chars).withColumn("near", F.lit(True))
    verdicts = distinct.select("line_hash", F.col("place").alias("first")).join(near, "line_hash", "left")
    dropped = (
        lines.select("place", "line_hash")
        .join(verdicts, "line_hash")
        .where(F.col("near") | (F.col("place") != F.col("first")))
        .groupBy("place.doc_id", "place.text_hash")
        .agg(F.collect_set("place.line_no").alias("_dropped_lines"))
        .select(F.col("doc_id").alias("_dropped_id"), F.col("text_hash").alias("_dropped_hash"), "_dropped_lines")
    )
    dropped = materialize(dropped, documents.sparkSession, "dropped-lines")
    scratch.remove()
    same = F.col("doc_id").eqNullSafe(F.col("_dropped_id")) & (F.xxhash64("text") == F.col("_dropped_hash"))
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("_dropped_lines", at))
    out = documents.join(dropped, same, "left").withColumn(
        "text", F.when(F.col("_dropped_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    )
    out = out.where(F.col("_dropped_lines").isNull() | (F.trim(F.regexp_replace("text", "\n", "")) != ""))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed = F.when(F.col("_dropped_lines").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast(kind))
        out = out.withColumn("n_chars", changed)
    return out.select(*documents.columns)
