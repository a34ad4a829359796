"""Near copies of documents by SimHash fingerprints of 64 bits.

Every hashed word shingle votes on each bit.  Fingerprints are then points: the
number of set bits in each two-bit segment.  A changed bit moves one coordinate
by one, so the Manhattan distance of two points is never more than the number of
bits that differ.  The segments are dealt into so many parts that near
fingerprints are at most one step apart in one of them.  There each point looks
into its own grid cell and the next one along every axis, and all that meet are
compared bit by bit.

Equal fingerprints count once, and those that meet in a cell are compared with
the first of it before any others, so a large group of copies isn't expanded
into pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordscale.llm import arrays
from ordscale.llm.components import connected_components
from ordscale.llm.scratch import Scratch
from ordscale.session import materialize

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 3
_SEGMENTS = 32
_LOW_BITS = 0x5555555555555555  # the lower bit of each segment
_BLOCK = 1 << 16
_HOT = 1000


def fingerprints(texts: pa.Array, words_each: int = SHINGLE_WORDS, seed: int = SEED) -> np.ndarray:
    """The fingerprint of each text: bits that are set in over half of its shingles' hashes.

    Shingles are lower-cased (A-Z) words with one space between, repeats
    included; a shorter text is one shingle, and one without words gives zero.
    """
    words = arrays.find_words(texts, arrays.NOT_SPACE)
    spaced, start, end = words.spaced()
    counts = words.counts
    shingles = np.where(counts >= words_each, counts - words_each + 1, counts > 0)
    owner = np.repeat(np.arange(len(counts)), shingles)
    first = arrays.ranges(words.first[:-1], shingles)
    start, end = start[first], end[np.minimum(first + words_each, words.first[1:][owner]) - 1]
    votes = np.zeros((len(counts), 64), dtype=np.int64)
    for k in range(0, len(start), _BLOCK):
        spans = zip(start[k : k + _BLOCK].tolist(), end[k : k + _BLOCK].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(spaced[a:b], seed) for a, b in spans), dtype=np.uint64)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        own = owner[k : k + _BLOCK]
        new = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        votes[own[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
    return np.packbits(2 * votes > shingles[:, None], axis=1).view(">u8")[:, 0].astype(np.uint64)


def _cells(points: DataFrame, max_bits: int) -> DataFrame:
    """Rows (part, cell, print, home): each fingerprint's own cell in every part, and the next along every axis."""
    low, cells = F.lit(_LOW_BITS), []
    for number, segments in enumerate(np.array_split(np.arange(_SEGMENTS), max(2, max_bits // 2 + 1))):
        bits = F.shiftrightunsigned("print", 2 * int(segments[0])).bitwiseAND(F.lit((1 << 2 * len(segments)) - 1))
        # Two bits hold a segment's count, with room for one more.
        own = bits.bitwiseAND(low) + F.shiftright(bits, 1).bitwiseAND(low)
        for step in [0, *(1 << 2 * k for k in range(len(segments)))]:
            cells.append(F.struct(F.lit(number).alias("part"), (own + step).alias("cell"), F.lit(not step).alias("home")))
    return points.select("print", F.inline(F.array(*cells)))


def _near(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def near_links(points: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """``node`` and ``component`` of every fingerprint (distinct, in ``print``) that has a near one."""
    cell = Window.partitionBy("part", "cell")
    met = scratch.table(
        _cells(points, max_bits)
        .withColumn("first", F.min(F.when(F.col("home"), F.col("print"))).over(cell))
        .withColumn("members", F.count("*").over(cell))
        .where("first is not null and members > 1")
        .drop("members"),
        "cells",
    )
    links = met.where((F.col("print") != F.col("first")) & _near("print", "first", max_bits))
    links = scratch.table(links.select(F.col("print").alias("a"), F.col("first").alias("b")).distinct(), "links")
    known = connected_components(links)
    placed = met.join(known.withColumnRenamed("node", "print"), "print", "left").select(
        "part", "cell", "print", "home", F.coalesce("component", "print").alias("component")
    )
    mixed = placed.groupBy("part", "cell").agg(F.min("component").alias("_a"), F.max("component").alias("_b"))
    placed = scratch.table(placed.join(mixed.where("_a <> _b"), ["part", "cell"], "left_semi"), "open")
    own, other = (
        placed.select("part", "cell", "home", F.col("print").alias(k), F.col("component").alias(f"component_{k}"))
        for k in "ab"
    )
    more = (
        own.where("home").drop("home")
        .join(other, ["part", "cell"])
        .where((F.col("component_a") != F.col("component_b")) & _near("a", "b", max_bits))
        .where("a < b or not home")
        .select("a", "b").distinct()
    )
    more = scratch.table(more, "links")
    return known if more.isEmpty() else connected_components(links.union(more))


def near_copies(
    documents: DataFrame, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id that links lead to.

    Two documents are linked if their fingerprints differ in ``max_bits`` bits
    or fewer.  Null and wordless texts have the fingerprint zero and are linked
    like any others.  Ids are whole numbers; a row without one gets the smallest
    id of its group, if any, and rows that share an id are judged each by its
    own text.  Other columns are left out.
    """
    scratch = Scratch(documents.sparkSession)

    def work(part: pa.RecordBatch) -> dict:
        return {"id": part.column("id"), "print": fingerprints(part.column("text")).view(np.int64)}

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = scratch.table(arrays.map_slices(rows, work, "id long, print long"), "prints")
    points = scratch.table(prints.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("rows")), "points")
    linked = near_links(points.select("print"), max_bits, scratch).withColumnRenamed("node", "print")
    linked = points.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    first = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = scratch.table(linked.join(first, "component").select("print", "component_id", "rows"), "groups")
    # Fewer than _HOT fingerprints can hold more than that part of all rows each, so they are broadcast.
    total = groups.agg(F.sum("rows")).first()[0] or 0
    hot = groups.where(F.col("rows") * _HOT > total).drop("rows")
    rest = groups.where(F.col("rows") * _HOT <= total).drop("rows")
    placed = prints.join(F.broadcast(hot), "print").unionByName(
        prints.join(F.broadcast(hot), "print", "left_anti").join(rest, "print")
    )
    out = placed.select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
    out = materialize(out, documents.sparkSession, "simhash")
    scratch.remove()
    return out
