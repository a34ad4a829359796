"""Exact Jaccard self-join of documents on word shingles, by token combinations.

Similar documents must share a shingle among the first of each in any common
order, so only those prefixes are indexed.  Rare shingles come first, each as a
key of its own.  Where a document's rare shingles don't suffice, its prefix goes
on into the frequent ones; these are dealt into classes, and pairs of the same
class become the keys, which far fewer documents share by chance.

Documents with equal shingle sets are linked at once, and one stands for all in
what follows.  Groups of near copies can be huge too, so none is expanded into pairs.  Members
are compared with one document of their group first, and components are built
from the links found.  Only then are the pairs compared that still lie in
different components.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordscale.llm import arrays
from ordscale.llm.components import connected_components
from ordscale.llm.scratch import Scratch
from ordscale.session import materialize

SHINGLE_WORDS = 5
PERCENT = 75
FREQUENT_IN_SLICE = 3
FREQUENT_SHINGLES = 1 << 18
_PAIRED_FROM = 16
_SPLITS = 64
_MARKS = 1024
_EARLIER_KEYS = 6


def shingle_sets(texts: pa.Array, words_each: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text is one shingle as a whole."""
    words = arrays.find_words(texts, arrays.NOT_SPACE)
    h = words.hashes(lower=True)
    grams, out = arrays.ngrams(h, words_each), []
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= words_each:
            out.append(np.unique(grams[a : b - words_each + 1]))
        else:
            out.append(arrays.ngrams(h[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


@dataclass
class Signatures:
    """Index keys of shingle sets; ``frequent`` (sorted) and ``counts`` define the order."""

    frequent: np.ndarray
    counts: np.ndarray
    percent: int

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[(self.frequent >> np.uint64(44)).astype(np.int64)] = True

    def _frequent(self, s: np.ndarray) -> np.ndarray:
        """Places of the set's frequent shingles, the least frequent first."""
        may = np.flatnonzero(self.seen[(s >> np.uint64(44)).astype(np.int64)])
        if not len(may):
            return may
        at = np.minimum(np.searchsorted(self.frequent, s[may]), len(self.frequent) - 1)
        real = self.frequent[at] == s[may]
        return may[real][np.argsort(self.counts[at[real]], kind="stable")]

    def keys(self, s: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Keys of rare shingles, keys of frequent ones, and how many frequent ones there are.

        With at most ``n - least`` shingles missing from the other document, a
        prefix must hold one more than that, where each class counts for one
        less than its members.
        """
        n = len(s)
        need = n + (-n * self.percent) // 100 + 1
        frequent = self._frequent(s)
        rare = np.delete(s, frequent)[:need]
        need -= len(rare)
        if need <= 0 or not n:
            return rare, rare[:0], len(frequent)
        f = s[frequent]
        band = int(np.log(n) / np.log(100 / self.percent) + 1e-9)
        return rare, np.unique(np.concatenate([self._combined(f, need, b) for b in (band, band + 1)])), len(f)

    def _combined(self, f: np.ndarray, need: int, band: int) -> np.ndarray:
        """Keys for partners of about the size ``band`` stands for; both sides use the same classes."""
        size = (100 / self.percent) ** band
        if size < _PAIRED_FROM:
            return f[:need]
        classes = max(1, int(size * (100 - self.percent) / 200))
        own = (f % np.uint64(classes)).astype(np.int64)
        counts = np.ones(len(f), dtype=np.int64)
        counts[np.unique(own, return_index=True)[1]] = 0
        f = f[: int(np.searchsorted(np.cumsum(counts), need)) + 1]
        order = np.lexsort((f, own[: len(f)]))
        f, own, out = f[order], own[: len(f)][order], []
        for gap in range(1, len(f)):
            same = own[gap:] == own[:-gap]
            if not same.any():
                break
            out.append(arrays.mix(f[:-gap][same] * np.uint64(3) + f[gap:][same]))
        return np.concatenate(out) if out else f[:0]


def _statistics(docs: DataFrame) -> DataFrame:
    """Sizes and digests of all shingle sets (id, n, digest), and shingles of several texts of a slice (key, n)."""

    def work(part: pa.RecordBatch) -> dict:
        sets = shingle_sets(part.column("text"))
        every = np.sort(np.concatenate(sets))
        new = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, np.int64)
        count = np.diff(np.append(new, len(every)))
        often = count >= FREQUENT_IN_SLICE
        key, ids = every[new[often]].view(np.int64), part.column("id")
        return {
            "id": pa.concat_arrays([ids, pa.nulls(len(key), ids.type)]),
            "key": pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(key)]),
            "n": np.concatenate([np.array([len(s) for s in sets], dtype=np.int64), count[often]]),
            "digest": pa.array([blake2b(s, digest_size=16).digest() for s in sets] + [None] * len(key), pa.binary()),
        }

    return arrays.map_slices(docs, work, "id long, key long, n long, digest binary")


def _copies(stats: DataFrame) -> DataFrame:
    """Documents (id) whose set another one with a smaller id, ``original``, has too.

    Ids that stand for several rows are left out, since their texts may differ.
    """
    single = (
        stats.where("id is not null and n > 0")
        .groupBy("id").agg(F.count("*").alias("rows"), F.min("digest").alias("digest")).where("rows = 1")
    )
    originals = (
        single.groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    )
    return single.join(originals, "digest").where("id <> original").select("id", "original")


def _index(docs: DataFrame, frequent: np.ndarray, counts: np.ndarray, percent: int) -> DataFrame:
    """Rows (key, id, size, most, hot).

    ``most`` bounds what two documents can have in common if this key is the
    first that they share: the shingles from here on in the common order.  Keys
    of frequent shingles (``hot``) exist only for documents whose rare shingles
    are all keys too, so beyond those just the frequent ones can be shared.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, counts))

    def work(part: pa.RecordBatch) -> dict:
        signatures = Signatures(*shared.value, percent)
        ids, sets = part.column("id").to_numpy(zero_copy_only=False), shingle_sets(part.column("text"))
        rare, hot, frequent = zip(*map(signatures.keys, sets))
        found = [keys for both in zip(rare, hot) for keys in both]
        sizes = np.array([len(k) for k in found], dtype=np.int64)
        n = np.array([len(s) for s in sets])
        return {
            "key": np.concatenate(found).view(np.int64),
            "id": np.repeat(np.repeat(ids, 2), sizes).astype(np.int64),
            "size": np.repeat(np.repeat(n, 2), sizes).astype(np.int32),
            "most": np.concatenate(
                [x for i, r in enumerate(rare) for x in (n[i] - np.arange(len(r)), np.full(len(hot[i]), frequent[i]))]
            ).astype(np.int32),
            "hot": np.repeat(np.tile([False, True], len(sets)), sizes),
        }

    return arrays.map_slices(docs, work, "key long, id long, size int, most int, hot boolean")


def _with_marks(docs: DataFrame) -> DataFrame:
    """Add ``n`` and ``marks``, the number of a text's shingles in each of ``_MARKS`` hash buckets."""

    def work(part: pa.RecordBatch) -> dict:
        sets = shingle_sets(part.column("text"))
        marks = [np.bincount((s % np.uint64(_MARKS)).astype(np.int64), minlength=_MARKS) for s in sets]
        return {
            "id": part.column("id"),
            "text": part.column("text"),
            "n": np.array([len(s) for s in sets], dtype=np.int64),
            "marks": pa.array([np.minimum(m, 255).astype(np.uint8).tobytes() for m in marks], pa.binary()),
        }

    return arrays.map_slices(docs, work, "id long, text string, n long, marks binary")


def _verified(pairs: DataFrame, texts: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough.

    Texts can't have more in common than the smaller count of each bucket adds
    up to.  That rules out most pairs before any text is moved.
    """

    def beside(rows: DataFrame, *columns: str) -> DataFrame:
        for k in "ba":
            side = texts.select(F.col("id").alias(k), *(F.col(c).alias(f"{c}_{k}") for c in columns))
            rows = rows.join(side, k)
        return rows

    def may(batches):
        for batch in batches:
            x, y = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, _MARKS)
                for c in ("marks_a", "marks_b")
            )
            n = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            common = np.minimum(x, y).sum(axis=1, dtype=np.int64)
            full = (x == 255).any(axis=1) & (y == 255).any(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(full | (100 * common >= percent * (n - common))))

    def same(batches):
        for batch in batches:
            for part in arrays.slices(batch, "text_b"):
                both = zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b")))
                common = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in both]
                keep = pa.array([100 * c >= percent * (n - c) for c, n in common])
                yield part.select(["a", "b"]).filter(keep)

    likely = scratch.table(beside(pairs, "n", "marks").mapInArrow(may, "a long, b long"), "likely")
    return scratch.table(beside(likely, "text").mapInArrow(same, "a long, b long"), "links")


def similar_documents(
    documents: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents are linked if ``100 * common >= percent * union`` holds for
    their sets of lower-cased five-word shingles.  Ids are whole numbers.  Null
    and wordless texts have no shingles and no links; rows without an id are
    returned unlinked, and rows that share an id are linked through it.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark)
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    stats = scratch.table(_statistics(docs), "shingles")
    often = (
        stats.where("key is not null").groupBy("key").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "key").limit(FREQUENT_SHINGLES).toPandas()
    )
    keys = often["key"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    copies = scratch.table(_copies(stats), "copies")
    distinct = docs.where("id is not null").join(copies, "id", "left_anti")
    index = _index(distinct, keys[order], often["n"].to_numpy()[order], percent)
    # Keys of frequent shingles are spread, since one may stand for very many rows.
    spread = F.when(F.col("hot"), F.pmod("id", F.lit(_SPLITS))).otherwise(0)
    group = Window.partitionBy("key", "spread")
    shared = scratch.table(
        index.withColumn("spread", spread)
        .withColumn("others", F.count("*").over(group))
        .where("hot or others > 1")
        .select("key", "id", "size", "most"),
        "index",
    )

    def may_link(size_a: str, most_a: str, size_b: str, most_b: str) -> Column:
        most = F.least(most_a, most_b)
        return 100 * most >= percent * (F.col(size_a) + F.col(size_b) - most)

    first = shared.groupBy("key").agg(F.min(F.struct("id", "size", "most")).alias("first"))
    stars = (
        shared.join(first, "key")
        .where((F.col("id") != F.col("first.id")) & may_link("size", "most", "first.size", "first.most"))
        .select(F.col("id").alias("a"), F.col("first.id").alias("b"))
        .distinct()
    )
    stars = scratch.table(stars, "pairs")
    texts = scratch.table(_with_marks(distinct.join(shared.select("id").distinct(), "id")), "texts")
    links = _verified(stars, texts, percent, scratch)
    known = connected_components(links)

    placed = shared.join(known.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", "size", "most", F.coalesce("component", "id").alias("component")
    )
    mixed = placed.groupBy("key").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a <> _b")
    # A pair that also meets at a key just before this one is found there; the first common key always counts.
    in_order = Window.partitionBy("id").orderBy(F.desc("most"), "key")
    earlier = F.array_compact(F.array(*(F.lag("key", k).over(in_order) for k in range(1, _EARLIER_KEYS + 1))))
    open_ = placed.join(mixed.select("key"), "key", "left_semi").withColumn("earlier", earlier)
    open_ = scratch.table(open_, "open")
    columns = ("id", "size", "most", "component", "earlier")
    x, y = (open_.select("key", *(F.col(c).alias(f"{c}_{k}") for c in columns)) for k in "ab")
    near = may_link("size_a", "most_a", "size_b", "most_b")
    rest = (
        x.join(y, "key")
        .where((F.col("id_a") > F.col("id_b")) & (F.col("component_a") != F.col("component_b")) & near)
        .where(~F.arrays_overlap("earlier_a", "earlier_b"))
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .distinct()
        .join(stars, ["a", "b"], "left_anti")
    )
    more = _verified(rest, texts, percent, scratch)
    if not more.isEmpty():
        known = connected_components(links.union(more))
    sizes = stats.where("key is null").select("id", F.col("n").alias("n_shingles"))
    node = F.coalesce("original", "id")
    out = (
        sizes.join(copies, "id", "left").withColumn("node", node).join(known, "node", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )
    out = materialize(out, spark, "similar")
    scratch.remove()
    return out


def drop_similar(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of every group of linked ones, the one with the smallest ``doc_id``, with all columns.

    Rows that repeat both id and text count once, whatever they hold otherwise.
    Different texts under one id are documents of their own, and each stays
    unless it has a partner.  Rows without an id stay as they are, and so do
    null and wordless texts.
    """
    row, spark = "_similar_row", documents.sparkSession
    repeated = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Numbers below all ids tell the texts of a repeated id apart.
    floor = min(0, documents.agg(F.min("doc_id")).first()[0] or 0)
    number = F.lit(floor - 1).cast("long") - F.monotonically_increasing_id()
    several = documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    several = materialize(several.withColumn(row, number), spark, "repeated-ids")
    single = documents.join(several.select("doc_id"), "doc_id", "left_anti")
    rows = single.withColumn(row, F.col("doc_id").cast("long")).unionByName(several)

    found = similar_documents(rows, percent, row).where(F.col(row).isNotNull())
    plain = found.where((F.col("component_id") >= floor) & (F.col("component_id") != F.col(row))).select(row)
    mixed = (
        found.where(F.col("component_id") < floor)
        .join(several.select(row, "doc_id"), row, "left")
        .withColumn("place", F.struct(F.coalesce("doc_id", row).alias("id"), F.col(row).alias("row")))
    )
    first = mixed.groupBy("component_id").agg(F.min("place").alias("first"))
    others = mixed.join(first, "component_id").where("place <> first").select(row)
    return rows.join(plain.union(others), row, "left_anti").select(*documents.columns)
