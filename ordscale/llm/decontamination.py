"""Find benchmark passages in training documents, and remove such documents.

The documents of a task form a shard.  Each shard gets a suffix array: the
positions of its words, sorted by the words that follow.  Every suffix of the
test items (a window of words) is then looked up by binary search, which gives
all places where it stands verbatim in the shard.

Only positions whose first two words begin some test window enter the array,
since no other can match; the array of a shard is therefore short.  Test items
reach the tasks in blocks of bounded size, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordscale.llm import arrays

WINDOW = 10
BLOCK_BYTES = 16 << 20


def _bytes_of(rows: np.ndarray) -> np.ndarray:
    """Rows of word hashes as byte strings that sort in the order of the rows."""
    width = rows.shape[1] * 8
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{width}").ravel()


def _following(h: np.ndarray, at: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` word hashes from each position on; 0 from the text's end on."""
    where = at[:, None] + np.arange(n)
    return np.where(where < end[:, None], h[np.minimum(where, len(h) - 1)], np.uint64(0))


def _starts(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    return (arrays.mix(first * np.uint64(3) + second) >> np.uint64(64 - bits)).astype(np.int64)


class TestWindows:
    """The distinct windows of a block of test items, with the items that hold them."""

    __test__ = False

    def __init__(self, ids: list[str | None], texts: list[str | None], n: int):
        words = arrays.find_words(pa.array(texts, pa.string()), arrays.ALPHANUMERIC)
        h = np.maximum(words.hashes(lower=True), np.uint64(1))
        windows = np.where(words.counts > 0, np.maximum(words.counts - n + 1, 1), 0)
        item = np.repeat(np.arange(len(ids)), windows)
        at = arrays.ranges(words.first[:-1], windows)
        rows = _following(h, at, words.first[1:][item], n) if len(at) else np.zeros((0, n), np.uint64)
        _, one, which = np.unique(_bytes_of(rows), return_index=True, return_inverse=True)
        self.n, self.ids, self.rows = n, ids, rows[one]
        self.length = (self.rows > 0).sum(axis=1)
        self.low = _bytes_of(self.rows)
        self.high = _bytes_of(np.where(self.rows > 0, self.rows, np.uint64(2**64 - 1)))
        order = np.argsort(which, kind="stable")
        self.items = item[order]
        self.items_at = np.searchsorted(which[order], np.arange(len(one) + 1))
        self.bits = int(np.clip(np.ceil(np.log2(16 * len(one) + 1)), 10, 27))
        self.begins = np.zeros(1 << self.bits, dtype=bool)
        second = self.rows[:, 1] if n > 1 else np.zeros(len(one), np.uint64)
        self.begins[_starts(self.rows[:, 0], second, self.bits)] = True
        self.singles = np.unique(self.rows[self.length == 1, 0])

    def places(self, h: np.ndarray, text_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, window) of every occurrence among the words ``h``."""
        following = np.append(h[1:], np.uint64(0)) if self.n > 1 else np.zeros(len(h), np.uint64)
        may = self.begins[_starts(h, following, self.bits)]
        if len(self.singles):
            may |= np.isin(h, self.singles)
        at = np.flatnonzero(may)
        if not len(at) or not len(self.low):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        suffixes = _bytes_of(_following(h, at, text_end[at], self.n))
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.low, side="left")
        found = np.searchsorted(suffixes, self.high, side="right") - low
        return at[order[arrays.ranges(low, found)]], np.repeat(np.arange(len(low)), found)


def test_blocks(benchmark: DataFrame, n: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> list:
    """The test items as broadcast blocks of at most ``BLOCK_BYTES`` of text (one item at least)."""
    context = benchmark.sparkSession.sparkContext
    blocks, ids, texts, size = [], [], [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "") * 2
        if size >= BLOCK_BYTES:
            blocks.append(context.broadcast(vars(TestWindows(ids, texts, n))))
            ids, texts, size = [], [], 0
    return [*blocks, context.broadcast(vars(TestWindows(ids, texts, n)))] if ids else blocks


test_blocks.__test__ = False


def _one_by_one(blocks: list) -> Iterator[TestWindows]:
    """Each block's value; with several, a task holds one of them at a time."""
    for block in blocks:
        tests = object.__new__(TestWindows)
        vars(tests).update(block.value)
        yield tests
        if len(blocks) > 1:
            vars(block).pop("_value", None)


def _match(texts: pa.Array, blocks: list) -> tuple[arrays.Words, np.ndarray, list[set[str]]]:
    """Of a shard: its words, which of them are hit, and the items found in each text."""
    words = arrays.find_words(texts, arrays.ALPHANUMERIC)
    h = np.maximum(words.hashes(lower=True), np.uint64(1))
    text = np.repeat(np.arange(len(texts)), words.counts)
    edges, items = np.zeros(len(h) + 1, dtype=np.int64), [set() for _ in range(len(texts))]
    for tests in _one_by_one(blocks):
        at, window = tests.places(h, words.first[1:][text])
        np.add.at(edges, at, 1)
        np.add.at(edges, at + tests.length[window], -1)
        found = np.unique(np.stack([text[at], window]), axis=1)
        for t, w in found.T:
            own = tests.items[tests.items_at[w] : tests.items_at[w + 1]]
            items[t].update(tests.ids[i] for i in own if tests.ids[i] is not None)
    return words, np.cumsum(edges[:-1]) > 0, items


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, n: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where benchmark passages stand in each document.

    One row per document: its id, ``n_words``, ``spans`` (first word and word
    after the last of each run of matched words) and ``items`` (ids of the
    items found, sorted as strings).  A passage is ``n`` consecutive words of
    an item, or a whole shorter item.  Null or wordless texts match nothing;
    an item without an id counts for the spans alone; repeated ids are listed once.
    """
    blocks = test_blocks(benchmark, n)
    id_type = documents.schema[id_col].dataType.simpleString()

    def work(part: pa.RecordBatch) -> dict:
        words, hit, items = _match(part.column("text"), blocks)
        inside = np.zeros(len(hit) + 1, dtype=bool)
        inside[:-1] = hit
        before = np.zeros(len(hit) + 1, dtype=bool)
        before[1:] = hit
        new = words.first[:-1][words.counts > 0]
        first = np.flatnonzero(inside & (~before | np.isin(np.arange(len(before)), new)))
        ends = np.append(words.first[1:], len(hit))
        last = np.flatnonzero(before & (~inside | np.isin(np.arange(len(before)), ends)))
        base = np.repeat(words.first[:-1], words.counts)[first] if len(first) else first
        spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(last - base)], ["start", "end"])
        offsets = pa.array(np.searchsorted(first, words.first).astype(np.int32))
        return {
            id_col: part.column(id_col),
            "n_words": words.counts.astype(np.int64),
            "spans": pa.ListArray.from_arrays(offsets, spans),
            "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        }

    rows = documents.select(F.col(id_col), F.col(text_col).alias("text"))
    schema = f"{id_col} {id_type}, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    return arrays.map_slices(rows, work, schema)


def contamination_digest(found: DataFrame) -> DataFrame:
    """Counts per document out of ``find_contamination``, with a digest of its items."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, n: int = WINDOW, text_col: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    blocks = test_blocks(benchmark, n)

    def clean(part: pa.RecordBatch) -> np.ndarray:
        words, hit, _ = _match(part.column(text_col), blocks)
        sums = np.append(0, np.cumsum(hit))
        return sums[words.first[1:]] == sums[words.first[:-1]]

    return arrays.keep_rows(documents, clean, text_col)

