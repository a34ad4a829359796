"""Token files that can be searched without unpacking them.

Documents are encoded in the order of their ids and their tokens joined into
shards.  A shard is a wavelet matrix: one plane of bits for each binary digit of
a token id, with counts of the set bits before every block.  It gives any token,
the number of times an id occurs in a range, and the places where it occurs,
from the packed planes alone.  A Parquet file holds the shards of one key range.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordscale.llm import arrays

END_OF_DOCUMENT = 1
SHARD_TOKENS = 4 << 20
CACHED_WORDS = 2_000_000
_BLOCK = 512
_SELECTS = 1 << 14  # blocks unpacked at once
_NO_ID = -(1 << 63)  # stands for a missing id
#: Bytes between which a text is cut into pieces: all but spaces and line breaks.
_PIECE = ~np.isin(np.arange(256), [0x20, 0x0A])

SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids binary, doc_tokens binary, "
    "planes array<binary>, ones array<binary>, zeros array<long>"
)


@dataclass
class WaveletMatrix:
    """A sequence of ids as packed bit planes, highest digit first."""

    n: int
    planes: list[np.ndarray]  # packed bits
    ones: list[np.ndarray]  # set bits before each block
    zeros: list[int]  # unset bits of each plane

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ones, zeros = [], [], []
        for digit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            bits = ((ids >> digit) & 1).astype(bool)
            planes.append(np.packbits(bits))
            packed = np.append(planes[-1], np.zeros(-len(planes[-1]) % (_BLOCK // 8), dtype=np.uint8))
            blocks = np.bitwise_count(packed.reshape(-1, _BLOCK // 8)).sum(axis=1, dtype=np.uint32)
            ones.append(np.append(0, np.cumsum(blocks)).astype(np.uint32))
            low = ids[~bits]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[bits]])
        return cls(len(ids), planes, ones, zeros)

    def _rank(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each place."""
        block, packed = at // _BLOCK, self.planes[plane]
        first = block * (_BLOCK // 8)
        where = first[:, None] + np.arange(_BLOCK // 8 + 1)
        keep = np.clip((at - block * _BLOCK)[:, None] - 8 * np.arange(_BLOCK // 8 + 1), 0, 8)
        part = packed[np.minimum(where, len(packed) - 1)] & (0xFF00 >> keep).astype(np.uint8)
        return self.ones[plane][block].astype(np.int64) + np.bitwise_count(part).sum(axis=1, dtype=np.int64)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        out, at = np.zeros(len(at), dtype=np.int64), np.asarray(at, dtype=np.int64)
        for plane, packed in enumerate(self.planes):
            bit = (packed[at // 8] >> (7 - at % 8)) & 1
            rank = self._rank(plane, at)
            out = 2 * out + bit
            at = np.where(bit, self.zeros[plane] + rank, at - rank)
        return out

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes) or self.n == 0:
            return 0, 0
        at = np.array([start, end], dtype=np.int64)
        for plane in range(len(self.planes)):
            rank = self._rank(plane, at)
            bit = (token >> (len(self.planes) - 1 - plane)) & 1
            at = self.zeros[plane] + rank if bit else at - rank
        return int(at[0]), int(at[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` up to ``end``."""
        low, high = self._range(token, start, self.n if end is None else end)
        return high - low

    def _select(self, plane: int, bit: int, number: np.ndarray) -> np.ndarray:
        """Where the bits of a plane that equal ``bit`` stand, given how many such bits come before each."""
        before = self.ones[plane].astype(np.int64)
        if not bit:
            before = np.minimum(np.arange(len(before)) * _BLOCK, self.n) - before
        block = np.searchsorted(before, number, side="right") - 1
        packed = np.append(self.planes[plane], np.zeros(_BLOCK // 8, np.uint8))
        out = np.empty(len(number), dtype=np.int64)
        for k in range(0, len(number), _SELECTS):
            own = block[k : k + _SELECTS]
            bits = np.unpackbits(packed[np.minimum(own[:, None] * (_BLOCK // 8) + np.arange(_BLOCK // 8), len(packed) - 1)], axis=1)
            seen = np.cumsum(bits == bit, axis=1, dtype=np.int32)
            out[k : k + _SELECTS] = own * _BLOCK + (seen <= (number[k : k + _SELECTS] - before[own])[:, None]).sum(axis=1)
        return out

    def find(self, token: int) -> np.ndarray:
        """All places of ``token``, in order.  Only the blocks that hold one are unpacked."""
        low, high = self._range(token, 0, self.n)
        at = np.arange(low, high)
        for plane in reversed(range(len(self.planes))):
            bit = (token >> (len(self.planes) - 1 - plane)) & 1
            at = self._select(plane, bit, at - self.zeros[plane] * bit)
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.n, dtype=np.uint32)
        for digit, (packed, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            bits = np.unpackbits(packed, count=self.n).astype(bool)
            above = np.empty_like(ids)
            above[~bits] = ids[:zeros]
            above[bits] = ids[zeros:] | np.uint32(1 << digit)
            ids = above
        return ids


class _LibraryEncoder:
    """The tokenizers library, asked once for each piece of text that a task meets.

    Spaces and line breaks always end a token, so texts are cut there.  Pieces are
    known by 64-bit hashes, and the ids of all pieces of many texts are gathered at once.
    """

    def __init__(self, file_text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(file_text)
        self.library.no_truncation()
        self.library.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # sorted
        self.begin, self.size = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)  # of each hash's ids
        self.ids = np.zeros(0, dtype="<u4")

    def _ask(self, pieces: list[str]) -> dict[str, list[int]]:
        found = self.library.encode_batch_fast(pieces, add_special_tokens=False)
        return {p: e.ids for p, e in zip(pieces, found)}

    def _ask_words(self, words: list[str], together: int = 2000) -> dict[str, list[int]]:
        """The same for pieces of letters only; many go in one call, and the library tells them apart."""
        out = {}
        for k in range(0, len(words), together):
            part = words[k : k + together]
            found = self.library.encode(" ".join(part), add_special_tokens=False)
            if found.word_ids[-1] != len(part) - 1:  # lower case has given a letter a mark that stands apart
                out |= self._ask(part)
                continue
            ids, at = found.ids, np.searchsorted(found.word_ids, np.arange(len(part) + 1)).tolist()
            out.update((p, ids[a:b]) for p, a, b in zip(part, at, at[1:]))
        return out

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        # Letters and a closing mark never share a token, and case doesn't matter: ask for the bare word.
        bare = {p: p[:-1] if p[-1] in ".," else p for p in pieces}
        bare = {p: word.lower() if word.isascii() else word for p, word in bare.items() if word.isalpha()}
        known = self._ask_words(list(set(bare.values()))) | self._ask([p for p in pieces if p not in bare] + [".", ","])
        new = [known[bare.get(p, p)] + (known[p[-1]] if p in bare and p[-1] in ".," else []) for p in pieces]
        size = np.array(list(map(len, new)), dtype=np.int64)
        at = np.searchsorted(self.hashes, hashes)
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(size) - size)
        self.size, self.hashes = np.insert(self.size, at, size), np.insert(self.hashes, at, hashes)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(new), dtype="<u4", count=int(size.sum())))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has (nulls count as empty)."""
        words = arrays.find_words(texts, _PIECE)
        hashes, first, own = np.unique(words.hashes(lower=False), return_index=True, return_inverse=True)
        if max(len(self.hashes), len(self.ids) // 4) > CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new[at == len(self.hashes)] = True
        if new.any():
            spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())
            self._learn(hashes[new], [words.raw[a:b].tobytes().decode() for a, b in spans])
            at = np.searchsorted(self.hashes, hashes)
        size = self.size[at][own]
        total = np.append(0, np.cumsum(size))[words.first]
        return self.ids[arrays.ranges(self.begin[at][own], size)], np.diff(total)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_token: int = END_OF_DOCUMENT,
    shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode whole documents in the order of ``id_col`` (a whole number) and write their shards.

    Every document ends with ``end_token``, so null and empty texts have one
    token.  A shard closes once it holds ``shard_tokens``; a document is never cut.
    Rows without an id come first and are read back without one.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        encoder, part = _LibraryEncoder(shared.value), TaskContext.get().partitionId()
        ids, tokens, lengths, size, number = [], [], [], 0, 0

        def shard() -> pa.RecordBatch:
            flat = np.concatenate(tokens)
            matrix = WaveletMatrix.build(flat.astype(np.uint16) if flat.max() < 1 << 16 else flat)
            row = {
                "shard": (part << 33) + number,
                "n_tokens": len(flat),
                "doc_ids": np.concatenate(ids).astype("<i8").tobytes(),
                "doc_tokens": np.concatenate(lengths).astype("<i8").tobytes(),
                "planes": [x.tobytes() for x in matrix.planes],
                "ones": [x.tobytes() for x in matrix.ones],
                "zeros": matrix.zeros,
            }
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for rows in arrays.slices(batch, "text"):
                found, length = encoder.encode(rows.column("text"))
                ends = np.cumsum(length + 1) - 1
                inner = np.ones(len(found) + len(ends), dtype=bool)
                inner[ends] = False
                new = np.full(len(inner), end_token, dtype="<u4")
                new[inner] = found
                ids.append(rows.column("id").fill_null(_NO_ID).to_numpy())
                tokens.append(new)
                lengths.append(length + 1)
                size += len(new)
                if size >= shard_tokens:
                    yield shard()
                    ids, tokens, lengths, size, number = [], [], [], 0, number + 1
        if ids:
            yield shard()

    (
        documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(run, SHARD_SCHEMA)
        .write.parquet(path)
    )


def open_shard(row: dict) -> WaveletMatrix:
    """The wavelet matrix of one row of a token file."""
    return WaveletMatrix(
        row["n_tokens"],
        [np.frombuffer(x, np.uint8) for x in row["planes"]],
        [np.frombuffer(x, np.uint32) for x in row["ones"]],
        list(row["zeros"]),
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the token files: doc_id, ``start`` (tokens before it), ``n_tokens``, ``ids_crc32``."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                tokens = open_shard(row).tokens().astype("<u4")
                n = np.frombuffer(row["doc_tokens"], "<i8")
                end = np.cumsum(n)
                crc = [zlib.crc32(tokens[a:b]) for a, b in zip(end - n, end)]
                ids = np.frombuffer(row["doc_ids"], "<i8")
                columns = [pa.array(np.full(len(n), row["shard"])), pa.array(ids, mask=ids == _NO_ID)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(end - n), pa.array(n), pa.array(crc, pa.int64())],
                    names=["shard", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("_before"))
    documents = files.mapInArrow(run, "shard long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return documents.join(offsets, "shard").select(
        "doc_id", (F.col("_before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )
